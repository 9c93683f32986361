"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter n-grams (one to three characters, words set
apart by a blank) in order of frequency. A text is ranked the same way and goes to the language
with the smallest out-of-place distance: the sum, over the text's n-grams, of how far each stands
from its place in the profile, with a fixed penalty for n-grams that the profile lacks.

Profiles are counted over every training row: each task counts its own rows, and Spark adds up
(language, n-gram) pairs, so a language that holds most rows costs no more than any other. Only the
profiles themselves, ``PROFILE_SIZE`` entries a language, reach the driver.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.common import with_columns_first_dropped

PROFILE_SIZE = 300
UNKNOWN = "und"
#: All letters lie below this code point.
_LETTERS = 0x40000
_FLUSH = 2_000_000


@lru_cache(maxsize=1)
def _fold() -> np.ndarray:
    """Each code point's lower-case letter, or 0 for anything that is not a letter."""
    table = np.zeros(_LETTERS, np.uint32)
    for i in range(_LETTERS):
        if chr(i).isalpha():
            low = ord(chr(i).lower()[0])
            table[i] = low if low < _LETTERS else i
    return table


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams as 32-bit hashes, ascending, and how often each occurs."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    c = np.zeros(len(points) + 2, np.uint32)
    c[1:-1] = _fold()[np.where(points < _LETTERS, points, 0)]
    c = c[np.concatenate(([True], (c[1:] != 0) | (c[:-1] != 0)))]
    one = c * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
    if len(three) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, counts = np.unique(np.concatenate((one[c > 0], two, three)), return_counts=True)
    return grams.astype(np.int64), counts


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties go by the n-gram's number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count(batches):
    kept: dict[str, list] = {}
    waiting = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            part = gram_counts(text)
            kept.setdefault(lang, []).append(part)
            waiting += len(part[0])
            if waiting > _FLUSH:
                kept = {k: [_merged(v)] for k, v in kept.items()}
                waiting = 0
    for lang, parts in kept.items():
        grams, counts = _merged(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def fit_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Profiles by language from every row of ``labelled`` (``text``, ``lang``) that has a language.

    Null texts and texts without letters add nothing. An empty table gives no profiles.
    """
    rows = labelled.where(F.col("lang").isNotNull()).select("lang", "text")
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for r in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {k: np.array(v) for k, v in profiles.items()}


def _nearest(profiles: dict[str, np.ndarray], size: int):
    """A function from a text to its language and score."""
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[k] for k in langs])) if langs else np.empty(0, np.int64)
    places = np.full((len(known) + 1, len(langs)), -1)
    for j, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), j] = np.arange(len(profiles[lang]))

    def place(text: str | None) -> tuple[str, float]:
        grams = ranked(*gram_counts(text), size)
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        at = np.where(np.append(known, -1)[at] == grams, at, len(known))
        there = places[at]
        away = np.where(there < 0, size, np.abs(there - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return langs[best], 1.0 - float(away[best]) / (size * len(grams))

    return place


def language(profiles: dict[str, np.ndarray], text: Column | str = "text", size: int = PROFILE_SIZE) -> Column:
    """Struct ``lang_pred`` (string), ``score`` (double): the nearest language and how near it is.

    The score is 1 for a text ranked exactly like the profile and 0 for one that shares nothing with
    it. A null text, one without letters, or an empty set of profiles gives ``und`` and 0; equal
    distances go to the language that comes first in the alphabet.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        place = _nearest(profiles, size)
        found = [place(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang_pred", "score"])

    return identify(text)


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of those names are replaced."""
    out = with_columns_first_dropped(docs, ["lang_pred", "score", "_found"]).withColumn("_found", language(profiles))
    return out.select("*", "_found.*").drop("_found")
