"""Line-first cleaning: drop lines that are not prose, then judge a text by what is left.

Each line is held against rules for navigation (short items between separators, or one to a line),
punctuation (marks on most words, or a list without an end), and boilerplate phrases. Lines that fail are removed; a
text that loses more than ``MAX_LOST`` of its words is rejected. Counts that need the whole text
(repeated lines, repeated eight-word windows, symbols) come along for other rules.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.common import window_hashes, with_columns_first_dropped, word_hashes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST = 0.5
WINDOW = 8
#: Characters that mark up text rather than punctuate it.
SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture; a line of up to BOILERPLATE_WORDS words that has one is removed.
BOILERPLATE = (b"all rights reserved", b"cookie policy", b"privacy policy", b"terms of use", b"terms of service",
               b"sign in", b"sign up", b"log in", b"click here", b"read more", b"share this", b"enable javascript",
               b"licensed under", b"mit license")
BOILERPLATE_WORDS = 20
#: A line of so many commas or semicolons, with so many words to each at most and no end of a sentence, is a bare list.
LIST_MARKS, LIST_WORDS = 8, 4
#: So many lines in a row of so many words and bytes at most, none with closing punctuation, are a menu.
MENU_LINES, MENU_WORDS, MENU_BYTES = 5, 5, 60
_FURNITURE = re.compile(rb"(?<![a-z0-9\x80-\xff])(?:" + b"|".join(BOILERPLATE) + rb")(?![a-z0-9\x80-\xff])")
_SEPARATOR = re.compile(rb"(?<!\S)(?:[|>]|\xc2\xbb|\xe2\x80\xba|\xe2\x80\xa2|\xc2\xb7)(?!\S)")  # | > » › • ·
_SENTENCE_END = re.compile(rb"(?:[.!?]|\xe2\x80\xa6|\xe3\x80\x82|\xef\xbc\x81|\xef\xbc\x9f)[\"')\]]*(?!\S)")  # also … 。 ！ ？
_CLOSED = re.compile(rb"(?:[.!?:;,\"')\]]|\xe2\x80[\xa6\x9c\x9d]|\xc2\xbb|\xe3\x80\x82|\xef\xbc[\x81\x9f\x8c])\s*$")  # also … “ ” » 。 ！ ？ ，
_MARKED = re.compile(rb"[#*$%&|<>!?]{2}(?!\S)")

FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words", "base_failed", "kept",
          "clean_text"]
_TYPE = pa.struct([*((n, pa.int64()) for n in FIELDS[:6]), *((n, pa.bool_()) for n in FIELDS[6:8]), ("clean_text", pa.string())])


def line_fails(line: bytes, n_words: int) -> bool:
    """Whether a line with ``n_words`` words is navigation, markup or boilerplate instead of prose."""
    if 4 * len(_SEPARATOR.findall(line)) > n_words or 2 * len(_MARKED.findall(line)) > n_words:
        return True
    marks = line.count(b",") + line.count(b";")
    if marks >= LIST_MARKS and n_words <= LIST_WORDS * (marks + 1) and not _SENTENCE_END.search(line):
        return True
    if n_words > BOILERPLATE_WORDS:
        return False
    return _FURNITURE.search(line.lower()) is not None


def menu_lines(lines: list[bytes]) -> set[int]:
    """Places of the lines that are menu entries, one to a line; empty lines between them do not count."""
    found: set[int] = set()
    run: list[int] = []
    for i, line in enumerate([*lines, b"."]):
        if len(line) <= MENU_BYTES and not line.strip():
            continue
        if len(line) <= MENU_BYTES and len(line.split()) <= MENU_WORDS and not _CLOSED.search(line):
            run.append(i)
            continue
        if len(run) >= MENU_LINES:
            found.update(run)
        run = []
    return found


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur at least twice in the text."""
    windows = window_hashes(word_hashes(words), size)
    in_order = np.sort(windows)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return int((np.cumsum(edge[:-1]) > 0).sum())


def judge(text: str | None) -> tuple:
    """The values of FIELDS for one text."""
    text = text or ""
    lines = text.encode("utf-8", "surrogatepass").split(b"\n")
    seen: set[bytes] = set()
    words: list[bytes] = []
    kept_lines, repeats, lost, menu = [], 0, 0, menu_lines(lines)
    for i, line in enumerate(lines):
        own = line.split()
        if own:
            words += own
            repeats += line in seen
            seen.add(line)
            if i in menu or line_fails(line, len(own)):
                lost += len(own)
                continue
        kept_lines.append(line)
    n, again = len(words), repeated_words(words)
    failed = n < MIN_WORDS or 100 * again > MAX_REPEATED_PERCENT * n
    clean = text if not lost else b"\n".join(kept_lines).decode("utf-8", "surrogatepass")
    return (n, len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), sum(map(text.count, SYMBOLS)), repeats, again, lost,
            failed, not failed and lost <= MAX_LOST * n, clean)


def _rows(texts: pa.Array) -> pa.Array:
    rows = [judge(t.as_py()) for t in texts]
    columns = list(zip(*rows)) or [()] * len(FIELDS)
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _TYPE)], fields=list(_TYPE))


def line_verdict(text: Column | str = "text") -> Column:
    """Struct of FIELDS for each text; a null counts as an empty text, which fails for want of words."""
    return F.arrow_udf(_rows, "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
                              "n_repeat_words: long, n_lost_words: long, base_failed: boolean, kept: boolean, "
                              "clean_text: string>")(text)


def clean_by_line(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of FIELDS; existing columns of those names are replaced."""
    out = with_columns_first_dropped(docs, [*FIELDS, "_found"]).withColumn("_found", line_verdict())
    return out.select("*", "_found.*").drop("_found")
