"""Licence notices in texts, found by patience alignment with notice templates.

Words that occur once in a passage and once in a template are anchors; the longest run of anchors in
the same order in both splits the two into gaps, which are aligned the same way. Coverage is the
share of the template's words that get aligned, so a notice with changed names, numbers or line
breaks is still found. A text is only aligned around places where enough of a template's words meet.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_COVERAGE = 0.8


def _templates() -> dict[str, tuple[str, ...]]:
    out = {
        "Apache": ("Licensed under the *Apache* License, Version 2.0",),
        "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                "that the following conditions are met", "Released under the *BSD* License"),
        "Boost": ("Distributed under the *Boost* Software License, Version 1.0",),
        "CC0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work", "This work is licensed under a Creative Commons *Zero* 1.0 Universal License",
                "This work is licensed under the *CC0* 1.0 Universal License", "Licensed under *CC0* 1.0"),
        "EPL": ("made available under the terms of the *Eclipse* Public License",),
        "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies",
                "Released under the *ISC* License"),
        "MIT": ("Released under the *MIT* License",),
        "MIT-text": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                     "associated documentation files, to deal in the Software without restriction",),
        "MPL": ("This Source Code Form is subject to the terms of the *Mozilla* Public License, v. 2.0",),
        "Unlicense": ("This is free and unencumbered software released into the public domain",),
        "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
                 "held liable for any damages arising from the use of this software",),
    }
    for name, kind in (("GPL", ""), ("LGPL", "*Lesser* "), ("AGPL", "*Affero* ")):
        title = f"*GNU* {kind}*General* Public License"
        out[name] = (f"This work is licensed under the {title}, version 3", f"Licensed under the {title}",
                     f"under the terms of the {title} as published by the Free Software Foundation",
                     f"Licensed under the *{name}*", f"Released under the *{name}*")
    for short, long in (("BY", ""), ("BY-SA", "-*ShareAlike*"), ("BY-ND", "-*NoDerivatives*"), ("BY-NC", "-*NonCommercial*"),
                        ("BY-NC-SA", "-*NonCommercial*-*ShareAlike*"), ("BY-NC-ND", "-*NonCommercial*-*NoDerivatives*")):
        marked = "-".join(f"*{s}*" for s in short.split("-"))
        out[f"CC-{short}"] = (f"This work is licensed under a Creative Commons *Attribution*{long} 4.0 International License",
                              f"Licensed under *CC* {marked} 4.0")
    for name in ("Apache", "BSD", "CC0", "EPL", "ISC", "MIT", "MPL", "Unlicense", "Zlib", "GPL", "LGPL", "AGPL"):
        out[name] += (f"SPDX-License-Identifier: *{name}*",)
    return out


#: Standard notices by licence, as their publishers recommend them; digits stand for any version. Words between
#: asterisks tell the licence from others, so a notice must have them.
TEMPLATES = _templates()
_WORD = re.compile(r"[^\W_]+")
_MARKED = re.compile(r"\*([^\W_]+)\*")
_FIELDS = "array<struct<licence: string, coverage: double, start: long, end: long>>"


def notice_words(text: str) -> list[str]:
    """Lower-case words without punctuation; every number is the same word."""
    return ["0" if w.isdigit() else w for w in _WORD.findall(text.lower())]


def patience(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Aligned positions of equal words of ``a`` and ``b``, ascending in both."""
    out: list[tuple[int, int]] = []
    work = [(0, len(a), 0, len(b))]
    while work:
        i, i_end, j, j_end = work.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        if i >= i_end or j >= j_end:
            continue
        once_a, once_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        at = {w: k for k, w in enumerate(b[j:j_end], j) if once_b[w] == 1}
        anchors = [(k, at[w]) for k, w in enumerate(a[i:i_end], i) if once_a[w] == 1 and w in at]
        ends: list[int] = []
        last: list[int] = []
        before = [-1] * len(anchors)
        for k, (_, y) in enumerate(anchors):
            p = bisect_left(ends, y)
            before[k] = last[p - 1] if p else -1
            ends[p:p + 1], last[p:p + 1] = [y], [k]
        run, k = [], last[-1] if last else -1
        while k >= 0:
            run.append(anchors[k])
            k = before[k]
        if run:
            out += run
            cuts = [(i - 1, j - 1), *reversed(run), (i_end, j_end)]
            work += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(cuts, cuts[1:])]
    return sorted(out)


class NoticeFinder:
    """Finds notices of the given templates in one text after another."""

    def __init__(self, templates: dict[str, str | tuple[str, ...]], min_coverage: float = MIN_COVERAGE):
        notices_of = {k: (v,) if isinstance(v, str) else v for k, v in templates.items()}
        self.templates = {(k, i): notice_words(t) for k, v in notices_of.items() for i, t in enumerate(v)}
        self.marked = {(k, i): set(notice_words(" ".join(_MARKED.findall(t)))) for k, v in notices_of.items() for i, t in enumerate(v)}
        self.min_coverage = min_coverage
        # A notice may lack ``len - needed`` words at most, so it has one of any larger set of the template's words.
        self.keys = {}
        for name, words in self.templates.items():
            missing = int((1 - min_coverage) * len(words) + 1e-9)
            self.keys[name] = set(sorted(set(words), key=lambda w: (-len(w), w))[:missing + 1])
        self.all_keys = sorted(set().union(*self.keys.values()))

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, first word, word after the last) of each notice, in text order.

        Where the notices of several licences overlap, the one with most aligned words stays, less the words
        that are left over in the passage and in the template.
        """
        low_text = (text or "").lower()
        here = {k for k in self.all_keys if k in low_text}
        if not here:
            return []
        words = notice_words(low_text)
        places = [i for i, w in enumerate(words) if w in here]
        if not places:
            return []
        found, present = [], set(words)
        for name, template in self.templates.items():
            if not self.marked[name] <= present:
                continue
            done = 0
            for i in places:
                if i < done or words[i] not in self.keys[name]:
                    continue
                low = max(done, i - len(template))
                pairs = patience(words[low:i + len(template) + 1], template)
                # A template word may have been aligned far off; only a passage of similar length counts.
                pairs = [p for p in pairs if abs((low + p[0] - i) - (p[1] - template.index(words[i]))) <= len(template) // 2]
                if (pairs and len(pairs) >= self.min_coverage * len(template)
                        and self.marked[name] <= {template[p[1]] for p in pairs}):
                    done = low + pairs[-1][0] + 1
                    left_over = pairs[-1][0] + 1 - pairs[0][0] + len(template) - 2 * len(pairs)
                    found.append((name[0], len(pairs) / len(template), low + pairs[0][0], done, len(pairs) - left_over))
        kept: list[tuple] = []
        for f in sorted(found, key=lambda f: (-f[4], f[2], f[0])):
            if all(f[3] <= k[2] or f[2] >= k[3] for k in kept):
                kept.append(f)
        return [f[:4] for f in sorted(kept, key=lambda f: f[2])]


def notices(text: Column | str = "text", templates: dict[str, str | tuple[str, ...]] | None = None,
            min_coverage: float = MIN_COVERAGE) -> Column:
    """Array of the notices in each text; empty for a null text and for one without notices."""
    @F.arrow_udf(_FIELDS)
    def scan(texts: pa.Array) -> pa.Array:
        finder = NoticeFinder(templates or TEMPLATES, min_coverage)
        kind = pa.list_(pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("licence", "coverage", "start", "end"), f)) for f in finder.find(t.as_py())]
                         for t in texts], kind)

    return scan(text)


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row for each notice: ``doc_id``, ``licence``, ``coverage`` and its ``start`` and ``end`` in words."""
    return docs.select("doc_id", F.explode(notices()).alias("n")).select("doc_id", "n.*")
