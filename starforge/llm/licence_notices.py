"""Find licence notices in texts.

Known notices are whole licence texts, their parts that stand alone, standard
headers and short mentions.  They are compared with the lines of a text, with
its paragraphs of several lines, and with every run of words as long as the
notice, so that a notice is also found inside a longer line or over several
paragraphs.  The measure is the Dice coefficient over word bigrams, counted
with repeats: twice the shared bigrams over the bigrams of both.  Words are
runs of letters and digits in lower case.

Licences quote and resemble each other.  Of places that overlap, the one that
shares the most bigrams with its notice is reported, then the one with the
best coefficient.  A null or empty text has no notices, and of notices that
tie the first name is taken.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import arrow_text, tables

NOT_IN_WORDS = arrow_text.byte_set([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_TEXTS = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("starforge.llm").joinpath("licences").iterdir() if f.name.endswith(".txt")}


def _affero() -> str:
    """The Affero licence for comparison: the GPL's wording around its own opening and section 13."""
    text = _TEXTS["GPL-3.0-only"]
    terms, rest = text.index("TERMS AND CONDITIONS"), text.index("  14. Revised Versions")
    return ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Preamble The GNU Affero General Public License is a free, "
            "copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community "
            "in the case of network server software. " + text[terms : text.index("  13. Use with the GNU Affero")] +
            "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this "
            "License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
            "through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source "
            "of your version by providing access to the Corresponding Source from a network server at no charge, through some standard "
            "or customary means of facilitating copying of software. " +
            text[rest : text.index("END OF TERMS")].replace("GNU General", "GNU Affero General"))


def _gnu_notices() -> list[tuple[str, str]]:
    """Standard headers and short mentions of the GNU licences."""
    out = []
    for short, kind, versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))):
        for version in versions:
            name, full = f"{short}-{version if '.' in version else version + '.0'}", f"GNU {kind}General Public License"
            for thing in ("program", "library") if short == "LGPL" else ("program",):
                opening = f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {full}"
                out += [(f"{name}-or-later", f"{opening} as published by the Free Software Foundation, either version {version} of the "
                                             "License, or (at your option) any later version."),
                        (f"{name}-only", f"{opening} as published by the Free Software Foundation, version {version} of the License."),
                        (f"{name}-only", f"{opening} version {version} as published by the Free Software Foundation.")]
            out += [(f"{name}-only", f"This work is licensed under the {full}, version {version}."),
                    (f"{name}-only", f"licensed under the {full} v{version}"), (f"{name}-only", f"licensed under the {short} v{version}"),
                    (f"{name}-or-later", f"licensed under the {full}, version {version} or later")]
    return out


def _creative_commons_notices() -> list[tuple[str, str]]:
    terms = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return [(f"CC-{short}-4.0", body) for short, full in terms.items() for body in (
        f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {full} 4.0 International License.")]


#: Licence texts and usual wordings of notices by SPDX identifier.
NOTICES: tuple[tuple[str, str], ...] = (
    *sorted(_TEXTS.items()), ("AGPL-3.0-only", _affero()), *_gnu_notices(), *_creative_commons_notices(),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("ISC", _TEXTS["ISC"].split("\n\n")[0]),
    ("ISC", "under the ISC License"),
    ("MIT", _TEXTS["MIT"].split("\n\n")[0]),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

FOUND = "notices array<struct<licence:string,score:double,start_byte:bigint,end_byte:bigint>>"


def _units(block: arrow_text.Block, words: arrow_text.Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and end (exclusive) of every line, and of every paragraph that has several lines."""
    breaks = np.flatnonzero(block.data == 10)
    inside = np.searchsorted(breaks, words.starts)
    new_row = np.append(True, words.row[1:] != words.row[:-1])
    new_line = new_row | np.append(True, inside[1:] != inside[:-1])
    new_paragraph = new_row | np.append(True, inside[1:] - inside[:-1] > 1)
    close = lambda first: np.append(first[1:], len(words))
    lines, paragraphs = np.flatnonzero(new_line), np.flatnonzero(new_paragraph)
    several = np.searchsorted(lines, close(paragraphs)) - np.searchsorted(lines, paragraphs) > 1
    return (np.concatenate([lines, paragraphs[several]]),
            np.concatenate([close(lines), close(paragraphs)[several]]))


class _Notices:
    """Bigram counts of the notices, in order of size."""

    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.known: list[tuple[int, str, Counter]] = []
        for name, body in notices:
            words = arrow_text.Words(next(arrow_text.text_blocks(pa.array([body]))).lowered(), NOT_IN_WORDS)
            bigrams = Counter(words.windows(2)[1].tolist())
            self.known.append((bigrams.total(), name, bigrams))
        self.known.sort(key=lambda x: x[:2])
        self.sizes = np.array([size for size, _, _ in self.known])
        self.bigrams = np.unique(np.array([b for _, _, c in self.known for b in c], dtype=np.uint64))

        self.holds = np.array([np.isin(self.bigrams, np.fromiter(c, np.uint64, len(c))) for _, _, c in self.known])

    def runs(self, bigram: np.ndarray, row: np.ndarray, least: float) -> list[tuple[int, int, float, str]]:
        """Runs of words as long as a notice and alike to it: first word, end, coefficient and name.

        A run can't share more bigrams than it has that occur in the notice.
        Where that is enough, the fullest run within a notice's length is compared.
        """
        at = np.minimum(np.searchsorted(self.bigrams, bigram), len(self.bigrams) - 1)
        some = np.flatnonzero(self.bigrams[at] == bigram)
        found = []
        for (size, name, known), holds in zip(self.known, self.holds):
            if size >= len(bigram):
                continue
            total = np.zeros(len(bigram) + 1, dtype=np.int32)
            total[some + 1] = holds[at[some]]
            np.cumsum(total, out=total)
            shared = total[size:-1] - total[: -size - 1]
            full = np.flatnonzero((shared >= size * least - 1e-9) & (row[size:] == row[:-size]))
            k = 0
            while k < len(full):
                stop = np.searchsorted(full, full[k] + size)
                first = int(full[k + np.argmax(shared[full[k:stop]])])
                score = (Counter(bigram[first : first + size].tolist()) & known).total() / size
                if score >= least:
                    found.append((first, first + size + 1, score, name))
                    stop = np.searchsorted(full, first + size + 1)
                k = stop
        return found

    def best(self, bigrams: np.ndarray, least: float) -> tuple[float, str] | None:
        """The most alike notice with a coefficient of ``least`` or more."""
        n = len(bigrams)
        # 2 * min(n, m) / (n + m) bounds the coefficient for a notice of m bigrams.
        low, high = np.searchsorted(self.sizes, [n * least / (2 - least) - 1e-9, n * (2 - least) / least + 1e-9])
        own, best = Counter(bigrams.tolist()), None
        for size, name, known in self.known[low:high]:
            score = 2 * (own & known).total() / (n + size)
            if score >= least and (best is None or score > best[0]):
                best = (score, name)
        return best


def _apart(places: list[tuple[int, int, float, str]]) -> list[tuple[int, int, float, str]]:
    """Of overlapping places the one with the most shared bigrams, then the best coefficient."""
    kept: list[tuple[int, int, float, str]] = []
    for place in sorted(places, key=lambda p: (-round(p[2] * (p[1] - p[0] - 1), 6), -p[2], p)):
        k = bisect(kept, place)
        if (k == 0 or kept[k - 1][1] <= place[0]) and (k == len(kept) or place[1] <= kept[k][0]):
            kept.insert(k, place)
    return kept


def find_licence_notices(docs: DataFrame, text: str = "text", notices: tuple[tuple[str, str], ...] = NOTICES,
                         least: float = 0.8, keep: list[str] | None = None) -> DataFrame:
    """Add ``notices``: each place alike to a known notice, with its first and last byte in the UTF-8 text."""

    def start():
        known = _Notices(notices)

        def work(batch: pa.RecordBatch) -> list:
            out = []
            for block in arrow_text.text_blocks(batch.column(text)):
                words = arrow_text.Words(block.lowered(), NOT_IN_WORDS)
                found = [[] for _ in range(block.rows)]
                if len(words) > 1:
                    at, hashes = words.windows(2)
                    bigram = np.zeros(len(words), dtype=np.uint64)
                    bigram[at] = hashes
                    total = np.concatenate([[0], np.cumsum(np.isin(bigram, known.bigrams))])
                    first, end = _units(block, words)
                    # At least this many of a unit's n bigrams must be shared, whatever the notice's size.
                    needed = np.maximum(1, (end - 1 - first) * least / (2 - least) - 1e-9)
                    places = [[] for _ in range(block.rows)]
                    for place in known.runs(bigram, words.row, least):
                        places[words.row[place[0]]].append(place)
                    for k in np.flatnonzero(total[end - 1] - total[first] >= needed):
                        if best := known.best(bigram[first[k] : end[k] - 1], least):
                            places[words.row[first[k]]].append((int(first[k]), int(end[k]), *best))
                    for row, own in enumerate(places):
                        found[row] = [{"licence": name, "score": score, "start_byte": words.starts[a] - block.offsets[row],
                                       "end_byte": words.ends[b - 1] - block.offsets[row]} for a, b, score, name in _apart(own)]
                out += found
            place = pa.struct([("licence", pa.string()), ("score", pa.float64()), ("start_byte", pa.int64()), ("end_byte", pa.int64())])
            return [pa.array(out, pa.list_(place))]

        return work

    return arrow_text.annotate(docs, FOUND, start, keep)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document: how many, which licences, and the best score."""
    found = find_licence_notices(tables.documents(spark, root), keep=["doc_id"])
    return found.select(
        "doc_id", F.size("notices").cast("long").alias("n_notices"),
        F.array_sort(F.array_distinct("notices.licence")).alias("licences"),
        F.array_max("notices.score").alias("best_score"), "notices",
    )
