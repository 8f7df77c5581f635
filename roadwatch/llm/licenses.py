"""Find license notices by patience alignment with known wordings.

Words that are unique in both the text and the wording anchor the alignment; the
longest increasing run of them is kept, and the gaps between are aligned the same
way. The share of the wording's words that found a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# Common one-line notices by SPDX family, then the usual file headers and the core of full license texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Use of this source code is governed by a BSD-style license",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0",
    "GPL": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "All rights reserved": "All rights reserved.",
    "Apache-2.0 header": """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    "BSD text": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "GPL header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "LGPL header": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation""",
    "ISC text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""",
    "MPL-2.0 header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
}
MIN_COVERAGE = 0.8
_WORD = re.compile(r"[a-z]+|[0-9]+")


def patience_pairs(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions of equal words in both lists, in order in each."""
    out, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        unique = [(i, at[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in at]
        tails: list[int] = []
        ends: list[int] = []
        before: list[int] = []
        for k, (_, j) in enumerate(unique):
            n = bisect_left(tails, j)
            before.append(ends[n - 1] if n else -1)
            tails[n:n + 1], ends[n:n + 1] = [j], [k]
        k, last = (ends[-1] if ends else -1), (a1, b1)
        if k < 0:
            continue
        while k >= 0:
            i, j = unique[k]
            out.append((i, j))
            waiting.append((i + 1, last[0], j + 1, last[1]))
            k, last = before[k], (i, j)
        waiting.append((a0, last[0], b0, last[1]))
    return sorted(out)


def find_notices(text: str, notices: dict[str, list[str]], min_coverage: float = MIN_COVERAGE) -> list[dict]:
    """Every place where a notice is covered well enough, as character positions; places of one notice don't overlap."""
    low = text.lower()
    words = _WORD.findall(low)
    at: dict[str, list[int]] = {w: [] for notice in notices.values() for w in notice}
    for i, w in enumerate(words):
        if w in at:
            at[w].append(i)
    found, places = [], None
    for name, notice in notices.items():
        # A place may lack all but `least` words, so it holds one of any len - least + 1; the rarest in this text are looked up.
        size, least = len(notice), max(1, ceil(min_coverage * len(notice)))
        rare = sorted(range(size), key=lambda j: len(at[notice[j]]))[: size - least + 1]
        # The wide part leaves room for words put in between, the narrow one keeps neighbouring copies apart.
        parts = {part for j in rare for i in at[notice[j]] for part in ((i - j, i - j + size), (i - size, i + size))}
        hits = set()
        for first, last in parts:
            first = max(0, first)
            pairs = patience_pairs(words[first:last], notice)
            if len(pairs) >= least:
                hits.add((-len(pairs), pairs[-1][0] - pairs[0][0], first + pairs[0][0]))
        taken, own = bytearray(len(words) if hits else 0), []
        for covered, length, first in sorted(hits):
            if not any(taken[first : first + length + 1]):
                taken[first : first + length + 1] = b"\1" * (length + 1)
                own.append((first, first + length, -covered))
        if own:
            places = places or [m.span() for m in _WORD.finditer(low)]
        found += [{"license": name, "coverage": n / size, "start": places[a][0], "end": places[b][1]} for a, b, n in sorted(own)]
    return found


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, notices) for every row; null and empty texts have none."""
    wanted = {k: _WORD.findall(v.lower()) for k, v in notices.items()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [find_notices(t or "", wanted, min_coverage) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "notices": found})

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, notices array<struct<license string, coverage double, start int, end int>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
