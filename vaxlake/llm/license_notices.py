"""Finding licence notices in texts by patience alignment with templates.

A text and a template are anchored on the words that occur exactly once in each; the longest
run of anchors in the same order in both is kept, and the gaps between them are aligned in the same way. The share of
the template's words that align is its coverage. Reworded, re-wrapped or interrupted notices
still align, and unrelated text doesn't.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from heapq import heapify, heappop, heappush
from math import ceil
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.frames import arrow_map

#: Public licence notices as they stand in files and pages, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions of equal words that patience alignment matches, in order in both lists."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        i, j, k, m = gaps.pop()
        while i < j and k < m and a[i] == b[k]:
            found.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            found.append((j, m))
        if i == j or k == m:
            continue
        once_a, once_b = Counter(a[i:j]), Counter(b[k:m])
        there = {w: p for p, w in enumerate(b[k:m], k) if once_b[w] == 1}
        both = [(p, there[w]) for p, w in enumerate(a[i:j], i) if once_a[w] == 1 and w in there]
        # Longest increasing subsequence: the pile each pair goes on, and the pair under it.
        tops: list[int] = []
        top: list[int] = []
        under: list[int] = []
        for n, (_, q) in enumerate(both):
            pile = bisect_left(tops, q)
            under.append(top[pile - 1] if pile else -1)
            tops[pile : pile + 1], top[pile : pile + 1] = [q], [n]
        chain, n = [], top[-1] if top else -1
        while n >= 0:
            chain.append(both[n])
            n = under[n]
        if chain:
            found += chain
            edges = [(i - 1, k - 1), *reversed(chain), (j, m)]
            gaps += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:]) if p + 1 < q and r + 1 < s]
    return sorted(found)


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, *, key: str = "doc_id", text: str = "text", coverage: float = 0.9) -> DataFrame:
    """One row ``(key, license, coverage, start, end)`` for each notice in each text.

    ``coverage`` is the share of the notice's words that align, and is at least that asked for;
    ``start`` and ``end`` are the first and last aligned word's places in the text. A text is aligned
    around each occurrence of the notice's rarest words in it, one more than may be missing, with
    room for half as many words again to either side. Where several notices cover the same words, the one
    with most aligned words wins, then the larger coverage, then the shorter passage; the others are
    aligned again with what is left beside it. Repeats in one text give a row each. Null and
    empty texts have no notices; rows that share a key are searched one by one.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    forms = {name: words(t) for name, t in notices.items()}
    least = {name: max(1, ceil(coverage * len(form) - 1e-9)) for name, form in forms.items()}
    sets = {name: frozenset(form) for name, form in forms.items()}

    def hit(own, name, low, high):
        """The notice's alignment with words ``low`` to ``high`` of a text, if enough of it is there; better ones sort first."""
        form, part = forms[name], own[low:high]
        if len(sets[name].difference(part)) > len(form) - least[name]:
            return None
        pairs = align(part, form)
        if len(pairs) < least[name]:
            return None
        start, end = low + pairs[0][0], low + pairs[-1][0]
        return -len(pairs), -len(pairs) / len(form), end - start, name, start, end, low, high

    def search(batches):
        for b in batches:
            owner, found = [], []
            for i, t in enumerate(b.column("text").to_pylist()):
                own = words(t or "")
                there = set(own)
                likely = [name for name, form in forms.items() if form and len(sets[name] - there) <= len(form) - least[name]]
                if not likely:
                    continue
                places: dict[str, list[int]] = {}
                for p, w in enumerate(own):
                    places.setdefault(w, []).append(p)
                hits = []
                for name in likely:
                    form = forms[name]
                    spare, missing = len(form) // 2, len(form) - least[name]
                    rare = sorted(range(len(form)), key=lambda k: (len(places.get(form[k], ())), k))[: missing + 1]
                    begins = {p - k for k in rare for p in places.get(form[k], ())}
                    hits += [h for at in begins if (h := hit(own, name, max(0, at - spare), at + len(form) + spare))]
                heapify(hits)
                taken: list[tuple[int, int]] = []
                while hits:
                    _, less, _, name, start, end, low, high = heappop(hits)
                    clash = next(((s, e) for s, e in taken if start <= e and end >= s), None)
                    if clash:
                        for part in ((low, clash[0]), (clash[1] + 1, high)):
                            if again := hit(own, name, *part):
                                heappush(hits, again)
                    else:
                        taken.append((start, end))
                        owner.append(i)
                        found.append((name, -less, start, end))
            columns = list(zip(*found)) or [(), (), (), ()]
            kinds = (pa.string(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([b.column("key").take(pa.array(owner, pa.int32())), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["key", "license", "coverage", "start", "end"])

    kind = rows.schema["key"].dataType.simpleString()
    return arrow_map(rows, search, f"key {kind}, license string, coverage double, start int, end int").withColumnRenamed("key", key)
