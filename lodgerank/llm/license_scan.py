"""Licence texts and notices found by patience alignment.

Words that occur once in a stretch of text and once in a licence form anchor
the two against each other; the longest run of anchors in the same order in
both is kept, and the gaps between them are aligned the same way.  The share of
the form's words that find their place is its coverage.  Licences may differ in
one word only, so a form also names the phrases that no match can do without.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.words import split_words, text_slices

PHRASE = re.compile(r"\{([^{}]*)\}")


def full_text(name: str, title: str) -> str:
    """A licence's whole text as a form that needs its ``title``."""
    text = re.sub(r"[{}]", " ", (files("lodgerank.llm") / "licenses" / f"{name}.txt").read_text("utf-8"))
    return re.sub(r"\s+".join(map(re.escape, title.split())), lambda m: f"{{{m[0]}}}", text, count=1, flags=re.I)


def gnu_forms(title: str, version: str) -> list[str]:
    """The usual notices of a licence of the GNU family."""
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the "
    short = version if "." in version else f"{version}.0"
    return [
        f"This work is licensed under the {{{title}, version {version}}}",
        f"This work is licensed under the {{{title} v{short}}}",
        f"{free}{{{title}}} as published by the Free Software Foundation, either {{version {version}}} of the License",
        f"{free}{{{title} version {version}}} as published by the Free Software Foundation",
    ]


CC_OPENING = (
    'Creative Commons Corporation ("Creative Commons") is not a law firm and does not provide legal services or '
    "legal advice. Distribution of Creative Commons public licenses does not create a lawyer-client or other relationship"
)
#: Licences by SPDX identifier, each with its usual notices and its text.  A
#: match needs the phrases in braces word for word: they tell licences apart.
FORMS = {
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}",
        "Licensed under the {Apache License 2.0}",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "{http://www.apache.org/licenses/LICENSE-2.0}",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "{https://www.apache.org/licenses/LICENSE-2.0}",
        full_text("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ],
    "CC-BY-NC-4.0": [
        "Licensed under {CC BY-NC 4.0}",
        "Creative Commons {Attribution-NonCommercial 4.0} International License",
        "{Attribution-NonCommercial 4.0 International} " + CC_OPENING,
    ],
    "CC-BY-SA-4.0": [
        "Licensed under {CC BY-SA 4.0}",
        "Creative Commons {Attribution-ShareAlike 4.0} International License",
        full_text("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0 International"),
    ],
    "CC-BY-4.0": [
        "Licensed under {CC BY 4.0}",
        "Creative Commons {Attribution 4.0} International License",
        "{Attribution 4.0 International} " + CC_OPENING,
    ],
    "CC0-1.0": [
        "Licensed under {CC0 1.0}",
        "{CC0 1.0} Universal Public Domain Dedication",
        "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work",
        full_text("CC0-1.0", "CC0 1.0 Universal"),
    ],
    "GPL-2.0": [
        *gnu_forms("GNU General Public License", "2"),
        full_text("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ],
    "GPL-3.0": [
        *gnu_forms("GNU General Public License", "3"),
        full_text("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ],
    "LGPL-2.1": [
        *gnu_forms("GNU Lesser General Public License", "2.1"),
        full_text("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ],
    "LGPL-3.0": [
        *gnu_forms("GNU Lesser General Public License", "3"),
        full_text("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ],
    "AGPL-3.0": [
        *gnu_forms("GNU Affero General Public License", "3"),
        "{GNU Affero General Public License Version 3, 19 November 2007} Copyright (C) 2007 Free Software Foundation, Inc. "
        "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    ],
    "MPL-2.0": [
        "Licensed under the {Mozilla Public License, Version 2.0}",
        "Licensed under the {Mozilla Public License 2.0}",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        full_text("MPL-2.0", "Mozilla Public License Version 2.0"),
    ],
    "MIT": [
        "Released under the {MIT} License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "BSD": [
        "Released under the {BSD} License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ],
}
LEAST_COVERAGE = 0.8
MARKS = ".,;:!?()[]{}\"'*#|$%&<>/=-"


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest rising run among ``values``, by piles of cards."""
    tops, piles, below = [], [], []
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        below.append(piles[k - 1] if k else None)
        tops[k : k + 1], piles[k : k + 1] = [v], [i]
    out, i = [], piles[-1] if piles else None
    while i is not None:
        out.append(i)
        i = below[i]
    return out[::-1]


def align(text: list, form: list) -> list[tuple[int, int]]:
    """Positions (text, form) of equal words in the same order in both."""
    pairs, gaps = [], [(0, len(text), 0, len(form))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == form[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == form[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        once, here = Counter(form[c:d]), Counter(text[a:b])
        place = {w: c + i for i, w in enumerate(form[c:d]) if once[w] == 1 == here[w]}
        anchors = [(a + i, place[w]) for i, w in enumerate(text[a:b]) if w in place]
        kept = [anchors[i] for i in longest_rising([y for _, y in anchors])]
        if kept:
            pairs += kept
            for (x, y), (u, v) in zip([(a - 1, c - 1), *kept], [*kept, (b, d)]):
                gaps.append((x + 1, u, y + 1, v))
    return sorted(pairs)


def holds(codes: list, phrases: list[list], blank: int) -> bool:
    """Whether each phrase stands in ``codes`` word for word, but for blanks."""
    codes = [c for c in codes if c != blank]
    return all(any(codes[i : i + len(p)] == p for i, c in enumerate(codes) if c == p[0]) for p in phrases)


def best_stretch(
    codes: list, places: dict, form: list, least: float, phrases: list[list] = (), blank: int = -2
) -> tuple[float, int, int]:
    """Coverage, first and last position of the best match of ``form`` that
    holds all ``phrases``; ``blank`` stands for marks without a word.

    ``places`` has the positions of each word in the text.  A match lacks few
    words, so one of the form's rarest words must be in it; only the stretches
    around those are aligned.
    """
    missing = int((1 - least) * len(form) + 1e-9)
    rarest = sorted(range(len(form)), key=lambda i: (len(places.get(form[i], ())), i))[: missing + 1]
    slack = len(form) // 4 + 2
    starts = sorted({p - i for i in rarest for p in places.get(form[i], ())})
    best, done = (0.0, 0, 0), None
    for start in starts:
        if done is not None and start - done <= slack // 2:
            continue  # the stretch before reaches as far
        done = start
        low = max(0, start - slack)
        pairs = align(codes[low : start + len(form) + slack], form)
        if pairs and len(pairs) / len(form) > best[0]:
            first, last = low + pairs[0][0], low + pairs[-1][0]
            if holds(codes[first : last + 1], phrases, blank):
                best = (len(pairs) / len(form), first, last)
    return best


def scan_licenses(docs: DataFrame, forms: dict[str, list[str]] = FORMS, least: float = LEAST_COVERAGE) -> DataFrame:
    """Find licences in every text of ``docs`` (doc_id, text).

    One row per document: doc_id, license (the one covered best, then the longer
    match, then by name; null if none reaches ``least``), coverage, first_word
    and last_word (from 0), and licenses, all that were found.  Case and marks
    around words do not count.  Phrases of a form in braces are needed word for
    word.  Null and empty texts have none; no rows give no
    rows.
    """
    plain = lambda w: w.strip(MARKS).lower()
    listed = lambda text: [w for w in map(plain, text.split()) if w]
    wanted = [
        (name, listed(form), [listed(p) for p in PHRASE.findall(form)]) for name in sorted(forms) for form in forms[name]
    ]
    known = sorted({w for _, form, _ in wanted for w in form} | {""})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(known)}
        shapes = [(name, [number[w] for w in form], [[number[w] for w in p] for p in phrases]) for name, form, phrases in wanted]
        for batch in batches:
            for rows, text in text_slices(batch):
                words = split_words(text)
                values = pc.utf8_lower(pc.utf8_trim(words.values, characters=MARKS))
                codes = pc.fill_null(pc.index_in(values, pa.array(known)), -1).to_numpy(zero_copy_only=False)[words.codes]
                owner = np.repeat(np.arange(len(text)), np.diff(words.starts))
                seen = np.zeros((len(text), len(known) + 1), bool)
                seen[owner, codes] = True
                results = [(None, None, None, None, [])] * len(text)
                # A match lacks few of the form's words; most texts lack more.
                possible = {}
                for k, (_, form, phrases) in enumerate(shapes):
                    rows_left = np.flatnonzero(seen[:, sorted({w for p in phrases for w in p})].all(1))
                    enough = len(set(form)) - int((1 - least) * len(form) + 1e-9)
                    possible[k] = rows_left[seen[np.ix_(rows_left, sorted(set(form)))].sum(1) >= enough]
                for i in np.unique(np.concatenate(list(possible.values()))).tolist():
                    own, places, hits = codes[words.starts[i] : words.starts[i + 1]], defaultdict(list), []
                    for p in np.flatnonzero(own >= 0).tolist():
                        places[int(own[p])].append(p)
                    own = own.tolist()
                    for k, (name, form, phrases) in enumerate(shapes):
                        if i in possible[k]:
                            cover, a, b = best_stretch(own, places, form, least, phrases, number[""])
                            if cover >= least:
                                hits.append((-cover, a - b, name, a, b))
                    if hits:
                        cover, _, name, a, b = min(hits)
                        results[i] = (name, -cover, a, b, sorted({h[2] for h in hits}))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*results), kinds))], names=names
                )

    kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.list_(pa.string())]
    names = ["doc_id", "license", "coverage", "first_word", "last_word", "licenses"]
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id bigint, license string, coverage double, first_word bigint, last_word bigint, licenses array<string>"
    )
