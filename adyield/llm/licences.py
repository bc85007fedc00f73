"""Licence notices found in documents by their likeness to licence templates."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm.licence_texts import FULL_TEXTS
from adyield.llm.shared import ship_package

# The standard header of source files under a GNU licence.
GNU_HEADER = (
    "{work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
GNU_LICENCES = (
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# Short notices that name a licence, and the standard text of licences that are usually quoted in full.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
    *((name, GNU_HEADER.format(work="This program", kind=kind, version=version)) for name, kind, version in GNU_LICENCES),
    *(
        (f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {long} {version} {scope} License.")
        for short, long in CREATIVE_COMMONS
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
    ),
    *FULL_TEXTS,
)
WORD = re.compile(r"[^\W_]+")


def bigrams(words: list[str]) -> Counter:
    """Pairs of neighbouring words, counted."""
    return Counter(zip(words, words[1:]))


class Scanner:
    """Finds the stretches of a text that resemble licence templates.

    Likeness is the Dice coefficient of two bags of bigrams, 0 to 1. Two bags reach a coefficient of ``least`` only if the smaller one, and the
    pairs they share, number at least ``least / (2 - least)`` times the larger
    one. A template is compared only where so many of its pairs lie within a
    stretch of a size that this bound allows.
    """

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least, self.templates = least, []
        self.known: dict[tuple[str, str], list[int]] = {}
        for number, (name, text) in enumerate(templates):
            bag = bigrams(WORD.findall(text.lower()))
            self.templates.append((name, bag, bag.total()))
            for pair in bag:
                self.known.setdefault(pair, []).append(number)
        self.firsts = {first for first, _ in self.known}

    def stretches(self, number: int, places: list[int], words: list[str]) -> list[tuple]:
        """For each end that the bound allows, the stretch with the best of all starts,
        if it reaches ``least``. ``places`` are those of the template's pairs in ``words``."""
        name, bag, size = self.templates[number]
        bound = self.least / (2 - self.least)
        if len(places) < size * bound - 1e-9:
            return []
        at = np.array(places)
        lows = np.searchsorted(at, at - int(size / bound + 1e-9), side="right")
        ends = np.flatnonzero(np.arange(len(at)) - lows + 1 >= size * bound - 1e-9)
        if not len(ends):
            return []
        # shared[i] counts the pairs that the template shares with the stretch from hit i to the current end.
        found, wanted, seen, shared = [], set(ends.tolist()), {}, np.zeros(len(at), np.int64)
        for end in range(int(lows[ends[0]]), int(ends[-1]) + 1):
            pair = (words[places[end]], words[places[end] + 1])
            same = seen.setdefault(pair, [])
            same.append(end)
            # Longer stretches already hold the pair as often as the template does.
            new = same[-bag[pair] - 1] + 1 if len(same) > bag[pair] else 0
            shared[max(new, lows[end]) : end + 1] += 1
            if end in wanted:
                low = int(lows[end])
                likeness = 2.0 * shared[low : end + 1] / (places[end] - at[low : end + 1] + 1 + size)
                best = int(likeness.argmax())
                if likeness[best] >= self.least:
                    found.append((-float(likeness[best]), -size, places[low + best], places[end] + 2, name))
        return found

    def scan(self, text: str) -> list[tuple[str, float, str]]:
        """``(licence, coefficient, notice)`` of each notice, the likest first. Where
        notices overlap, the likest one counts."""
        words = WORD.findall(text.lower())
        hits: dict[int, list[int]] = {}
        for at in [i for i, word in enumerate(words[:-1]) if word in self.firsts]:
            for number in self.known.get((words[at], words[at + 1]), ()):
                hits.setdefault(number, []).append(at)
        found = []
        for number, places in hits.items():
            found += self.stretches(number, places, words)
        taken, out = [], []
        for likeness, _, start, end, name in sorted(found):
            if all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                out.append((name, -likeness, " ".join(words[start:end])))
        return out


def licence_notices(text: Column, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> Column:
    """``licence, likeness, notice`` of every licence notice in a whole text."""
    ship_package(SparkSession.active())

    @F.pandas_udf("array<struct<licence:string,likeness:double,notice:string>>")
    def scan(texts: pd.Series) -> pd.Series:
        scanner = Scanner(templates, least)
        return pd.Series([[dict(zip(("licence", "likeness", "notice"), f)) for f in scanner.scan(t)] for t in texts], dtype=object)

    return scan(F.coalesce(text, F.lit("")))


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """``doc_id, licence, likeness, notices`` for every row of ``docs``.

    ``notices`` lists all licence notices of the text, normalised to lower-case
    words; ``licence`` and ``likeness`` are those of the likest one, NULL where a
    text has none, as NULL and empty texts do.
    """
    found = docs.select("doc_id", licence_notices(F.col("text"), templates, least).alias("notices"))
    best = F.get("notices", F.lit(0))
    return found.select("doc_id", best["licence"].alias("licence"), best["likeness"].alias("likeness"), "notices")
