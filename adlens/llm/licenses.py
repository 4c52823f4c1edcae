"""Licence notices in documents, by their likeness to templates.

Text is normalised to lower-case words.  A passage of a document is compared with a
template by the Dice coefficient of their word bigrams.  Two sets of ``a`` and ``b``
bigrams reach a coefficient ``d`` only if ``a / b`` lies between ``d / (2 - d)`` and its
inverse, and if they share at least ``b * d / (2 - d)``, so most passages are never compared.

Templates are the notices below and the full licence texts in ``license_texts``.
"""

from __future__ import annotations

from bisect import bisect
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.text import ALPHANUMERIC, map_documents, slices, words

MIN_DICE = 0.8
#: A passage ends where more than this many bigrams in a row are foreign to the template.
MAX_GAP = 6

_CELLS_AT_ONCE = 1 << 20


def _gnu_headers(work: str, license_name: str, version: str) -> list[str]:
    """The notice that the GNU licences ask for at the top of a file: its first paragraph, all of it, and for one version only."""
    terms = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {license_name}"
    first = f"{terms} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
    rest = (
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {license_name} for more details. You should have received a copy "
        f"of the GNU {license_name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."
    )
    return [first, f"{first} {rest}", f"{terms} version {version} as published by the Free Software Foundation."]


#: Usual wording of licence notices and of short licence texts.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", *_gnu_headers("program", "General Public License", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", *_gnu_headers("program", "General Public License", "2")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.", *_gnu_headers("library", "Lesser General Public License", "3")],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.", *_gnu_headers("library", "Lesser General Public License", "2.1")],
    "LGPL-2.0": ["This work is licensed under the GNU Library General Public License, version 2.", *_gnu_headers("library", "Library General Public License", "2")],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.", *_gnu_headers("program", "Affero General Public License", "3")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}

_FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("dice", T.DoubleType()),
    T.StructField("first_word", T.IntegerType()), T.StructField("passage", T.StringType()),
]))


def _bigrams(h: np.ndarray) -> np.ndarray:
    return (h[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ h[1:]


@lru_cache(maxsize=1)
def standard_templates() -> dict[str, list[str]]:
    """``TEMPLATES`` and the full licence texts."""
    templates = {name: list(wordings) for name, wordings in TEMPLATES.items()}
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        templates.setdefault(file.stem, []).append(file.read_text("utf-8"))
    return templates


class LicenseMatcher:
    def __init__(self, templates: dict[str, list[str]] | None = None, min_dice: float = MIN_DICE, max_gap: int = MAX_GAP):
        self.min_dice, self.max_gap = min_dice, max_gap
        #: Name, number of different bigrams and longest passage to compare, of every template.
        self.templates: list[tuple[str, int, int]] = []
        bigrams = []
        for name, wordings in (templates or standard_templates()).items():
            for wording in wordings:
                _, _, data, offsets = next(slices(pa.array([wording])))
                all_of_it = _bigrams(words(data, offsets, ALPHANUMERIC).hashes())
                bigrams.append(np.unique(all_of_it))
                self.templates.append((name, len(bigrams[-1]), int(len(all_of_it) / self._least_share(min_dice)) + 1))
        self.known = np.unique(np.concatenate(bigrams))
        self.belongs = np.array([np.isin(self.known, b, assume_unique=True) for b in bigrams])

    @staticmethod
    def _least_share(dice: float) -> float:
        """The share of a template's bigrams that a passage needs for a coefficient of ``dice``."""
        return dice / (2 - dice)

    def find(self, column: pa.Array) -> list[list[dict]]:
        """The notices in every text, in order; of overlapping matches the one stays that shares most with its template."""
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for low, _, data, offsets in slices(column):
            w = words(data, offsets, ALPHANUMERIC)
            if len(w.starts) < 2:
                continue
            bigrams = _bigrams(w.hashes())
            near = np.minimum(np.searchsorted(self.known, bigrams), len(self.known) - 1)
            member = self.known[near] == bigrams
            member[w.first[(w.first > 0) & (w.first < len(w.starts))] - 1] = False
            at = np.flatnonzero(member)
            document = np.searchsorted(w.first, at, "right") - 1
            matches: dict[int, list[tuple]] = {}
            for (name, size, longest), belongs in zip(self.templates, self.belongs):
                own = belongs[near[at]]
                for run in self._runs(at[own], document[own], self._least_share(self.min_dice) * size):
                    found = matches.setdefault(int(np.searchsorted(w.first, run[0], "right")) - 1, [])
                    for shared, n, a, b in self._closest(bigrams[run[0] : run[-1] + 1], run - run[0], size, longest):
                        # What speaks for the match less what speaks against it.
                        found.append((3 * shared - n - size, 2 * shared / (n + size), name, int(run[0]) + a, int(run[0]) + b))
            for d, found in matches.items():
                for _, dice, name, first, last in self._apart(found):
                    passage = bytes(w.data[w.starts[first] : w.ends[last + 1]]).decode("utf-8", "replace")
                    out[low + d].append({"license": name, "dice": dice, "first_word": first - int(w.first[d]), "passage": passage})
        return out

    def _runs(self, at: np.ndarray, document: np.ndarray, least: float) -> list[np.ndarray]:
        """The places of a template's bigrams, cut at long gaps and between documents; runs of fewer than ``least`` are left out."""
        if len(at) < least:
            return []
        cuts = np.flatnonzero((np.diff(at) > self.max_gap + 1) | (np.diff(document) > 0)) + 1
        bounds = np.concatenate([[0], cuts, [len(at)]])
        return [at[bounds[i] : bounds[i + 1]] for i in np.flatnonzero(np.diff(bounds) >= least)]

    def _closest(self, bigrams: np.ndarray, at: np.ndarray, size: int, longest: int) -> list[tuple[int, int, int, int]]:
        """The stretches most like the template: ``(shared bigrams, different bigrams, first, last)``.

        All stretches that begin and end at a bigram of the template (``at``) count.  The best one
        is taken, and then the best ones beside those taken already.  Every start is measured
        once, and again only if its stretch runs into one that was taken.
        """
        member = np.zeros(len(bigrams) + longest, bool)
        member[at] = True
        order = np.argsort(bigrams, kind="stable")
        again = bigrams[order[1:]] == bigrams[order[:-1]]
        # Where the same bigram stood before, so that a stretch counts it once.
        earlier = np.full(len(member), -1)
        earlier[order[1:][again]] = order[:-1][again]
        windows = [np.lib.stride_tricks.sliding_window_view(x, longest) for x in (member, earlier)]
        least = self._least_share(self.min_dice) * size

        def best_from(starts: np.ndarray, room: int = longest) -> list[tuple]:
            """The best stretch from every start, over at most ``room`` bigrams."""
            ends_here, before = (w[starts, :room] for w in windows)
            new = before < starts[:, None]
            n, shared = np.cumsum(new, axis=1, dtype=np.int32), np.cumsum(new & ends_here, axis=1, dtype=np.int32)
            dice = np.where(ends_here, 2 * shared / (n + size), 0)
            k, row = np.argmax(dice, axis=1), np.arange(len(starts))
            rows = zip((-dice[row, k]).tolist(), k.tolist(), starts.tolist(), shared[row, k].tolist(), n[row, k].tolist())
            return [r for r in rows if -r[0] >= self.min_dice]

        # Repeats of a few common bigrams are no likeness to a long template.
        if np.count_nonzero(member & (earlier < 0)) < least:
            return []
        able = at[np.searchsorted(at, at + longest) - np.arange(len(at)) >= least]
        block = max(1, _CELLS_AT_ONCE // longest)
        ranked = [r for low in range(0, len(able), block) for r in best_from(able[low : low + block])]
        heapify(ranked)
        found, taken = [], np.zeros(len(bigrams) + 1, bool)
        while ranked:
            _, k, start, shared, n = heappop(ranked)
            blocked = taken[start : start + k + 1]
            if not blocked.any():
                found.append((shared, n, start, start + k))
                blocked[:] = True
            elif not blocked[0]:
                for shorter in best_from(np.array([start]), int(np.argmax(blocked))):
                    heappush(ranked, shorter)
        return found

    @staticmethod
    def _apart(matches: list[tuple]) -> list[tuple]:
        """Of overlapping matches the best one, in order of place."""
        chosen: list[tuple] = []
        for match in sorted(matches, key=lambda m: (-m[0], -m[1], m[3], m[2])):
            place = bisect(chosen, match[3], key=lambda m: m[3])
            if (place == 0 or chosen[place - 1][4] < match[3]) and (place == len(chosen) or match[4] < chosen[place][3]):
                chosen.insert(place, match)
        return chosen


def find_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Add ``licenses`` (every notice with its likeness, first word and normalised passage) and ``license``.

    ``license`` is the name of the most alike notice, null if there is none.  Null and empty
    texts have no notices.  Columns named like the new ones are replaced.
    """
    matcher = matcher or LicenseMatcher()
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "license"]
    arrow_type = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_word", pa.int32()), ("passage", pa.string())]))
    found = map_documents(docs, text, [T.StructField("licenses", _FOUND)], lambda c: [pa.array(matcher.find(c), arrow_type)], kept)
    best = F.array_max(F.transform("licenses", lambda m: F.struct(m["dice"], -m["first_word"], m["license"].alias("license"))))
    return found.withColumn("license", best["license"])
