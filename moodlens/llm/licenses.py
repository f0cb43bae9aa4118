"""Find license notices in whole texts.

Templates and texts are compared as sets of five-word shingles of lower-case
letters and digits. For each size of template, a text is covered by overlapping
windows of two blocks. A block has room for a notice that edits made longer by
1 / `least`, so such a notice lies whole in a window. MinHash values of the
windows retrieve templates; for each size there are as many bands as it takes for
a notice at the limit to share one with probability RECALL. A retrieved template is then
checked exactly: the share of its shingles that a stretch of the window holds
must reach `least`. Common texts hold no template shingle at all, so few windows
are checked.

Short templates, in which no shingle may be missing, and those that stand in
brackets as a whole are looked up directly as runs of words of their own length.

Versions and relatives of a license differ in a few words only. Those stand in
[brackets] in the templates: each bracket must be in the matched stretch, word for
word. Of the notices that match the same place, the one with most words stands.

Null and empty texts have no match. A notice that occurs twice is found twice.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodlens.llm.rows import map_texts
from moodlens.llm.words import ALNUM, SHINGLE, Words, mix, shingle_hashes

RECALL = 0.99999
MATCHES = "array<struct<license:string,first_word:long,last_word:long,containment:double>>"



def short_notices(*names: str) -> list[str]:
    """One-line notices of a license, for each of its names.

    A name without a version or the word license, such as MIT, also means other
    things. It needs that word behind it or a verb of licensing in front.
    """
    leads = ("under", "under the", "under a", "under an", "under the terms of the")
    found = []
    for name in names:
        if re.search("[0-9]|licen[sc]e", name, re.IGNORECASE):
            found += [f"[{lead} {name}]" for lead in leads]
        else:
            found += [f"[{verb} {lead} {name}]" for verb in ("licensed", "released", "distributed", "published", "available")
                      for lead in leads]
            found += [f"[{name} {word}]" for word in ("license", "licence")]
        found += [f"[{field} {name}]" for field in ("SPDX-License-Identifier:", "License:")]
    return found


def gnu_notices(name: str, short: str, version: str) -> list[str]:
    """The notices that the GNU licenses recommend, for any later version and for one version only."""
    start = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    return [
        f"[This work is licensed under the GNU {name}, version {version}].",
        f"[GNU {name} version {version}]",
        f"{start} [GNU {name}] as published by the Free Software Foundation, either [version {version} of] the License, or "
        "(at your option) any later version.",
        f"{start} [GNU {name}] as published by the Free Software Foundation, [version {version}].",
        f"{start} [GNU {name} version {version}] as published by the Free Software Foundation.",
        *short_notices(f"{short}v{version}", *(
            f"{full} {v}{version}" for full in (f"GNU {name}", name, f"GNU {short}", short) for v in ("version ", "v", ""))),
    ]


def creative_commons(code: str, name: str) -> dict[str, list[str]]:
    """The notices of all versions of a Creative Commons license, by identifier."""
    return {f"CC-{code}-{version}": [
        f"[Licensed under CC {code} {version}].",
        f"[CC {code} {version}]",
        f"[This work is licensed under a Creative Commons {name} {version} {scope} License].",
        f"[Creative Commons {name} {version}]",
        f"[Creative Commons {name} License {version}]",
        f"[creativecommons.org/licenses/{code.lower()}/{version}]",
    ] for version, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"),
                             ("4.0", "International"))}


BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met")
BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")

#: Public license notices, by SPDX identifier where there is one.
TEMPLATES = {
    "All-Rights-Reserved": ["All rights reserved.", "Alle Rechte vorbehalten.", "Tous droits réservés.",
                            "Todos los derechos reservados."],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        *short_notices("MIT"),
    ],
    "MIT-0": short_notices("MIT-0", "MIT No Attribution"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        *short_notices("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"),
    ],
    "GPL": ["[GNU General Public License]", "[GNU GPL]", "[under the GPL]"],
    "GPL-2.0": gnu_notices("General Public License", "GPL", "2"),
    "GPL-3.0": gnu_notices("General Public License", "GPL", "3"),
    "LGPL-2.0": gnu_notices("Library General Public License", "LGPL", "2"),
    "LGPL-2.1": gnu_notices("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": gnu_notices("Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": gnu_notices("Affero General Public License", "AGPL", "3"),
    "MPL-1.1": [
        "The contents of this file are subject to the [Mozilla Public License Version 1.1] (the \"License\"); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
        *short_notices("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        *short_notices("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0",
                       "MPL 2.0"),
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the [Eclipse Public License 2.0] which "
        "is available at https://www.eclipse.org/legal/epl-2.0/",
        "[Eclipse Public License - v 2.0]",
        *short_notices("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0", "EPL 2.0"),
    ],
    "BSL-1.0": ["[Boost Software License - Version 1.0]", "[Boost Software License 1.0]"],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", *short_notices("the Unlicense")],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, [provided that the above copyright notice] and this permission notice appear in all copies.",
        *short_notices("ISC"),
    ],
    "BSD": [BSD_START, *short_notices("BSD")],
    "BSD-2-Clause": [f"{BSD_START}: {BSD_CLAUSES}", *short_notices("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")],
    "BSD-3-Clause": [
        f"{BSD_START}: {BSD_CLAUSES} [Neither the name of] the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
        *short_notices("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"),
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "has waived all copyright and related or neighboring rights to",
        "CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
        *short_notices("CC0", "Creative Commons Zero"),
    ],
    **creative_commons("BY", "Attribution"),
    **creative_commons("BY-SA", "Attribution-ShareAlike"),
    **creative_commons("BY-ND", "Attribution-NoDerivatives"),
    **creative_commons("BY-NC", "Attribution-NonCommercial"),
    **creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}


def bands(least: float, shingles: int, window: int, recall: float = RECALL) -> int:
    """How many one-value bands find a template of so many shingles in a window that holds `least` of them."""
    similarity = least * shingles / (window + (1 - least) * shingles)
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


class Templates:
    """Shingle sets of the templates and, by window size, their MinHash values."""

    def __init__(self, texts: dict[str, list[str]], least: float):
        #: Short templates by the hash of their first word: license and word hashes.
        self.short: dict[int, list[tuple[str, np.ndarray]]] = {}
        self.names: list[str] = []
        self.sets: list[np.ndarray] = []
        #: For each longer template, the runs of words that tell it from others.
        self.telling: list[list[np.ndarray]] = []
        for name, text in ((name, text) for name, all_texts in texts.items() for text in all_texts):
            words = word_hashes(text)
            found = np.unique(shingle_hashes(words, np.array([0, len(words)]))[0])
            telling = [word_hashes(run) for run in re.findall(r"\[(.*?)\]", text)]
            whole = any(len(run) == len(words) for run in telling)
            if whole or len(words) < SHINGLE or math.ceil(least * len(found)) == len(found):
                self.short.setdefault(int(words[0]), []).append((name, words))
            else:
                self.names.append(name)
                self.sets.append(found)
                self.telling.append(telling)
        self.least = least
        #: A window is two blocks; block lengths are multiples of 8, so that templates of about one size share them.
        self.by_block: dict[int, list[int]] = {}
        for i, found in enumerate(self.sets):
            self.by_block.setdefault(math.ceil(len(found) / least / 8) * 8, []).append(i)
        self.bands = {size: max(bands(least, len(self.sets[i]), 2 * size) for i in which)
                      for size, which in self.by_block.items()}
        most = max(self.bands.values(), default=0)
        self.seeds = mix(np.arange(1, most + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        self.least_values = {size: np.array([[order(self.sets[i], seed).min() for seed in self.seeds] for i in which])
                             for size, which in self.by_block.items()}


def word_hashes(text: str) -> np.ndarray:
    return Words(pa.array([text], pa.string()), ALNUM).hashes()


def order(shingles: np.ndarray, seed: np.uint64) -> np.ndarray:
    """A random order of the shingles, another one for each seed."""
    x = shingles * seed
    return x ^ (x >> np.uint64(32))


def holds(words: np.ndarray, run: np.ndarray) -> bool:
    """Whether the words contain the run."""
    return len(words) >= len(run) and bool((np.lib.stride_tricks.sliding_window_view(words, len(run)) == run).all(1).any())


def find_short(hashes: np.ndarray, first: np.ndarray, templates: Templates) -> Iterator[tuple[int, tuple]]:
    """The short templates in texts: row, and (words held, first and last word, license, containment)."""
    for word, group in templates.short.items():
        begin = np.flatnonzero(hashes == np.uint64(word))
        row = np.searchsorted(first, begin, side="right") - 1
        for name, run in group:
            fits = begin + len(run) <= first[row + 1]
            at, of = begin[fits], row[fits]
            for k in range(1, len(run)):
                same = hashes[at + k] == run[k]
                at, of = at[same], of[same]
            for i, r in zip(at.tolist(), of.tolist()):
                low = i - int(first[r])
                yield r, (len(run), low, low + len(run) - 1, name, 1.0)


def stretches(shingles: np.ndarray, template: np.ndarray, least: float, longest: int) -> list[tuple[int, int, int]]:
    """Stretches that hold enough of a template: distinct shingles held, first and last shingle."""
    at = np.flatnonzero(np.isin(shingles, template))
    out = []
    for i, end in enumerate(np.searchsorted(at, at + longest)):
        if end - i >= least * len(template):
            new = np.unique(shingles[at[i:end]], return_index=True)[1]
            if len(new) >= least * len(template):
                out.append((len(new), int(at[i]), int(at[i + new.max()])))
    return out


def find_matches(column: pa.Array, templates: Templates) -> list[list[tuple]]:
    """For each text, its notices: (license, first word, last word, containment)."""
    words = Words(column, ALNUM)
    hashes = words.hashes()
    shingles, first = shingle_hashes(hashes, words.first)
    out: list[list[tuple]] = [[] for _ in range(len(column))]
    if not len(shingles):
        return out
    candidates: set[tuple[int, int, int, int, int]] = set()  # row, template, block, first and end shingle of the window
    cuts = {}
    for size in templates.by_block:
        count = -(-np.diff(first) // size)
        row = np.repeat(np.arange(len(count)), count)
        start = first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * size
        follows = np.append(row[1:] == row[:-1], False)
        cuts[size] = row, start, follows
    for k, seed in enumerate(templates.seeds):
        ordered = order(shingles, seed)
        for size, which in templates.by_block.items():
            if k >= templates.bands[size]:
                continue
            row, start, follows = cuts[size]
            low = np.minimum.reduceat(ordered, start)
            low = np.where(follows, np.minimum(low, np.append(low[1:], low[-1:])), low)
            for i, value in zip(which, templates.least_values[size][:, k]):
                for at in np.flatnonzero(low == value):
                    end = min(int(start[at]) + 2 * size, int(first[row[at] + 1]))
                    candidates.add((int(row[at]), i, size, int(start[at]), end))
    found: dict[int, set[tuple[int, int, int, str, float]]] = {}  # row: words held, first and last word, license, containment
    for row, match in find_short(hashes, words.first, templates):
        found.setdefault(row, set()).add(match)
    for row, i, size, start, end in candidates:
        template = templates.sets[i]
        for held, low, high in stretches(shingles[start:end], template, templates.least, size):
            low, high = int(start - first[row]) + low, int(start - first[row]) + high + SHINGLE - 1
            high = min(high, int(words.per_row[row]) - 1)
            inside = hashes[words.first[row] + low:words.first[row] + high + 1]
            if all(holds(inside, run) for run in templates.telling[i]):
                found.setdefault(row, set()).add((held + SHINGLE - 1, low, high, templates.names[i], held / len(template)))
    for row, matches in found.items():
        taken = np.zeros(words.per_row[row], bool)
        for _, low, high, name, held in sorted(matches, key=lambda m: (-m[0], m[2] - m[1], m)):
            if not taken[low:high + 1].any():
                taken[low:high + 1] = True
                out[row].append((name, low, high, held))
        out[row].sort(key=lambda m: m[1])
    return out


def scan_licenses(docs: DataFrame, texts: dict[str, list[str]] | None = None, least: float = 0.75, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add `licenses`: the notices in each text, with the words they cover (0-based) and their containment."""
    templates = Templates(texts or TEMPLATES, least)
    fields = ("license", "first_word", "last_word", "containment")
    return map_texts(docs, lambda column: [[[dict(zip(fields, m)) for m in found] for found in find_matches(column, templates)]],
                     f"licenses {MATCHES}", text, keep)
