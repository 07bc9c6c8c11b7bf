"""Which licence each file of a tree is under.

Whole files are compared with full licence texts, and the words around each mention of a licence with
standard headers, short licences and titles, by the cosine of their TF-IDF vectors. SPDX identifiers
are read as they stand. A file without a licence of its own takes that of the licence file in its
nearest ancestor folder.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelife.llm.tables import text_or_empty, tidy, written

#: Full licence texts, each named after its licence.
TEXTS = Path(__file__).with_name("licence_texts")
#: The GNU licences: short name, the word in the full name, and versions.
GNU = {"GPL": ("", ("2.0", "3.0")), "LGPL": ("Lesser ", ("2.1", "3.0")), "AGPL": ("Affero ", ("3.0",))}
GNU_NOTICES = (
    "it under the terms of the GNU {word}General Public License as published by the Free Software Foundation; "
    "either version {version} of the License, or (at your option) any later version",
    "it under the terms of the GNU {word}General Public License version {version} as published by the Free Software Foundation",
    "licensed under the GNU {word}General Public License, version {version}",
    "GNU {word}General Public License version {version}", "licensed under the {name} version {version}",
    "licensed under the GNU {name} version {version}", "{name} version {version} license",
)
CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
CREATIVE_COMMONS_NOTICES = (
    "Licensed under CC {code} 4.0", "Creative Commons {words} 4.0 International License",
    "Creative Commons {words} 4.0 International Public License", "creativecommons.org/licenses/{code}/4.0",
)
#: Standard headers, titles and sentences of the other licences.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Licensed under the Apache License, Version 2.0", "Apache License Version 2.0", "Apache License 2.0", "Apache 2.0 License",
    ),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "MIT License", "Licensed under MIT"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
        "Redistribution and use in source and binary forms are permitted under the BSD License",
    ),
    "ISC": ("ISC License", "Licensed under the ISC License"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
        "Mozilla Public License Version 2.0", "Mozilla Public License 2.0",
    ),
    # Without a version number, any version may be chosen.
    "GPL-1.0-or-later": ("GNU General Public License",),
    "LGPL-2.0-or-later": ("GNU Lesser General Public License", "GNU Library General Public License"),
}
#: Every notice has one of these.
SIGN = r"(?i)licen[sc]e|copyright|redistribution|spdx"
TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
ANCHOR = re.compile(r"license|copyright|redistribution|permission")
SAME = {"licence": "license", "licenced": "licensed", "licences": "licenses", "version": "v"}
_ID = r"\(*[a-z0-9][a-z0-9.+:-]*\)*"
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:and|or|with)[ \t]+{_ID})*)", re.I)
#: Longer templates are compared with whole files.
LONGEST_NOTICE = 400
#: Other versions of a long licence share most of its words, so whole files must score at least this.
LEAST_WHOLE = 0.9
#: In shorter templates a number is the licence's version, so it must be there.
LONGEST_TITLE = 60


@lru_cache(maxsize=1)
def known_templates() -> dict[str, tuple[str, ...]]:
    """For each licence its full text, standard headers, titles and usual sentences."""
    found = defaultdict(tuple, NOTICES)
    for name, (word, versions) in GNU.items():
        for v in versions:
            found[f"{name}-{v}"] += tuple(n.format(word=word, version=v, name=name) for n in GNU_NOTICES)
    found["AGPL-3.0"] += ("GNU Affero General Public License",)
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        words = "-".join(CREATIVE_COMMONS[c] for c in code.split("-"))
        found[f"CC-{code}-4.0"] += tuple(n.format(code=code, words=words) for n in CREATIVE_COMMONS_NOTICES)
    for path in sorted(TEXTS.glob("*.txt")):
        found[path.stem] += (path.read_text(encoding="utf-8"),)
    return dict(found)


def terms(text: str) -> list[str]:
    """Words and numbers; versions match with and without a trailing .0."""
    found = TERM.findall(re.sub(r"gplv(?=[0-9])", "gpl v", text.lower()))
    return [SAME.get(t, t.removesuffix(".0")) for t in found]


def declared(text: str) -> str | None:
    """The licence expression of the first SPDX identifier, with versions named as in the templates."""
    found = SPDX.search(text)
    if not found:
        return None
    names = {n.lower(): n for n in known_templates()}
    parts = re.findall(r"[()]|[^\s()]+", found[1])
    plain = [re.sub(r"(?i)(-only|-or-later|\+)$", "", p) for p in parts]
    text = " ".join(names.get(p.lower(), names.get(q.lower(), p)) for p, q in zip(parts, plain, strict=True))
    return text.replace("( ", "(").replace(" )", ")")


class Matcher:
    """Compares texts with templates. A term weighs more the fewer templates have it."""

    def __init__(self, templates: dict[str, tuple[str, ...]], least: float):
        self.least = least
        split = [(name, terms(t)) for name, own in templates.items() for t in own]
        seen = Counter(t for _, own in split for t in set(own))
        self.idf = {t: math.log(1 + len(split) / n) for t, n in seen.items()}
        # A term that no template has weighs as much as one that a single template has.
        self.unknown = math.log(1 + len(split))
        self.whole: list[tuple] = []
        self.notices: dict[str, list[tuple]] = defaultdict(list)
        for name, own in split:
            vector, length = self.vector(own)
            at = next((i for i, t in enumerate(own) if ANCHOR.match(t)), None)
            if len(own) > LONGEST_NOTICE or at is None:
                self.whole.append((name, vector, length))
            else:
                numbers = {t for t in own if t[0].isdigit()} if len(own) <= LONGEST_TITLE else set()
                self.notices[own[at]].append((name, vector, length, at, len(own), numbers))

    def vector(self, own: list[str]) -> tuple[dict[str, float], float]:
        found = {t: (1 + math.log(n)) * self.idf.get(t, self.unknown) for t, n in Counter(own).items()}
        return found, math.sqrt(sum(w * w for w in found.values()))

    def best(self, text: str) -> tuple[str, float, float] | None:
        """Licence, score and weight of the match that covers most, if any scores ``least``.

        The weight is what the text shares with the template: a whole licence outweighs a title in it.
        """
        if licence := declared(text):
            return licence, 1.0, math.inf
        own, found = terms(text), []

        def compare(
            name: str, there: tuple[dict[str, float], float], vector: dict[str, float], length: float, least: float
        ) -> None:
            shared = sum(w * there[0].get(t, 0.0) for t, w in vector.items()) / length
            if there[1] and shared / there[1] >= least:
                found.append((shared, min(1.0, shared / there[1]), name))

        everything = self.vector(own)
        for name, vector, length in self.whole:
            compare(name, everything, vector, length, max(self.least, LEAST_WHOLE))
        for i, term in enumerate(own):
            windows: dict[tuple[int, int], tuple] = {}
            for name, vector, length, at, size, numbers in self.notices.get(term, ()):
                place = max(0, i - at), i - at + size
                if place not in windows:
                    windows[place] = self.vector(own[place[0]:place[1]])
                if numbers <= windows[place][0].keys():
                    compare(name, windows[place], vector, length, self.least)
        if not found:
            return None
        weight, score, name = max(found)
        return name, score, weight


def own_licences(files: DataFrame, templates: dict[str, tuple[str, ...]], least: float) -> DataFrame:
    """path, licence, score and weight of the best match in each file that has one."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(templates, least)
        for batch in batches:
            found = [(p, *best) for p, t in zip(batch["path"], batch["text"], strict=True) if (best := matcher.best(t))]
            yield pd.DataFrame(found, columns=["path", "licence", "score", "weight"])

    matched = files.where(text_or_empty().rlike(SIGN)).select("path", "text").mapInPandas(
        match, "path string, licence string, score double, weight double"
    )
    return matched.groupBy("path").agg(F.max(F.struct("weight", "score", "licence")).alias("best")).select(
        "path", "best.licence", "best.score", "best.weight"
    )


@tidy
def scan(
    files: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, least: float = 0.6,
    licence_file: str = r"(?i)^(licen[sc]e|copying|notice)(\..*)?$",
) -> DataFrame:
    """path, licence, score and from_path for each distinct path of ``files`` (path, text).

    ``from_path`` is the file itself, or the licence file of the nearest ancestor folder. All three are
    NULL if neither says anything. A NULL text says nothing, and a row without a path is left out. Of
    several notices the one that covers most counts, of several licence files in a folder likewise, then
    the last by name. An empty table gives an empty result; other columns are ignored.
    """
    paths = files.where("path is not null").select("path", "text")
    own = written(own_licences(paths, templates or known_templates(), least), "file-licences")
    folder, name = F.regexp_extract("path", r"^(.*)/[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    folders = own.where(name.rlike(licence_file)).groupBy(folder.alias("folder")).agg(
        F.max_by(F.struct("licence", "score", "path"), F.struct("weight", "score", F.col("path"))).alias("given")
    )
    bare = paths.select("path").distinct().join(own, "path", "left_anti").withColumn("parts", F.split(folder, "/"))
    above = bare.select("path", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("parts")), lambda n: F.array_join(F.slice("parts", 1, n), "/"))).alias("folder"))
    nearest = above.distinct().join(written(folders, "folder-licences"), "folder").groupBy("path").agg(
        F.max_by("given", F.length("folder")).alias("given")
    )
    inherited = bare.select("path").join(nearest, "path", "left").select(
        "path", "given.licence", "given.score", F.col("given.path").alias("from_path")
    )
    return own.select("path", "licence", "score", F.col("path").alias("from_path")).union(inherited)
