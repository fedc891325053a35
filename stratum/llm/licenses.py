"""Find the licence of every file of a tree, from its own text or from its directory.

Licence notices are short passages, and licence files are long ones, so every line and every paragraph of a text is
compared with notice templates: by the cosine of TF-IDF vectors, with document frequencies counted over all files.  A
passage without any of a template's weightiest words can't be similar enough, which spares nearly all passages.

Related licences share most of their wording, so a notice counts only if the terms that tell relatives apart agree: its
version, and words such as "lesser" or "non-commercial".  Where those stand elsewhere in the file, as the clauses of BSD
licences do, the whole file is asked.  A passage that leaves them open says nothing.  SPDX identifiers are taken as they are.

A file without a notice of its own has the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.saved import saved

#: Cosine from which a passage counts as a notice.
SIMILARITY = 0.7



def _gnu(name: str, version: str) -> list[str]:
    licence = f"GNU {name}General Public License"
    return [f"licensed under the {licence}, version {version}",
            f"you can redistribute it and/or modify it under the terms of the {licence} as published by the Free Software "
            f"Foundation, either version {version} of the License, or (at your option) any later version"]


def _creative_commons(terms: str, version: str) -> list[str]:
    names = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    name = "-".join(names[term] for term in terms.split("-"))
    return [f"Licensed under CC {terms} {version}", f"licensed under a Creative Commons {name} {version} International License"]


#: Wording by which each licence, named by its SPDX identifier, is declared.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
                   "the License"],
    "BSD-2-Clause": ["licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["licensed under the BSD 3-Clause License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files, to deal in the Software without restriction"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "AGPL-3.0": _gnu("Affero ", "3"), "GPL-2.0": _gnu("", "2"), "GPL-3.0": _gnu("", "3"),
    "LGPL-2.1": _gnu("Lesser ", "2.1"), "LGPL-3.0": _gnu("Lesser ", "3"),
    **{f"CC-{terms}-{version}": _creative_commons(terms, version)
       for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")},
}
#: Wording that several licences share, and the clauses that a file with each of them has.
SHARED_NOTICE = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met")
CLAUSES = {"reproduce": r"binary form must reproduce", "endorse": r"used to\s+endorse", "advertise": r"advertising materials"}
SHARED_BY = {"BSD-2-Clause": "reproduce", "BSD-3-Clause": "reproduce endorse", "BSD-4-Clause": "reproduce endorse advertise"}
#: What a passage must agree on with a notice.
TERMS = {"affero": r"affero|\bagpl", "lesser": r"(lesser|library) general public|\blgpl", "nc": r"non-?commercial|\bnc\b",
         "nd": r"no-?deriv|\bnd\b", "sa": r"share-?alike|\bsa\b"}
_VERSION = r"(?i)(?:\bversion|\bv\.?|\bby|\bnc|\bnd|\bsa|\battribution[a-z -]*|\bgpl[v-]*|\bbsd) *([0-9]+(?:\.[1-9])?)"
#: An identifier outweighs any wording.
_IDENTIFIED = 2.0
_SPDX = r"SPDX-License-Identifier:[ \t]*(\(?[\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)"

_WORD_BREAK = "[^a-z0-9]+"
_LICENCE_FILE = r"(?i)^(un)?licen[cs]e|^copying"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORD_BREAK), "")


def _notice_words(notice: str) -> Counter:
    return Counter(word for word in re.split(_WORD_BREAK, notice.lower()) if word)


def _present(text: Column, patterns: dict[str, str]) -> Column:
    """The names of the patterns that the text matches, in order and parted by blanks."""
    return F.concat_ws(" ", *(F.when(text.rlike(f"(?i){pattern}"), name) for name, pattern in patterns.items()))


def _terms(notice: str) -> str:
    return " ".join(name for name, pattern in TERMS.items() if re.search(pattern, notice, re.IGNORECASE))


def _version(notice: str) -> str:
    found = re.search(_VERSION, notice)
    return found[1] if found else ""


def _rarities(files: DataFrame, total: int) -> DataFrame:
    """``word`` and ``rarity``, its inverse document frequency, of every word of the ``total`` files."""
    found = files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").count()
    return found.select("word", (1 + F.ln(F.lit(1.0 + total) / (1 + F.col("count")))).alias("rarity"))


def _vectors(notices: list[tuple[str, str]], rarity: dict[str, float]) -> list[dict[str, float]]:
    """The notices as TF-IDF vectors of length 1."""
    out = []
    for _, notice in notices:
        vector = {word: (1 + math.log(count)) * rarity[word] for word, count in _notice_words(notice).items()}
        length = math.sqrt(sum(x * x for x in vector.values()))
        out.append({word: x / length for word, x in vector.items()})
    return out


def _needed_words(vectors: list[dict[str, float]], similarity: float) -> list[str]:
    """Words of which every similar passage has at least one: without them too little of any notice is left."""
    needed = set()
    for vector in vectors:
        left = 1.0
        for word, weight in sorted(vector.items(), key=lambda item: -item[1]):
            if left < similarity**2:
                break
            needed.add(word)
            left -= weight * weight
    return sorted(needed)


def _candidate_words(files: DataFrame, hint: str) -> DataFrame:
    """How often each word occurs in every line and paragraph that matches ``hint``, and what it has ``said`` of its terms."""
    candidates = files.where(F.col("id").isNotNull() & F.col("text").rlike(hint))
    pieces = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n")))
    # Columns made before rows multiply are computed once per text or passage, not for each row.
    candidates = candidates.select("id", _present(F.col("text"), CLAUSES).alias("clauses"), pieces.alias("pieces"))
    passages = candidates.select("id", "clauses", F.posexplode("pieces").alias("passage", "text")).where(F.col("text").rlike(hint))
    agreed = F.struct(_present(F.col("text"), TERMS).alias("terms"), F.regexp_extract("text", _VERSION, 1).alias("version"), "clauses")
    words = passages.select("id", "passage", agreed.alias("said"), _words(F.col("text")).alias("words"))
    words = words.select("id", "passage", "said", F.explode("words").alias("word"))
    return words.groupBy("id", "passage", "said", "word").count()


def _weights_by_word(vectors: list[dict[str, float]], words: list[str]) -> Column:
    """A map from each word to its weight in every notice that has it."""
    entries = []
    for word in words:
        weights = [F.struct(F.lit(i).alias("notice"), F.lit(vector[word]).alias("weight"))
                   for i, vector in enumerate(vectors) if word in vector]
        entries += [F.lit(word), F.array(*weights)]
    return F.create_map(*entries)


def notices_in_texts(files: DataFrame, *, similarity: float = SIMILARITY,
                     notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``id``, ``licence`` and ``score`` of the most similar notice in each file (``id``, ``text``) that has one."""
    templates = [(licence, notice) for licence, wordings in (notices or NOTICES).items() for notice in wordings]
    expected = [(_terms(notice), _version(notice), None) for _, notice in templates]
    if notices is None:
        templates += [(licence, SHARED_NOTICE) for licence in SHARED_BY]
        expected += [("", "", clauses) for clauses in SHARED_BY.values()]
    total = files.count()
    rarities = saved(_rarities(files, total), "rarities")
    wording = sorted({word for _, notice in templates for word in _notice_words(notice)})
    rarity = dict.fromkeys(wording, 1 + math.log(1 + total)) | dict(rarities.where(F.col("word").isin(wording)).collect())
    vectors = _vectors(templates, rarity)
    words = _candidate_words(files, rf"(?i)\b(?:{'|'.join(_needed_words(vectors, similarity))})\b")

    valued = words.join(rarities, "word").select("id", "passage", "said", "word", ((1 + F.ln("count")) * F.col("rarity")).alias("value"))
    # Products with each notice's vector; notice -1 stands for the passage itself and gathers its squared length.
    own = F.array(F.struct(F.lit(-1).alias("notice"), F.col("value").alias("weight")))
    known = F.coalesce(_weights_by_word(vectors, wording)[F.col("word")], F.slice(own, 1, 0))
    products = (valued.select("id", "passage", "said", "value", F.inline(F.concat(own, known)))
                .groupBy("id", "passage", "said", "notice").agg(F.sum(F.col("value") * F.col("weight")).alias("product")))
    wanted = F.get(F.array(*(F.struct(*map(F.lit, terms)) for terms in expected)), F.col("notice"))
    agrees = ((F.col("said.terms") == wanted["col1"]) & wanted["col2"].isin("", F.col("said.version"))
              & F.coalesce(F.col("said.clauses") == wanted["col3"], F.lit(True)))
    best = products.groupBy("id", "passage").agg(
        F.max(F.when((F.col("notice") >= 0) & agrees, F.struct("product", "notice"))).alias("best"),
        F.max(F.when(F.col("notice") < 0, F.col("product"))).alias("squares"))
    cosine = F.least(F.lit(1.0), F.col("best.product") / F.sqrt("squares"))
    matches = best.where("best IS NOT NULL").select("id", F.struct(cosine.alias("score"), "best.notice").alias("match"))
    names = F.array(*(F.lit(licence) for licence, _ in templates))
    similar = matches.where(F.col("match.score") >= similarity).select("id", F.get(names, F.col("match.notice")).alias("licence"), "match.score")
    named = files.select("id", F.regexp_extract("text", _SPDX, 1).alias("licence")).where("id IS NOT NULL AND licence != ''")
    named = named.select("id", F.regexp_replace("licence", "-(only|or-later)\\b|[()]", "").alias("licence"), F.lit(_IDENTIFIED).alias("score"))
    best = similar.unionByName(named).groupBy("id").agg(F.max(F.struct("score", "licence")).alias("match"))
    return best.select("id", "match.licence", F.least("match.score", F.lit(1.0)).alias("score"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def inherited_licences(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """``directory``, ``licence`` and ``licensed_directory``: the nearest one at or above it that is ``licensed``."""
    parts = F.when(F.col("directory") == "", F.array().cast("array<string>")).otherwise(F.split("directory", "/"))
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(
        depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("licensed_directory")))
    nearest = F.max_by(F.struct("licence", "licensed_directory"), "depth")
    return (directories.select("directory", F.inline(above)).join(licensed, "licensed_directory")
            .groupBy("directory").agg(nearest.alias("nearest")).select("directory", "nearest.*"))


def scan_licences(files: DataFrame, *, file_id: str = "doc_id", path: str = "path", text: str = "text",
                  similarity: float = SIMILARITY) -> DataFrame:
    """Per file: ``file_id``, ``licence``, ``score`` and ``licensed_directory``.

    ``score`` is the cosine of the file's own notice; an inherited licence has none, but the directory it comes from.
    Licence files are those named like LICENSE or COPYING; of several in a directory the clearest counts.  All three
    are null for files without a licence.  A null text has no notice and a null path no directory; a null id finds no
    notice, and rows that repeat an id share the best notice of all of them.
    """
    named = files.select(F.col(file_id).alias("id"), F.col(path).alias("path"), _directory(F.col(path)).alias("directory"))
    texts = files.select(F.col(file_id).alias("id"), F.col(text).alias("text"))
    own = saved(notices_in_texts(texts, similarity=similarity), "notices")
    licensed = (named.where(F.regexp_extract("path", "([^/]*)$", 1).rlike(_LICENCE_FILE)).join(own, "id")
                .groupBy(F.col("directory").alias("licensed_directory"))
                .agg(F.max_by("licence", F.struct("score", "licence")).alias("licence")))
    directories = named.select("directory").where("directory IS NOT NULL").distinct()
    inherited = saved(inherited_licences(directories, licensed), "inherited").withColumnRenamed("licence", "inherited")
    return named.join(own, "id", "left").join(inherited, "directory", "left").select(
        F.col("id").alias(file_id), F.coalesce("licence", "inherited").alias("licence"), "score",
        F.when(F.col("licence").isNull(), F.col("licensed_directory")).alias("licensed_directory"))
