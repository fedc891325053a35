from stratum.llm.licenses import NOTICES, scan_licences
from tests.llm.texts import text


def scan(spark, rows):
    files = spark.createDataFrame([(i, path, body, "x") for i, (path, body) in enumerate(rows)], "doc_id int, path string, text string, licence string")
    return [tuple(row)[1:] for row in scan_licences(files).orderBy("doc_id").collect()]


def test_finds_every_notice_within_other_text(spark):
    wordings = [(licence, notice) for licence, notices in NOTICES.items() for notice in notices]
    rows = [(f"d{i}/f.py", f"{text(50, i)}\n# {notice.upper()}.\n{text(50, i + 1)}") for i, (_, notice) in enumerate(wordings)]
    rows += [(f"p{i}.txt", text(300, i)) for i in range(60)] + [("q.txt", "He has a licence to fish, under the terms of the lake.")]
    found = scan(spark, rows)
    assert [row[0] for row in found] == [licence for licence, _ in wordings] + [None] * 61
    assert all(row[1] > 0.99 for row in found[:len(wordings)])


def test_inherits_from_the_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    found = scan(spark, [
        ("LICENSE", mit), ("a/b/COPYING", apache), ("a/b/c/d/x.py", "x"), ("a/b/y.py", None), ("a/z.py", ""), ("a/b/own.py", mit),
        ("ab/w.py", "w"), (None, "no path"), (None, apache), ("a/b/notice.txt", "All rights kept."), ("a/b/c/LICENSE.md", "Ask us."),
        *(("plain.txt", text(20, i)) for i in range(30))])
    licences = [(row[0], row[2]) for row in found]
    assert licences[:11] == [("MIT", None), ("Apache-2.0", None), ("Apache-2.0", "a/b"), ("Apache-2.0", "a/b"), ("MIT", ""), ("MIT", None),
                             ("MIT", ""), (None, None), ("Apache-2.0", None), ("Apache-2.0", "a/b"), ("Apache-2.0", "a/b")]


def test_a_licence_without_a_template_is_not_taken_for_another(spark):
    rows = ["Licensed under the ISC License", "Licensed under the Educational Community License, Version 2.0", "Licensed under the MIT License"]
    rows += [f"{text(20, i)} under the bridge, version 2.0" for i in range(200)]
    assert [row[0] for row in scan(spark, [(f"{i}.txt", row) for i, row in enumerate(rows)])] == [None, None, "MIT"] + [None] * 200


def test_no_files_and_no_licences(spark):
    assert scan(spark, []) == []
    assert scan(spark, [("a.txt", "hello"), ("a.txt", "hello")]) == [(None, None, None)] * 2


def test_related_licences_are_told_apart(spark):
    gnu = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public\nLicense as "
           "published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version.")
    bsd = ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
           "1. Redistributions of source code must retain the above copyright notice.",
           "2. Redistributions in binary form must reproduce the above copyright notice.",
           "3. Neither the name of the holder nor the names of its contributors may be used to endorse products."]
    creative = "This work is licensed under a Creative Commons {} International License."
    expected = {
        gnu.format("Lesser", "2.1"): "LGPL-2.1", gnu.format("Lesser", "3"): "LGPL-3.0", gnu.format("Library", "2"): None,
        gnu.format("Affero", "3"): "AGPL-3.0", gnu.format("", "2"): "GPL-2.0", gnu.format("", "3"): "GPL-3.0",
        "\n\n".join(bsd[:3]): "BSD-2-Clause", "\n\n".join(bsd): "BSD-3-Clause", bsd[0]: None,
        creative.format("Attribution-NoDerivatives 4.0"): "CC-BY-ND-4.0", creative.format("Attribution 2.5"): None,
        creative.format("Attribution-NonCommercial-ShareAlike 4.0"): "CC-BY-NC-SA-4.0", "Licensed under CC BY 3.0": "CC-BY-3.0",
        "# SPDX-License-Identifier: MIT": "MIT", "/* SPDX-License-Identifier: GPL-2.0-only OR MIT */": "GPL-2.0 OR MIT"}
    rows = [*expected, *(text(40, i) for i in range(80))]
    found = scan(spark, [(f"d{i}/f.c", row) for i, row in enumerate(rows)])
    assert {row: licence for row, (licence, *_) in zip(expected, found)} == expected
    assert all(licence is None for licence, *_ in found[len(expected):])
