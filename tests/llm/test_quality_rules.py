import re
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm.quality_rules import binomial_tail, judge_quality, safe_cutoff, text_counts
from tests.llm.texts import text


def counted(value: str | None) -> tuple:
    value = value or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", value)
    windows = Counter(zip(found, found[1:], found[2:]))
    repeated = {j for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in value.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", value)), len(lines) - len(set(lines)), len(repeated),
            sum(c.isascii() and c.isprintable() and not c.isalnum() and c != " " for c in value))


def test_counts_equal_counting_by_hand(spark):
    texts = [None, "", "\n\n", "a b c a b c", "a a a a", "line one\nline one\n \n \nline one ", "ü## é|<> 😀", text(400, 1) + "\n" + text(400, 1),
             "x\r\nx\r\nx", "no repeats here at all", "w " * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", text_counts(F.col("text")).alias("c")).collect()
    assert [tuple(row.c) for row in rows] == [counted(row.text) for row in rows]


def test_binomial_tail_and_cutoffs():
    for most, size, rate in ((0, 10, 0.1), (3, 10, 0.3), (10, 10, 0.3), (40, 1000, 0.05)):
        assert binomial_tail(most, size, rate) == pytest.approx(sum(comb(size, i) * rate**i * (1 - rate) ** (size - i) for i in range(most + 1)))
    score, count = np.array([0, 5, 30, 90]), np.array([9700, 200, 95, 5])
    assert safe_cutoff(score, count, limit=0.02, level=0.01) == 5  # 100 of 10,000 lie above, 300 would be too many
    assert safe_cutoff(score, count // 100, limit=0.02, level=0.01) == 100  # too few to prove anything


def test_rejects_junk_and_keeps_its_promise_for_good_texts(spark):
    good = [(i, text(60, i), ["en", None][i % 2]) for i in range(1600)]
    junk = [(2000 + i, text(60, i).replace(" ", "%%% "), ["en", None, "unlabelled"][i % 3]) for i in range(60)]
    docs = spark.createDataFrame(good + junk + [(5000, None, "en"), (5000, None, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, None) for i in range(1600)] + [(2000, 0, "x")], "doc_id long, quality int, stratum string")
    rows = judge_quality(docs, labels).collect()
    assert len(rows) == 1662
    rejected = [row.doc_id for row in rows if not row.kept]
    assert sum(i < 2000 for i in rejected) <= 0.04 * 1600
    assert {i for i in rejected if i >= 2000} == {2000 + i for i in range(60) if i % 3 < 2}
    assert all(row.kept for row in judge_quality(docs.where("doc_id >= 2000"), labels.limit(0)).collect())
