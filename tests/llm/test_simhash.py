import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.simhash import fingerprint, near_duplicate_groups, similar_fingerprints, without_near_duplicates
from tests.llm.texts import text, words


def majority(value: str | None) -> int:
    found = (value or "").lower().split()
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    bits = Counter(i for s in shingles for i in range(64) if xxhash.xxh64_intdigest(s.encode(), seed=42) >> i & 1)
    return sum(1 << i for i, n in bits.items() if 2 * n > len(shingles))


def test_fingerprints_are_the_majority_of_shingle_hashes(spark):
    texts = [None, "", " \n\t", "One", "one two", "a b c", text(50, 1), "x " * 70_000, "ä\x0bö\x0cü\rß"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprint(F.col("text")).alias("value")).collect()
    assert [row.value % 2**64 for row in rows] == [majority(row.text) for row in rows]


def test_finds_every_pair_within_three_bits(spark):
    chance = random.Random(5)
    values = {chance.getrandbits(64) for _ in range(300)}
    for value in list(values)[:100]:
        for bits in (1, 3, 4):
            values.add(value ^ sum(1 << i for i in chance.sample(range(64), bits)))
    values = [v - 2**64 if v >= 2**63 else v for v in values]
    pairs = similar_fingerprints(spark.createDataFrame(list(enumerate(values)), "id long, fingerprint long")).collect()
    near = {(i, j) for i, a in enumerate(values) for j, b in enumerate(values) if i < j and ((a ^ b) % 2**64).bit_count() <= 3}
    assert len(near) > 100 and sorted(tuple(sorted(pair)) for pair in pairs) == sorted(near)


def test_components_of_a_path_a_star_and_loops(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    links = path + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (None, 3), (160, 120), (160, 120)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 161)}


def test_groups_keep_one_document_each(spark):
    long = words(2000, 3)
    rows = [(5, " ".join(long)), (2, " ".join(long[:-1])), (9, " ".join(long[1:])), (1, text(60, 4)), (3, None), (4, ""), (6, " "),
            (7, text(60, 5)), (7, text(60, 5)), (None, text(60, 6)), (8, text(60, 7).upper()), (10, text(60, 7))]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, component_id string")
    groups = {row.doc_id: row.component_id for row in near_duplicate_groups(docs).collect()}
    assert groups == {5: 2, 2: 2, 9: 2, 1: 1, 3: 3, 4: 3, 6: 3, 7: 7, None: None, 8: 8, 10: 8}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 2, 3, 7, 8]
    assert without_near_duplicates(docs.limit(0)).isEmpty()
