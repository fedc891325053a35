import re

import pytest

from stratum.llm.decontamination import find_contamination, is_contaminated
from tests.llm.texts import text, words

PASSAGE = 13
ITEMS = [("a", text(40, 1)), ("b", text(13, 2).upper()), ("c", "Short answer, 42!"), ("c", text(20, 3)), ("d", None), (None, text(20, 4)),
         ("e", "..."), ("f", " ".join(["same"] * 20)), ("g", text(12, 5))]


def expected(text: str | None, items: list[tuple]) -> tuple:
    """Count words in item passages by comparing every window."""
    def split(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))

    own, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(PASSAGE, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(name)
    found.discard(None)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_equals_comparing_every_window(spark, block_chars):
    a, b, g = (words(n, seed) for n, seed in ((40, 1), (13, 2), (12, 5)))
    texts = [
        None, "", " .,! ", "one", text(300, 9), " ".join(a), " ".join(words(30, 7) + a[5:18] + words(30, 8)),
        " ".join(words(30, 7) + a[5:17] + words(30, 8)), "-".join(a[:20] + a[10:30] + b), "x short ANSWER 42 y", "short answer 43",
        " ".join(["same"] * 500), " ".join(["same"] * 12), " ".join(words(5, 1, "de") + g), " ".join(words(200_000, 11) + a[20:40]),
        text(20, 4),
    ]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts + texts[:6])], "doc_id int, text string, contamination string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = find_contamination(docs, items, block_chars=block_chars).collect()
    assert len(rows) == len(texts) + 6
    for row in rows:
        hits = row.contamination
        assert (hits.n_words, hits.n_hit, hits["items"]) == expected(row.text, ITEMS), row.doc_id
        assert sum(span.last - span.first + 1 for span in hits.spans) == hits.n_hit


def test_a_shared_preamble_names_all_its_items(spark):
    """Items with a common start differ in the passages that reach into their own text."""
    preamble = words(20, 1)
    items = [(f"i{i:03}", " ".join(preamble + words(15, 100 + i))) for i in range(300)]
    texts = [" ".join(words(9, 2) + preamble + words(9, 3)), " ".join(preamble + words(15, 107)), " ".join(words(12, 107))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect():
        hits = row.contamination
        assert (hits.n_words, hits.n_hit, hits["items"]) == expected(row.text, items), row.doc_id


def test_without_items_or_documents_nothing_is_hit(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id int, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    found = find_contamination(docs, items)
    assert found.first().contamination.n_hit == 0
    assert found.where(is_contaminated(found.contamination)).isEmpty()
    assert find_contamination(docs.limit(0), items, into="hits").columns == ["doc_id", "text", "hits"]
