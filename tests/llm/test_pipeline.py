import pytest

import corpus_pipeline
from tests.llm.texts import text

PASSAGE = text(20, 500)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small corpus, made up for the test: good texts, junk, copies, a benchmark passage and personal data."""
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text(60, i, lang), lang, "s", 1.5) for i, lang in enumerate(["en", "en", "de"] * 80)]
    docs += [(1000 + i, text(60, 300 + i).replace(" ", "## "), "en", "s", None) for i in range(60)]
    docs += [(2000, docs[3][1], None, None, None), (2001, f"{text(60, 900)} {PASSAGE}", "en", None, None),
             (2002, f"{text(60, 901)} jo.7@example.com", None, None, None), (2003, None, None, None, None)]
    labels = [(i, 1, 0) for i in range(0, 240, 2)] + [(1000 + i, 0, 0) for i in range(0, 60, 2)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, copies double").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_does_its_work(spark, folder):
    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert len([i for i in kept if i < 240]) > 230 and not any(1000 <= i < 2002 for i in kept)
    assert "jo.7@" not in kept[2002].text and "@example.com" in kept[2002].text
    assert min(row.copies for row in kept.values()) == 1
    assert sum(kept[i].rate for i in kept if i % 3 == 2 and i < 240) > 1.5 * 80


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        none = stage(spark, docs.limit(0), folder)
        assert none.isEmpty() and set(docs.columns) <= set(none.columns), name
