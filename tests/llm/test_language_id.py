import numpy as np

from stratum.llm.language_id import identify_language, learn_languages
from tests.llm.texts import text


def test_tells_languages_of_held_out_texts(spark):
    rows = [(i, text(20 + i % 50, i, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 120)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, language string")
    odd = spark.createDataFrame([(900, None, "en"), (901, "", "en"), (902, "12 + 30!", "en"), (903, text(30, 1), None), (904, "щука жук", None),
                                 (905, text(100_000, 3, "de"), None)], docs.schema)
    model = learn_languages(docs.where("doc_id < 240").union(odd.where("doc_id < 904")), language="language")
    assert set(model.languages) == {"en", "de", "fr"} and len(model.languages) > 3
    found = {row.doc_id: row.language for row in identify_language(docs.union(odd), model).collect()}
    assert len(found) == 366 and all(0 <= row.score <= 1 for row in found.values())
    assert np.mean([found[i].lang == lang for i, _, lang in rows[240:]]) == 1
    assert np.mean([found[i].rejected for i, _, _ in rows[:240]]) < 0.1
    assert [found[i].lang for i in (900, 901, 902, 903, 905)] == ["und", "und", "und", "en", "de"]
    assert found[904].rejected  # a script that no example has


def test_copies_do_not_crowd_out_a_language(spark):
    rows = [(text(30, i, lang), lang, 40_000 if (i, lang) == (0, "fr") else 1) for i in range(5) for lang in ("en", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string, copies int").selectExpr("text", "lang", "explode(sequence(1, copies))")
    model = learn_languages(docs, centroids=5)
    assert model.languages.count("fr") == model.languages.count("en") == 5


def test_without_examples_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, lang string")
    model = learn_languages(docs)
    assert identify_language(docs, model).first().language.lang == "und"
    assert identify_language(docs.limit(0), model).isEmpty()
