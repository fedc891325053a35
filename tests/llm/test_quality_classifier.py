import random

import numpy as np
from pyspark.sql import functions as F

from stratum.llm.quality_classifier import grades_from_labels, learn_grades, rate_text
from tests.llm.texts import words


def example(i: int) -> tuple[int, str, int]:
    """Grade 0 is full of marks, grade 1 has a few rude words, grade 2 is plain; made up for the test."""
    grade, chance = i % 3, random.Random(i)
    found = words(80, i)
    if grade == 0:
        found = [word + "##" for word in found]
    if grade == 1:
        for rude in ("bogus", "rotten", "vile", "foul", "nasty"):
            found.insert(chance.randrange(len(found)), rude)
    return i, " ".join(found), grade


def test_grades_held_out_texts(spark):
    rows = [example(i) for i in range(900)]
    docs = spark.createDataFrame([row[:2] for row in rows] + [(None, "no id"), (5000, None), (5001, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows[:600]] + [(None, 2), (1, None)], "doc_id long, grade int")
    model = learn_grades(docs, ratings)
    assert (np.diff(model.thresholds) > 0).all()
    found = docs.select("doc_id", rate_text(F.col("text"), model).alias("r")).collect()
    assert len(found) == 903 and all(0 <= row.r.top_probability <= row.r.expected_grade <= 2 for row in found)
    right = [round(row.r.expected_grade) == row.doc_id % 3 for row in found if row.doc_id and 600 <= row.doc_id < 900]
    assert np.mean(right) > 0.95


def test_a_rare_rude_word_counts(spark):
    rows = [(i, " ".join(words(30, i) + ["vile"] * (i < 8)), 1 if i < 8 else 2) for i in range(4000)]  # made up for the test
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    model = learn_grades(docs, spark.createDataFrame([(i, g) for i, _, g in rows], "doc_id long, grade int"))
    new = spark.createDataFrame([(" ".join(words(30, 5000) + end),) for end in ([], ["vile"])], "text string").coalesce(1)
    plain, rude = [row.r.top_probability for row in new.select(rate_text(F.col("text"), model).alias("r")).collect()]
    assert 1 - rude > 5 * (1 - plain)


def test_works_without_ratings(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = learn_grades(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert docs.select(rate_text(F.col("text"), model).alias("r")).first().r.top_probability == 0.5


def test_labels_become_grades(spark):
    labels = spark.createDataFrame([(1, 0, 1), (2, 1, 1), (3, 1, 0), (4, None, 0), (5, 1, None)], "doc_id int, quality int, toxic int")
    assert dict(grades_from_labels(labels).collect()) == {1: 0, 2: 1, 3: 2, 4: None, 5: None}
