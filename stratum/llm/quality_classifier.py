"""Rate documents with an ordinal regression learned from graded examples.

The model is a cumulative link: one hashed-text weight per token gives a score ``s``, shared by all grades, and ordered
thresholds cut the line of scores into grades, with ``P(grade >= k) = logistic(s - threshold[k])``.  Those tail
probabilities select documents; their sum is the expected grade.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.hashed_text import BUCKETS, Bags, apply_to_bags, collect_bags, descend, sample_labels

#: About how many rated documents of each grade a model is fitted on; of more, a fixed sample is used.
MOST_EXAMPLES = 10_000
#: Probability of the highest grade from which a document is worth keeping.
KEEP_PROBABILITY = 0.65
_RIDGE = 1e-5


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray  # rising; grades run from 0 to their number

    def tails(self, bags: Bags) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... by row."""
        return _logistic(bags.times(self.weights) - self.thresholds[:, None])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _thresholds(free: np.ndarray) -> np.ndarray:
    """Ordered thresholds from free parameters: the first, then the logarithms of the gaps."""
    return np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def fit_grades(bags: Bags, grades: np.ndarray, stands_for: np.ndarray) -> GradeModel:
    """Maximum likelihood of the cumulative link, with a small ridge on the weights.

    Each example counts as the number of ratings that it ``stands_for``, so grades stay as frequent as they are.
    """
    top = int(grades.max(initial=1))
    rows = np.arange(len(grades))

    def slope(at: np.ndarray) -> np.ndarray:
        tails = _logistic(bags.times(at[:BUCKETS]) - _thresholds(at[BUCKETS:])[:, None])
        tails = np.vstack([np.ones(len(grades)), tails, np.zeros(len(grades))])
        here, above = tails[grades, rows], tails[grades + 1, rows]
        share = np.maximum(here - above, 1e-12) * stands_for.sum() / stands_for
        # How the log-likelihood changes as the edge below and the edge above the own grade move.
        lower, upper = here * (1 - here) / share, above * (1 - above) / share
        by_edge = np.bincount(grades, lower, top + 1)[1:] - np.bincount(grades + 1, upper, top + 2)[1:top + 1]
        gaps = np.cumsum(by_edge[::-1])[::-1] * np.concatenate([[1.0], np.exp(at[BUCKETS + 1:])])
        return np.concatenate([bags.transposed_times(upper - lower) + _RIDGE * at[:BUCKETS], gaps])

    fitted = descend(slope, np.zeros(BUCKETS + top))
    return GradeModel(fitted[:BUCKETS], _thresholds(fitted[BUCKETS:]))


def learn_grades(documents: DataFrame, ratings: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 grade: str = "grade", most_examples: int = MOST_EXAMPLES) -> GradeModel:
    """Fit a model to the documents that ``ratings`` grades 0, 1, 2, ...

    Of a grade with more than ``most_examples`` ratings a fixed sample of about that number is used.  Null ids and grades are left out; without any rating
    every document gets the same grade.
    """
    rated = sample_labels(ratings.select(F.col(doc_id).alias("id"), F.col(grade).cast("int").alias("grade"))
                        .where("id IS NOT NULL AND grade >= 0"), "id", "grade", most_examples)
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(rated), "id")
    bags, (grades, sizes) = collect_bags(texts, "text", "grade", "size")
    return fit_grades(bags, grades.astype(np.int64), np.maximum(1.0, sizes / most_examples))


def rate_text(text: Column, model: GradeModel) -> Column:
    """``expected_grade`` and ``top_probability``, that of the highest grade, as a struct."""
    def rate(bags: Bags) -> list[np.ndarray]:
        tails = model.tails(bags)
        return [tails.sum(axis=0), tails[-1]]

    return apply_to_bags(text, rate, ["expected_grade", "top_probability"])


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Grade 0: poor writing; 1: well written but toxic; 2: well written and clean.  Null labels give no grade."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))
