"""From raw documents to a training mix: grade, remove copies and benchmark text, hide personal data, weigh.

Each stage takes the session, the documents that the stage before it kept, and the folder of input tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.decontamination import find_contamination, is_contaminated
from stratum.llm.mixing import learn_domains, mix_domains
from stratum.llm.pseudonyms import pseudonymise
from stratum.llm.quality_classifier import KEEP_PROBABILITY, grades_from_labels, learn_grades, rate_text
from stratum.llm.queries import pseudonym_key
from stratum.llm.saved import saved, unused_name
from stratum.llm.simhash import without_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are probably well written and not toxic, judging by the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_grades(docs, grades_from_labels(labels))
    return docs.where(rate_text(F.col("text"), model)["top_probability"] >= KEEP_PROBABILITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    hits = unused_name(docs, "contamination")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), into=hits)
    return found.where(~is_contaminated(F.col(hits))).drop(hits)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms in their texts."""
    return docs.withColumn("text", pseudonymise(F.col("text"), pseudonym_key(spark))["text"])


def weigh_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with ``rate`` and ``copies``: how often to read each so that languages have equally many tokens.

    No document is read less than once; those in scarce languages are read more often.
    """
    mix = unused_name(docs, "mix")
    mixed = mix_domains(docs, learn_domains(docs), into=mix, lowest=1.0)
    return mixed.withColumns({"rate": F.col(mix)["rate"], "copies": F.col(mix)["copies"]}).drop(mix)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("personal-data", hide_personal_data),
    ("mixing", weigh_languages),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
