"""Corpus jobs over a folder of Parquet tables: each function takes the session and that folder."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.decontamination import find_contamination, is_contaminated
from stratum.llm.language_id import identify_language, learn_languages
from stratum.llm.mixing import learn_domains, mix_domains
from stratum.llm.packing import pack_documents
from stratum.llm.pseudonyms import pseudonymise
from stratum.llm.quality_classifier import KEEP_PROBABILITY, grades_from_labels, learn_grades, rate_text
from stratum.llm.quality_rules import judge_quality
from stratum.llm.saved import new_folder
from stratum.llm.simhash import fingerprint_text, near_duplicate_groups
from stratum.llm.url_reputation import judge_urls, url_path
from stratum.llm.warc import read_warc, write_warc
from stratum.llm.whitening import whiten_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and whether that is a twentieth of its words or more."""
    found = find_contamination(_table(spark, folder, "documents").select("doc_id", "text"),
                               _table(spark, folder, "benchmark"))
    hit = F.col("contamination")
    return found.select(
        "doc_id", hit.n_words.alias("n_words"), hit.n_hit.alias("n_hit"),
        F.size(hit["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hit["items"], ","), 256).alias("items_sha256"), is_contaminated(hit).alias("contaminated"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, named by its smallest id."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", fingerprint_text(F.col("fingerprint")))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe each document's form, and whether it passes the fixed floor and the learned rules."""
    judged = judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "rejected_by")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document and whether it is probably well written and clean."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = learn_grades(documents, grades_from_labels(_table(spark, folder, "labels")))
    return documents.select("doc_id", rate_text(F.col("text"), model).alias("rating")).select(
        "doc_id", "rating.*", (F.col("rating.top_probability") >= KEEP_PROBABILITY).alias("kept"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters of documents that are not held out."""
    documents = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = learn_languages(documents.where(~F.col("held_out")))
    return identify_language(documents.drop("lang"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"))


#: Setting that holds the secret key of pseudonyms.  Without it each run makes a new one.
PSEUDONYM_KEY = "spark.stratum.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and secrets replaced by pseudonyms, and how many there were."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return documents.select("doc_id", pseudonymise(F.col("text"), pseudonym_key(spark)).alias("new")).select(
        "doc_id", "new.text", F.coalesce(F.size("new.kinds"), F.lit(0)).alias("n_replaced"), "new.kinds")


#: Sites that are always blocked or allowed, whatever their reputation.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used: by rule, or else by how many labelled pages of its host were poor or toxic."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    # The number in a page's path is that of the document made from it.
    document = F.regexp_extract(url_path(F.col("url")), r"/(\d+)", 1).try_cast("long").alias("doc_id")
    labels = _table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    outcomes = pages.select("page_id", document).join(labels, "doc_id").select("page_id", "bad")
    return judge_urls(pages, outcomes, URL_RULES)


def domain_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is to be seen so that every language has equally many tokens."""
    documents = _table(spark, folder, "documents")
    return mix_domains(documents.select("doc_id", "text"), learn_domains(documents), keep_text=False).select("doc_id", "mix.*")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, equal ones once, and list what the archives hold."""
    pages = _table(spark, folder, "pages")
    archives = new_folder(pages, "warc")
    write_warc(pages.select("page_id", "url", "html"), archives)
    return read_warc(spark, archives).select(
        F.col("page_id").cast("long").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "damaged")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document stands in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents")).select("doc_id", "piece.*")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every usable embedding, one row each, with the variance that each explains."""
    vectors, model, error = whiten_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"), into="new")
    explained = F.array(*[F.lit(float(v / model.total_variance) if model.total_variance else 0.0) for v in model.variances])
    rows = vectors.where(F.col("new").isNotNull()).select("vec_id", F.col("new.deviation").try_cast("long").alias("deviation"),
                                                          F.posexplode("new.whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).cast("double").alias("explained"), F.lit(error).alias("identity_error"))
