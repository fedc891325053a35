"""Tell the language of texts by the nearest of several centroids per language.

A text is a vector of letter trigrams, hashed to a fixed number of buckets, weighted by TF-IDF and scaled to length 1.
Each language's examples are clustered into a few centroids, since one language comes in several kinds of text.  A
text gets the language of the centroid with the largest cosine; one that lies further from it than nearly all examples
of that language did is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.words import LOWER, byte_set, spread, text_blocks, text_bytes

BUCKETS = 4096
CENTROIDS = 4
#: Examples per language that are clustered; more are sampled down to about this number.
MOST_EXAMPLES = 500
#: Share of a language's own examples that lie beyond its distance limit.
REJECTED_EXAMPLES = 0.01
UNDETERMINED = "und"

_LETTERS = byte_set(b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
_TEXTS_AT_ONCE = 256


class LanguageModel(NamedTuple):
    idf: np.ndarray
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    limits: np.ndarray  # smallest cosine of each centroid that isn't rejected


def _counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Trigram counts, a row for each text, for some texts at a time.  Other characters count as one space."""
    for block in text_blocks(texts):
        for first in range(0, len(block), _TEXTS_AT_ONCE):
            part = block.slice(first, _TEXTS_AT_ONCE)
            data, bounds = text_bytes(part)
            data, letter = LOWER[data], _LETTERS[LOWER[data]]
            text = np.repeat(np.arange(len(part)), np.diff(bounds))
            kept = letter | np.concatenate([[False], letter[:-1]])
            data, text = np.where(letter, data, ord(" "))[kept].astype(np.uint64), text[kept]
            grams = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:] if len(data) > 2 else data[:0]
            whole = text[:len(grams)] == text[2:2 + len(grams)]
            bucket = (spread(grams) % np.uint64(BUCKETS)).astype(np.int64)
            yield np.bincount((text[:len(grams)] * BUCKETS + bucket)[whole], minlength=len(part) * BUCKETS).reshape(-1, BUCKETS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts).astype(np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, count: int, rounds: int = 20) -> np.ndarray:
    """Centroids of length 1 by spherical k-means, started from vectors far from each other."""
    chosen = [vectors.mean(axis=0)]
    while len(chosen) <= count:
        chosen.append(vectors[np.argmin((vectors @ np.stack(chosen).T).max(axis=1))])
    centroids = np.stack(chosen[1:])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        for i in np.unique(nearest):
            mean = vectors[nearest == i].mean(axis=0)
            centroids[i] = mean / max(np.linalg.norm(mean), 1e-12)
    return centroids


def _inverse_frequencies(examples: DataFrame) -> np.ndarray:
    """The IDF of every bucket over all examples."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found = 0, np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            texts += batch.num_rows
            for counts in _counts(batch["text"]):
                found += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.concatenate([[texts], found]))],
                                         names=["bucket", "texts"])

    found = examples.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).collect()
    sums = np.zeros(BUCKETS + 1)
    for bucket, texts in found:
        sums[bucket + 1] = texts
    return np.log((1 + sums[0]) / (1 + sums[1:])).astype(np.float32) + 1


def learn_languages(examples: DataFrame, *, text: str = "text", language: str = "lang", centroids: int = CENTROIDS,
                    most_examples: int = MOST_EXAMPLES) -> LanguageModel:
    """Learn from texts whose language is known; null texts and languages are left out.

    Trigram frequencies cover all examples; the centroids of a language are those of a fixed sample of about
    ``most_examples`` of its texts.
    """
    known = examples.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).where(has_letters("text") & F.col("lang").isNotNull())
    totals = dict(known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    if not totals:
        return LanguageModel(np.empty(0), [], np.empty((0, BUCKETS)), np.empty(0))
    idf = _inverse_frequencies(known)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.concatenate([_vectors(c, idf) for c in _counts(pa.array(group["text"]))])
        found = _cluster(vectors, min(centroids, len(vectors)))
        cosines = vectors @ found.T
        nearest, best = cosines.argmax(axis=1), cosines.max(axis=1)
        used = np.unique(nearest)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(found[used].astype(float)),
                             "cosine": [float(np.quantile(best[nearest == i], REJECTED_EXAMPLES)) for i in used]})

    # Texts are chosen by hash at a rate that depends on how many different ones there are, so copies don't thin them out.
    total = F.create_map(*(F.lit(x) for pair in totals.items() for x in pair))[F.col("lang")]
    sample = known.where(F.pmod(F.xxhash64("text"), total) < most_examples).distinct()
    rows = sorted(sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<double>, cosine double").collect())
    return LanguageModel(idf, [row.lang for row in rows], np.array([row.centroid for row in rows], np.float32).reshape(-1, BUCKETS),
                         np.array([row.cosine for row in rows]))


def has_letters(text: str) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def _nearest(text: Column, model: LanguageModel) -> Column:
    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        centroid, cosine = [np.empty(0, np.int64)], [np.empty(0)]
        for counts in _counts(texts):
            cosines = _vectors(counts, model.idf) @ model.centroids.T
            centroid.append(cosines.argmax(axis=1))
            cosine.append(cosines.max(axis=1))
        centroid, cosine = np.concatenate(centroid), np.clip(np.concatenate(cosine), 0, 1).astype(float)
        return pa.StructArray.from_arrays(
            [pa.array(model.languages, pa.string()).take(pa.array(centroid)), pa.array(cosine),
             pa.array(cosine < model.limits[centroid])], names=["lang", "score", "rejected"])

    return nearest.asNondeterministic()(text)


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language``, a struct of ``lang``, ``score`` (the cosine) and ``rejected``, to every document.

    Null texts and texts without a letter have language ``und``, score 0 and are rejected; so has every text if the model
    knows no language.  An existing column ``language`` is replaced.
    """
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return documents.withColumn("language", none)
    return documents.withColumn("language", F.when(has_letters(text), _nearest(F.col(text), model)).otherwise(none))
