"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A fingerprint has 64 bits; two texts that share most of their shingles differ in few of them.  Documents whose
fingerprints differ in at most ``max_bits`` are linked, and linked documents form groups.

Equal fingerprints are merged before anything is compared.  The others are compared through a table of pivots: the
Hamming distances of every fingerprint to a few fixed reference fingerprints are worked out once.  By the triangle
inequality, two fingerprints within ``max_bits`` of each other have distances to each reference that differ by no
more, so a pair whose largest difference is greater is discarded; the survivors are checked bit by bit.

To meet, two fingerprints must agree in some choice of whole blocks of bits: ``max_bits`` differing bits spoil at most
so many blocks.  That rule loses no pair.  The blocks get finer as the number of fingerprints grows, so that few
fingerprints agree by chance.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.saved import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
BITS = 64
_SHINGLES_AT_ONCE = 1 << 16
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


#: Reference fingerprints: hashes of the first numbers, which lie about 32 bits from each other and from any text.
PIVOTS = [_signed(_hash(str(i))) for i in range(8)]


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    set_bits, count = np.zeros(BITS, dtype=np.int64), 0
    hashes = map(_hash, map(b" ".join, shingles))
    while len(some := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), dtype="<u8")):
        set_bits += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
        count += len(some)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text as a long: each bit is the majority of that bit over the hashes of all word shingles.

    Letters A-Z count as lower-case; words are separated by white space.  A text of fewer words than a shingle is one
    shingle; null and texts without words have fingerprint 0.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((_fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64())

    return simhash.asNondeterministic()(text)


def fingerprint_text(value: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def _block_masks(fingerprints: int, max_bits: int) -> list[int]:
    """For every choice of blocks that must agree, the bits of those blocks."""
    blocks = max_bits + 2
    while blocks < BITS and fingerprints > 2 ** (BITS * (blocks - max_bits) / blocks):
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(masks, blocks - max_bits)]


def _pivot_distances(value: Column) -> Column:
    """Distances to all pivots, one byte each."""
    packed = F.lit(0).cast("long")
    for i, pivot in enumerate(PIVOTS):
        packed = packed.bitwiseOR(F.shiftleft(F.bit_count(value.bitwiseXOR(F.lit(pivot))).cast("long"), 8 * i))
    return packed


def _pivot_difference(a: Column, b: Column) -> Column:
    """The largest difference between two rows of pivot distances."""
    return F.greatest(*(F.abs(F.shiftright(a, 8 * i).bitwiseAND(F.lit(127)) - F.shiftright(b, 8 * i).bitwiseAND(F.lit(127)))
                        for i in range(len(PIVOTS))))


def similar_fingerprints(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``left`` and ``right`` of ids in ``classes`` (id, fingerprint; no fingerprint twice) within ``max_bits``."""
    masks = _block_masks(classes.count(), max_bits)
    keys = classes.select(
        "id", "fingerprint", _pivot_distances(F.col("fingerprint")).alias("distances"),
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks))).alias("choice", "key"))
    a, b = keys.alias("a"), keys.alias("b")
    return a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (_pivot_difference(F.col("a.distances"), F.col("b.distances")) <= max_bits)
                  & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
                  ).select(F.col("a.id").alias("left"), F.col("b.id").alias("right")).distinct()


def near_duplicate_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest id that the document reaches over links between fingerprints at most ``max_bits``
    apart, its own included.  Texts without words share fingerprint 0 and are linked like any others.  A repeated row is
    returned as often as it is given; a null id is never the smallest, unless its group holds no other.
    """
    prints = saved(documents.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")),
                   "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "classes")
    links = similar_fingerprints(classes.where("id IS NOT NULL"), max_bits)
    groups = connected_components(links, "left", "right")
    classes = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                            shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without all but the one with the smallest id of each group; all columns stay.

    Of rows that repeat an id one stays.  A document without an id can't be told from others and stays.
    """
    groups = near_duplicate_groups(documents, doc_id=doc_id, text=text, shingle_words=shingle_words, max_bits=max_bits)
    ids = saved(groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("rows")).where("doc_id != component_id OR rows > 1"), "copies")
    copies = ids.select(F.col("doc_id").alias(doc_id))
    kept = documents.join(copies, doc_id, "left_anti").select(documents.columns)
    repeated = ids.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id))
    if repeated.isEmpty():
        return kept
    return kept.unionByName(documents.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id]).select(documents.columns))
