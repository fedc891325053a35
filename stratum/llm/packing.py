"""Pack tokenized documents into training sequences by best-fit decreasing.

Documents longer than a sequence are first cut into full ones and a rest.  Then the longest pieces are placed first, each
in the open sequence with the least room that still holds it; a segment tree over the room left finds that one.  Pieces
of equal length are interchangeable, so all of them are placed at once: the plan is worked out from the number of pieces
of each length alone, however many documents there are, and gives the sequences that placing them singly would.
"""

from __future__ import annotations

import os
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.saved import saved
from stratum.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Pieces of one length that a task numbers; a length with more is numbered by several.
_PIECES_PER_TASK = 500_000


class Placement(NamedTuple):
    """``count`` pieces of one length, numbered from ``rank``: ``each`` to a sequence, the first at ``offset``."""
    length: int
    rank: int
    count: int
    each: int
    sequence: int
    offset: int


class _Rooms:
    """The open sequences by the room left in them, with a segment tree over the rooms in use."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.sequences: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]      # (first, how many)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.used[node] = bool(self.sequences[room])
        while node := node // 2:
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.sequences[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        taken = self.sequences[room].pop()
        self._mark(room)
        return taken

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that some open sequence has."""
        node = length + self.leaves
        while not self.used[node]:
            while node & 1:      # a right child: nothing more to its right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(pieces: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Placement]:
    """Where the pieces go, given how many there are of each length from 1 to ``size``."""
    rooms, plan, opened = _Rooms(size), [], 0
    for length in sorted(pieces, reverse=True):
        rank, left = 0, pieces[length]
        while left:
            room = rooms.tightest(length)
            each = (room or size) // length
            if room is None:
                room, first, free = size, opened, -(-left // each)
                opened += free
            else:
                first, free = rooms.take(room)
            # A sequence takes pieces until no more fit, as it has less room than the others after each.
            full = min(free, left // each)
            rest = left - full * each if full < free else 0
            placed = full * each + rest
            plan.append(Placement(length, rank, placed, each, first, size - room))
            rooms.add(room - each * length, first, full)
            if rest:
                rooms.add(room - rest * length, first + full, 1)
            used = full + bool(rest)
            rooms.add(room, first + used, free - used)
            rank, left = rank + placed, left - placed
    return plan


def _cut(ids: np.ndarray, size: int) -> list[dict[str, int]]:
    pieces = ((start, ids[start:start + size]) for start in range(0, len(ids), size))
    return [{"start": start, "length": len(piece), "ids_crc32": zlib.crc32(piece.astype("<u4").tobytes())} for start, piece in pieces]


def cut_tokens(text: Column, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> Column:
    """The text's ids and ``end_id``, in pieces of ``size`` and a shorter last one: start, length and CRC-32 of each.

    A null or empty text has the end alone.
    """
    kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}))

    @F.arrow_udf("array<struct<start long, length long, ids_crc32 long>>")
    def cut(texts: pa.Array) -> pa.Array:
        encode = encoder(tokenizer_file).encode
        return pa.array([_cut(np.append(encode(text.as_py() or ""), np.uint32(end_id)), size) for text in texts], kind)

    return cut.asNondeterministic()(text)


def _placed(plan: list[Placement]) -> Column:
    """Sequence and offset of the piece that has a ``length`` and, among those of its length, a ``rank``."""
    table = np.array(sorted(plan), np.int64).reshape(-1, len(Placement._fields))
    first = table[:, 0] << 48 | table[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        _, start, _, each, sequence, offset = table[np.searchsorted(first, length << 48 | rank, side="right") - 1].T
        nth, slot = np.divmod(rank - start, each)
        return pa.StructArray.from_arrays([pa.array(sequence + nth), pa.array(offset + slot * length)], ["sequence_id", "offset"])

    return place(F.col("length"), F.col("rank"))


def pack_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_file: str | None = None,
                   size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece: the document's ``key``, and ``piece``, a struct of its place in the document and in a sequence.

    ``start`` and ``length`` tell which of the document's ``doc_tokens`` ids it holds, ``ids_crc32`` is their checksum
    (as little-endian 32-bit numbers), and ``offset`` is where they stand in sequence ``sequence_id``.  Sequences have no
    gaps; what is left at their ends is for padding.  Every id is in one piece.  Repeated rows are packed each.  A null
    key stays null; other columns are ignored.

    ``tokenizer_file`` defaults to the byte-level tokenizer in the folder that TOKENIZER_DIR names.  Only the number of
    pieces of each length, at most ``size`` numbers, comes to the driver.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = documents.select(F.col(key).alias("key"), cut_tokens(F.col(text), tokenizer_file, size, end_id).alias("pieces"))
    last = F.element_at("pieces", -1)
    pieces = cut.select("key", (last["start"] + last["length"]).alias("doc_tokens"), F.explode("pieces").alias("piece"))
    # The number makes the order of pieces, and so their ranks, the same whenever a task runs again.
    pieces = saved(pieces.select("key", "doc_tokens", "piece.*", F.monotonically_increasing_id().alias("number")), "pieces")
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    groups = 1 + max(lengths.values(), default=0) // _PIECES_PER_TASK
    pieces = pieces.withColumn("group", F.col("number") % groups)
    sizes = pieces.groupBy("length", "group").count()
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("number")) - 1
    ranked = pieces.withColumn("within", within).join(sizes, ["length", "group"]).withColumn("rank", F.col("before") + F.col("within"))
    place = _placed(best_fit_decreasing(lengths, size))
    return ranked.withColumn("place", place).select(
        F.col("key").alias(key), F.struct("start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset").alias("piece"))
