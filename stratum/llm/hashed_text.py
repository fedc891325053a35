"""Whole texts as hashed bags of tokens, and linear models over them.

Tokens are words, ignoring the case of A-Z, runs of other visible characters, and signs of odd writing: a word that
repeats the one before it, three words seen together before, and a word in capitals.  A token's hash picks its weight,
so a model needs no vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.decontamination import WORD_BYTES
from stratum.llm.words import LOWER, NOT_SPACES, byte_set, find_words, gram_codes, text_blocks, text_bytes

BUCKETS = 1 << 16
#: Tokens that no label has in so many of its examples, or in all of them if they are fewer, get no weight.
RARE_TEXTS = 3
_CAPITALS = byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SIGNS = 3  # buckets kept for signs of odd writing


class Bags(NamedTuple):
    """Tokens of some texts: the value of a bucket in a text.  The squares of a text's values add up to 1."""

    texts: int
    text: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    words: np.ndarray  # number of words of each text

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum over each text."""
        return np.bincount(self.text, self.value * weights[self.bucket], minlength=self.texts)

    def transposed_times(self, factors: np.ndarray) -> np.ndarray:
        """The sum over texts of ``factors`` times the text's values, by bucket."""
        return np.bincount(self.bucket, self.value * factors[self.text], minlength=BUCKETS)


def _seen_before(text: np.ndarray, code: np.ndarray) -> np.ndarray:
    order = np.lexsort((code, text))
    equal = (code[order][1:] == code[order][:-1]) & (text[order][1:] == text[order][:-1])
    seen = np.zeros(len(code), dtype=bool)
    seen[order[1:][equal]] = True
    return seen


def bag_tokens(texts: pa.Array) -> Bags:
    data, bounds = text_bytes(texts)
    lower = LOWER[data]
    words = find_words(lower, bounds, WORD_BYTES)
    marks = find_words(lower, bounds, NOT_SPACES & ~WORD_BYTES)
    capitals = np.concatenate([[0], np.cumsum(_CAPITALS[data])])
    again = np.flatnonzero((words.code[1:] == words.code[:-1]) & (words.text[1:] == words.text[:-1]))
    codes, whole = gram_codes(words, 3)
    threes = np.flatnonzero(whole)
    threes = threes[_seen_before(words.text[threes], codes[threes])]
    loud = np.flatnonzero(capitals[words.end] - capitals[words.start] > 1)
    hashed = np.concatenate([words.code, marks.code]) % np.uint64(BUCKETS - _SIGNS)
    bucket = np.concatenate([hashed.astype(np.int64) + _SIGNS, *(np.full(len(x), i) for i, x in enumerate((again, threes, loud)))])
    text = np.concatenate([words.text, marks.text, words.text[again], words.text[threes], words.text[loud]])
    keys, count = np.unique(text * BUCKETS + bucket, return_counts=True)
    text, value = keys // BUCKETS, np.log1p(count)
    length = np.sqrt(np.bincount(text, value**2, minlength=len(texts)))
    return Bags(len(texts), text, keys % BUCKETS, value / length[text], np.bincount(words.text, minlength=len(texts)))


def collect_bags(texts: DataFrame, text: str, label: str, *others: str) -> tuple[Bags, list[np.ndarray]]:
    """Bags of a bounded table of texts, without tokens rare in every label, and the label and other columns in the same order.

    The executors make the bags.
    """
    @F.arrow_udf("bucket array<int>, value array<float>, words long")
    def bag(column: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(column):
            bags = bag_tokens(block)
            ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(bags.text, minlength=bags.texts))]), pa.int32())
            out.append(pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(bags.bucket, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(bags.value, pa.float32())), pa.array(bags.words)],
                names=["bucket", "value", "words"]))
        return pa.concat_arrays(out)

    others = (label, *others)
    table = texts.select(bag(text).alias("bag"), *others).select("bag.*", *others).toArrow().combine_chunks()
    buckets = table["bucket"].combine_chunks()
    size = np.diff(buckets.offsets.to_numpy()) if len(table) else np.empty(0, np.int64)
    bags = Bags(len(table), np.repeat(np.arange(len(table)), size), buckets.flatten().to_numpy(zero_copy_only=False),
                table["value"].combine_chunks().flatten().to_numpy(zero_copy_only=False), table["words"].to_numpy())
    columns = [table[name].to_numpy() for name in others]
    return without_rare(bags, columns[0]), columns


def sample_labels(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """``key``, ``label`` and ``size``, the label's number of keys: about ``most`` keys of each label, the same ones each time.

    Labels with no more keys than that keep all.  Repeated rows count once.
    """
    keys = rows.select(key, label).distinct()
    sizes = keys.groupBy(label).agg(F.count("*").alias("size"))
    return keys.join(F.broadcast(sizes), label).where(F.pmod(F.xxhash64(key), F.col("size")) < most).select(key, label, "size")


def without_rare(bags: Bags, labels: np.ndarray) -> Bags:
    """The bags without tokens found in so few texts of each label that a weight for them would be learned by heart."""
    names, owner = np.unique(labels, return_inverse=True)
    texts = np.bincount(owner[bags.text] * BUCKETS + bags.bucket, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
    kept = (texts >= np.minimum(RARE_TEXTS, np.bincount(owner, minlength=len(names)))[:, None]).any(axis=0)[bags.bucket]
    return bags._replace(text=bags.text[kept], bucket=bags.bucket[kept], value=bags.value[kept])


def descend(slope: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 100, remembered: int = 8) -> np.ndarray:
    """Minimise a smooth convex function by quasi-Newton steps (L-BFGS); ``slope`` gives its gradient."""
    at, here = start, slope(start)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.linalg.norm(here) < 1e-6:
            break
        # What earlier moves tell about the curvature turns the slope into a direction.
        way, along = -here, []
        for move, change in reversed(moves):
            along.append((move @ way) / (move @ change))
            way = way - along[-1] * change
        way = way * (moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1]) if moves else 1 / np.linalg.norm(here))
        for move, change in moves:
            way = way + move * (along.pop() - (change @ way) / (move @ change))
        length, downhill = 1.0, here @ way
        for _ in range(8):
            there = slope(at + length * way)
            if abs(there @ way) <= 0.9 * abs(downhill):
                break
            length *= 0.5 if there @ way > 0 else 2
        if (there - here) @ way > 0:
            moves = [*moves, (length * way, there - here)][-remembered:]
        at, here = at + length * way, there
    return at


def apply_to_bags(text: Column, compute: Callable[[Bags], list[np.ndarray]], names: list[str]) -> Column:
    """A struct of doubles that ``compute`` makes from the bags of each block of texts."""
    @F.arrow_udf(", ".join(f"{name} double" for name in names))
    def score(texts: pa.Array) -> pa.Array:
        out = [compute(bag_tokens(block)) for block in text_blocks(texts)]
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0)] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], names=names)

    return score.asNondeterministic()(text)
