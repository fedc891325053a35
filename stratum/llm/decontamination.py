"""Find benchmark passages in training documents by winnowed fingerprints.

Both sides keep, of every ``window`` consecutive word k-grams, the one with the smallest hash.  Two texts that share
``k + window - 1`` consecutive words share such a window, so they keep the same k-gram of it: joining the kept
k-grams finds every passage of that length.  Each match is then extended to the passages around it, and only those
that the benchmark has count.

A passage that many items share, such as a common instruction, is indexed once, and so is each list of items that share
one: the time a document takes doesn't grow with the number of comparisons that shared text would otherwise cost.

The benchmark's fingerprints go to every task, a bounded block of items at a time, so documents are never shuffled
and a passage that a third of them share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.words import LOWER, Words, byte_set, find_words, gram_codes, spread, text_blocks, text_bytes

PASSAGE_WORDS = 13
GRAM_WORDS = 7
#: Characters of benchmark text whose fingerprints one task holds at a time.
BLOCK_CHARS = 20_000_000

#: Letters, digits and everything beyond ASCII.
WORD_BYTES = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))

_RESULT = "n_words long, n_hit long, spans array<struct<first:long, last:long>>, items array<string>"


class _Passages(NamedTuple):
    """The different passages of one length, sorted by code."""

    gram: int  # words of a k-gram
    length: int  # words of a passage
    kept: np.ndarray  # codes of the k-grams that winnowing keeps, sorted
    code: np.ndarray
    start: np.ndarray  # a benchmark word at which the passage starts
    owners: np.ndarray  # the number of the list of items that have it
    lists: np.ndarray  # where each list starts in ``items``, and where the last one ends
    items: np.ndarray


class _Benchmark(NamedTuple):
    ids: pa.Array
    code: np.ndarray  # of each word
    passages: list[_Passages]


def _words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    return find_words(LOWER[data], bounds, WORD_BYTES)


def _winnow(words: Words, gram: int, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes and first words of the k-grams that winnowing keeps: the last smallest one of every window."""
    codes, _ = gram_codes(words, gram)
    window = passage - gram + 1
    count = max(0, len(codes) - window + 1)
    least, at = codes[:count].copy(), np.zeros(count, dtype=np.int64)
    for i in range(1, window):
        lower = codes[i:i + count] <= least
        least[lower] = codes[i:i + count][lower]
        at[lower] = i
    whole = words.text[:count] == words.text[passage - 1:passage - 1 + count]
    kept = np.zeros(len(codes), dtype=bool)
    kept[(at + np.arange(count))[whole]] = True
    places = np.flatnonzero(kept)
    return codes[places], places


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each ``start``, one range after the other."""
    return np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)


def _find(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Where each code stands in a sorted table that isn't empty; -1 if it doesn't."""
    at = np.searchsorted(table, codes)
    at[at == len(table)] = -1
    return np.where(table[at] == codes, at, -1)


def _passages(words: Words, chosen: np.ndarray, named: np.ndarray, length: int, gram: int) -> _Passages:
    """Index the passages of the ``chosen`` items; only ``named`` ones appear in the lists of items."""
    kept, places = _winnow(words, gram, length)
    codes, whole = gram_codes(words, length)
    start = np.flatnonzero(whole & chosen[words.text[:len(codes)]])
    code, first, passage = np.unique(codes[start], return_index=True, return_inverse=True)
    item = words.text[start]
    pairs = np.unique((passage * len(named) + item)[named[item]])
    passage, item = pairs // len(named), pairs % len(named)
    bounds = np.searchsorted(passage, np.arange(len(code) + 1))
    # Passages with the same items have the same sum of item codes.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread(item.astype(np.uint64) + np.uint64(1)), dtype=np.uint64)])
    _, example, owners = np.unique(sums[bounds[1:]] - sums[bounds[:-1]], return_index=True, return_inverse=True)
    sizes = np.diff(bounds)[example]
    return _Passages(gram, length, np.unique(kept[chosen[words.text[places]]]), code, start[first].astype(np.int32), owners.astype(np.int32),
                     np.concatenate([[0], np.cumsum(sizes)]), item[_ranges(bounds[example], sizes)].astype(np.int32))


def _index(ids: list[str | None], texts: list[str], passage: int, gram: int) -> _Benchmark:
    words = _words(pa.array(texts, pa.string()))
    # An item shorter than a passage counts as a whole.
    lengths = np.minimum(np.bincount(words.text, minlength=len(texts)), passage)
    named = np.array([name is not None for name in ids], dtype=bool)
    return _Benchmark(pa.array(ids, pa.string()), words.code, [
        _passages(words, lengths == length, named, length, min(length, gram) if length == passage else length)
        for length in np.unique(lengths[lengths > 0]).tolist()])


def _matches(words: Words, benchmark: _Benchmark) -> Iterator[tuple[np.ndarray, np.ndarray, _Passages]]:
    """First words of the benchmark passages in a block of texts, and the number of each one's list of items."""
    for known in benchmark.passages:
        codes, places = _winnow(words, known.gram, known.length)
        places = places[_find(known.kept, codes) >= 0]
        if not len(places):
            continue
        codes, whole = gram_codes(words, known.length)
        first = np.unique(places[:, None] - np.arange(known.length - known.gram + 1))
        first = first[(first >= 0) & (first < len(codes))]
        first = first[whole[first]]
        found = _find(known.code, codes[first])
        first, found = first[found >= 0], found[found >= 0]
        alike = np.ones(len(first), dtype=bool)
        for i in range(known.length):
            alike &= words.code[first + i] == benchmark.code[known.start[found] + i]
        yield first[alike], known.owners[found[alike]], known


def _scan_block(texts: pa.Array, earlier: pa.Array, benchmark: _Benchmark) -> pa.Array:
    words = _words(texts)
    n_words = np.bincount(words.text, minlength=len(texts))
    first_word = np.concatenate([[0], np.cumsum(n_words)])
    edges = np.zeros(len(words.code) + 1, dtype=np.int64)
    found = [np.empty((0, 2), dtype=np.int64)]
    for first, owners, known in _matches(words, benchmark):
        edges[first] += 1
        edges[first + known.length] -= 1
        text, owners = np.unique(np.stack([words.text[first], owners]), axis=1)
        sizes = np.diff(known.lists)[owners]
        found.append(np.stack([np.repeat(text, sizes), known.items[_ranges(known.lists[owners], sizes)]], axis=1))
    for text, spans in enumerate(earlier.to_pylist()):
        for span in spans or ():
            edges[first_word[text] + span["first"]] += 1
            edges[first_word[text] + span["last"] + 1] -= 1
    hit = np.cumsum(edges[:-1]) > 0
    before = np.concatenate([[False], hit[:-1]]) & ~np.isin(np.arange(len(hit)), first_word)
    after = np.concatenate([hit[1:], [False]]) & ~np.isin(np.arange(1, len(hit) + 1), first_word)
    first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
    text = words.text[first]
    spans = pa.StructArray.from_arrays(
        [pa.array(first - first_word[text]), pa.array(last - first_word[text])], names=["first", "last"])
    pairs = np.unique(np.concatenate(found) @ [len(benchmark.ids), 1])
    owner, item = pairs // max(1, len(benchmark.ids)), pairs % max(1, len(benchmark.ids))

    def lists(owner: np.ndarray, values: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    n_hit = np.bincount(words.text[hit], minlength=len(texts))
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.array(n_hit), lists(text, spans), lists(owner, benchmark.ids.take(pa.array(item)))],
        names=["n_words", "n_hit", "spans", "items"])


def _scan(text: Column, earlier: Column, benchmark: _Benchmark) -> Column:
    @F.arrow_udf(_RESULT)
    def scan(texts: pa.Array, spans: pa.Array) -> pa.Array:
        done, out = 0, []
        for block in text_blocks(texts):
            out.append(_scan_block(block, spans.slice(done, len(block)), benchmark))
            done += len(block)
        return pa.concat_arrays(out) if out else _scan_block(texts, spans, benchmark)

    return scan.asNondeterministic()(text, earlier)


def is_contaminated(hits: Column, share: int = 20) -> Column:
    """Whether ``hits``, a column made by ``find_contamination``, cover at least one word in ``share``."""
    return (hits.n_hit > 0) & (share * hits.n_hit >= hits.n_words)


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", into: str = "contamination", passage_words: int = PASSAGE_WORDS, gram_words: int = GRAM_WORDS,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add the column ``into`` to every document: where and by which benchmark items it is hit.

    The column is a struct: ``n_words`` of the text; ``n_hit``, how many of them lie in a benchmark passage; ``spans``,
    the first and last word of each hit stretch, counted from 0; ``items``, the ids, as sorted strings without repeats,
    of the items with a passage in the text.  A passage is ``passage_words`` consecutive words of an item, or the whole
    of a shorter item.  Words are runs of letters, digits and non-ASCII characters, ignoring the case of A-Z.

    Rows of ``documents`` stay as they are, repeated ones included; an existing column ``into`` is replaced.  A null or
    wordless text has no words and no hits; a null or wordless item has no passages; without items nothing is hit.  The
    passages of an item without an id are hits like others, but ``items`` can't name it.

    Benchmarks of over ``block_chars`` characters are searched in several passes, written to the checkpoint folder in
    between, so that tasks hold a bounded block of fingerprints.
    """
    if not 1 <= gram_words <= passage_words:
        raise ValueError("gram_words must lie between 1 and passage_words")
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where(
        "text IS NOT NULL")
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    spans, found = F.lit(None).cast("array<struct<first:long,last:long>>"), F.array().cast("array<string>")
    out, state = documents, into
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).collect()
        index = _index([row.id for row in block], [row.text for row in block], passage_words, gram_words)
        out = out.withColumn(state, F.struct(_scan(F.col(text), spans, index).alias("now"), found.alias("earlier")))
        out = out.withColumn(state, F.struct(
            f"{state}.now.n_words", f"{state}.now.n_hit", f"{state}.now.spans",
            F.array_sort(F.array_distinct(F.concat(f"{state}.earlier", f"{state}.now.items"))).alias("items")))
        spans, found = F.col(f"{state}.spans"), F.col(f"{state}.items")
        if number + 1 < passes:
            out = out.checkpoint()
    return out
