import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from stratum.llm.packing import best_fit_decreasing, pack_documents
from stratum.llm.tokens import Encoder
from tests.llm.texts import text

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_singly(pieces: list[int], size: int) -> Counter:
    """How many sequences best-fit decreasing fills to which length when it places piece by piece."""
    sequences: list[list[int]] = []
    for length in sorted(pieces, reverse=True):
        fitting = [s for s in sequences if size - sum(s) >= length]
        best = min(fitting, key=lambda s: size - sum(s), default=None)
        if best is None:
            sequences.append(best := [])
        best.append(length)
    return Counter(map(sum, sequences))


def test_plan_equals_placing_pieces_singly():
    chance = random.Random(2)
    for size, most in ((16, 16), (16, 5), (100, 100), (100, 30), (128, 128), (7, 1)):
        pieces = [chance.randint(1, most) for _ in range(chance.randint(1, 600))]
        sequences: dict[int, list[tuple[int, int]]] = {}
        for p in best_fit_decreasing(Counter(pieces), size):
            for i in range(p.count):
                sequences.setdefault(p.sequence + i // p.each, []).append((p.offset + i % p.each * p.length, p.length))
        for placed in map(sorted, sequences.values()):
            assert all(a + length == b for (a, length), (b, _) in zip(placed, placed[1:])) and placed[0][0] == 0
            assert sum(placed[-1]) <= size
        assert Counter(length for placed in sequences.values() for _, length in placed) == Counter(pieces)
        assert Counter(sum(length for _, length in placed) for placed in sequences.values()) == packed_singly(pieces, size)
    assert best_fit_decreasing({}) == []


def test_ids_equal_those_of_the_tokenizer():
    exact, fast = Tokenizer.from_file(TOKENIZER), Encoder(TOKENIZER)
    odd = ["", " ", "a   b  \n\n c ", "x \x1c z\x1c\x1d q !\x1c", "don't 's\r\n\r\n 12 34", " ä<|endoftext|>b <|endoftext|>", "日本語 ١٢٣ 🙂",
           " " * 1_200_000 + "a", "x" * 50_000, text(300_000, 1)]
    for value in odd:
        assert fast.encode(value).tolist() == exact.encode(value, add_special_tokens=False).ids


def test_every_id_is_in_one_piece(spark):
    exact = Tokenizer.from_file(TOKENIZER)
    texts = [text(n, n) for n in (1, 5, 9, 80, 80, 700, 3000)] + [None, "", text(80, 80)]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    found = pack_documents(docs, tokenizer_file=TOKENIZER, size=256).select("doc_id", "piece.*").toPandas()
    expected = Counter()
    for doc_id, value, _ in rows:
        ids = np.array([*exact.encode(value or "", add_special_tokens=False).ids, 1], "<u4")
        expected.update((doc_id or 0, i, len(ids[i:i + 256]), zlib.crc32(ids[i:i + 256].tobytes()), len(ids)) for i in range(0, len(ids), 256))
    assert Counter(found.fillna(0).astype(int)[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]].itertuples(index=False, name=None)) == expected
    found = found.sort_values(["sequence_id", "offset"])
    before = found.groupby("sequence_id").length.cumsum() - found.length
    assert (before == found.offset).all() and (found.offset + found.length).max() <= 256
    assert pack_documents(docs.limit(0), tokenizer_file=TOKENIZER).isEmpty()
