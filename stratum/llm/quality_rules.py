"""Quality rules for texts, with cutoffs that labelled documents prove to be safe.

Each rule scores a text from 0 to 100, higher meaning worse, and rejects scores above a cutoff.  A cutoff is chosen for
each rule in each stratum (such as a language) on labelled documents: from the mildest cutoff on, stricter ones are
tried as long as an exact binomial test shows that the share of good documents rejected lies below the limit.  The test
level is divided by the number of rules and strata, so with probability ``1 - error`` all cutoffs keep the promise at
once.  Where too few documents are labelled to prove anything, the rule rejects nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.saved import saved
from stratum.llm.words import NOT_SPACES, byte_set, find_words, gram_codes, text_blocks, text_bytes
from stratum.operators.runs import maybe_broadcast

#: Largest share of good documents that all rules together may reject in a stratum.
FALSE_REJECTIONS = 0.04
#: Probability that some cutoff breaks that promise.
ERROR = 0.05
STEPS = 100
WINDOW_WORDS = 3

_NOT_NEWLINES = ~byte_set(b"\n")
_SYMBOLS = byte_set(b"#*$%&|<>")
_MARKS = byte_set(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
_CHARACTERS = NOT_SPACES & ~byte_set(range(0x80, 0xC0))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks"]

#: Shares that are high in tables, markup, shouting, boilerplate and generated repetition: what is counted, out of what.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _repeated(owner: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the same code occurs again with the same owner."""
    order = np.lexsort((codes, owner))
    equal = (codes[order][1:] == codes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = np.zeros(len(codes), dtype=bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    return again


def _count_block(texts: pa.Array) -> pa.Array:
    data, bounds = text_bytes(texts)

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[data])])
        return np.diff(sums[bounds])

    words = find_words(data, bounds, NOT_SPACES)
    lines = find_words(data, bounds, _NOT_NEWLINES)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_text, line_code = lines.text[filled], lines.code[filled]
    distinct = np.unique(np.stack([line_text.astype(np.uint64), line_code], axis=1), axis=0)[:, 0].astype(np.int64)
    size = len(texts)
    codes, whole = gram_codes(words, WINDOW_WORDS)
    start = np.flatnonzero(whole)
    again = start[_repeated(words.text[start], codes[start])]
    covered = np.zeros(len(words.code), dtype=bool)
    for i in range(WINDOW_WORDS):
        covered[again + i] = True
    counts = [np.bincount(words.text, minlength=size), count(_CHARACTERS), count(_SYMBOLS),
              np.bincount(line_text, minlength=size) - np.bincount(distinct, minlength=size),
              np.bincount(words.text[covered], minlength=size), count(_MARKS)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], names=_COUNTS)


def text_counts(text: Column) -> Column:
    """Counts over a whole text, as a struct of longs; all zero for null.

    ``n_words`` (separated by white space), ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in three-word windows that
    occur at least twice) and ``n_marks`` (ASCII punctuation and symbols).
    """
    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_count_block(block) for block in text_blocks(texts)] or [_count_block(texts)])

    return counts.asNondeterministic()(text)


def binomial_tail(most: int, size: int, rate: float) -> float:
    """Probability of at most ``most`` hits in ``size`` trials that hit at ``rate``."""
    i = np.arange(most)
    steps = np.log((size - i) / (i + 1)) + np.log(rate / (1 - rate))
    return float(np.exp(size * np.log1p(-rate) + np.concatenate([[0.0], np.cumsum(steps)])).sum())


def safe_cutoff(score: np.ndarray, count: np.ndarray, limit: float, level: float) -> int:
    """The strictest cutoff proven to reject less than the share ``limit`` of good documents.

    ``count`` good documents have each ``score``.  Cutoffs are tried from the highest score downwards; the first that
    the test can't confirm ends the search, so the search needs no correction of its own.
    """
    total, best = int(count.sum()), STEPS
    for cutoff in range(STEPS - 1, -1, -1):
        if binomial_tail(int(count[score > cutoff].sum()), total, limit) > level:
            break
        best = cutoff
    return best


def learn_cutoffs(good: DataFrame, *, stratum: str = "stratum", rules: list[str] | None = None,
                  false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """``cutoffs``, a map from rule to cutoff, for every stratum of ``good`` documents with a score for every rule."""
    rules = rules or list(RULES)
    scores = F.create_map(*(part for rule in rules for part in (F.lit(rule), F.col(rule))))
    counts = saved(good.select(F.col(stratum).alias("stratum"), F.explode(scores).alias("rule", "score"))
                   .groupBy("stratum", "rule", "score").count(), "score-counts")
    level = error / max(1, counts.select("stratum", "rule").distinct().count())
    limit = false_rejections / len(rules)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        cutoff = safe_cutoff(group["score"].to_numpy(), group["count"].to_numpy(), limit, level)
        return pd.DataFrame({"stratum": group["stratum"][:1], "rule": group["rule"][:1], "cutoff": cutoff})

    return (counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff int")
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))


def judge_quality(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  stratum: str = "lang", label: str = "quality", false_rejections: float = FALSE_REJECTIONS,
                  error: float = ERROR) -> DataFrame:
    """Per document: ``doc_id``, the counts of ``text_counts``, ``rejected_by`` and ``kept``.

    ``labels`` says by id which documents are good (``label`` 1).  ``rejected_by`` lists the rules whose cutoff the text
    exceeds.  A null stratum is a stratum of its own; one without labelled documents rejects nothing, and neither does a
    text without words.  Repeated rows are judged like any others.
    """
    counted = saved(documents.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        text_counts(F.col(text)).alias("counts")).select("doc_id", "stratum", "counts.*"), "text-counts")
    scored = counted.withColumns({
        rule: F.least(F.lit(STEPS), F.coalesce(F.ceil(F.try_divide(STEPS * F.col(part), F.col(whole))), F.lit(0))).cast("int")
        for rule, (part, whole) in RULES.items()})
    good = labels.where(F.col(label) == 1).select(F.col(doc_id).alias("doc_id")).distinct()
    cutoffs = saved(learn_cutoffs(scored.join(good, "doc_id", "left_semi"), false_rejections=false_rejections, error=error),
                    "cutoffs")
    failed = F.array_compact(F.array(*(F.when(F.col(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES)))
    return scored.join(maybe_broadcast(cutoffs), "stratum", "left").select(
        "doc_id", *_COUNTS, failed.alias("rejected_by"), (F.size(failed) == 0).alias("kept"))
