"""Weigh documents so that each domain gets its share of the tokens.

A document needn't belong to one domain: a classifier learned from labelled documents gives its share in each.  Every
document then gets a rate, how often it is to be seen in training, such that the expected tokens of each domain (tokens
times rate times share, over all documents) match the targets.  The rates minimise the squared gap by projected gradient
steps.  A step moves each rate along the document's own shares and puts it back to the lowest rate allowed, so a rate
depends only on those shares and on the few numbers per step that all documents have in common.  The rates are stored
every few steps, so that a step needn't repeat all that came before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.hashed_text import BUCKETS, Bags, bag_tokens, collect_bags, descend, sample_labels
from stratum.llm.saved import saved
from stratum.llm.words import text_blocks

#: About how many labelled documents of each domain the classifier is fitted on; of more, a fixed sample is used.
MOST_EXAMPLES = 2_000
#: The steps end when they change no domain's tokens by more than this share of all tokens.
TOLERANCE = 1e-4
MOST_STEPS = 500
STORED_STEPS = 20
#: Steps that don't end are an error if a domain's tokens are then further from the target than this share of all tokens.
LARGEST_GAP = 0.01
_RIDGE = 1e-4


class DomainModel(NamedTuple):
    domains: list[str]
    weights: np.ndarray  # a row for each domain

    def shares(self, bags: Bags) -> np.ndarray:
        scores = np.stack([bags.times(row) for row in self.weights])
        odds = np.exp(scores - scores.max(axis=0))
        return odds / odds.sum(axis=0)


def fit_domains(bags: Bags, labels: np.ndarray) -> DomainModel:
    """Multinomial logistic regression with a small ridge."""
    domains, owner = np.unique(labels.astype(str), return_inverse=True)
    truth = np.eye(len(domains))[:, owner]

    def slope(at: np.ndarray) -> np.ndarray:
        weights = at.reshape(len(domains), BUCKETS)
        off = (DomainModel([], weights).shares(bags) - truth) / len(owner)
        return np.stack([bags.transposed_times(row) for row in off]).ravel() + _RIDGE * at

    return DomainModel(domains.tolist(), descend(slope, np.zeros(len(domains) * BUCKETS), steps=30).reshape(-1, BUCKETS))


def learn_domains(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", domain: str = "lang",
                  most_examples: int = MOST_EXAMPLES) -> DomainModel:
    """Learn the domains of the documents that have a label in ``domain``; null labels and texts are left out."""
    labelled = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(domain).cast("string").alias("domain")).where(
        "id IS NOT NULL AND text IS NOT NULL AND domain IS NOT NULL")
    chosen = F.broadcast(sample_labels(labelled, "id", "domain", most_examples))
    bags, (labels,) = collect_bags(labelled.join(chosen, ["id", "domain"], "left_semi"), "text", "domain")
    return fit_domains(bags, labels) if len(labels) else DomainModel(["all"], np.zeros((1, BUCKETS)))


def memberships(text: Column, model: DomainModel) -> Column:
    """A struct of ``tokens``, the number of words, and ``shares``, an array that adds up to 1, of each text."""
    size = len(model.domains)

    @F.arrow_udf("tokens double, shares array<double>")
    def find(texts: pa.Array) -> pa.Array:
        bags = [bag_tokens(block) for block in text_blocks(texts)]
        tokens = np.concatenate([np.empty(0), *(b.words for b in bags)])
        shares = np.concatenate([np.empty(0), *(model.shares(b).T.ravel() for b in bags)])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(shares) + 1, size), pa.int32()), pa.array(shares))
        return pa.StructArray.from_arrays([pa.array(tokens), lists], names=["tokens", "shares"])

    return find.asNondeterministic()(text)


class _Members(NamedTuple):
    """Documents of a batch: their tokens, shares and rates, and where their next step starts: a little ahead of the rates."""

    tokens: np.ndarray
    shares: np.ndarray
    rate: np.ndarray
    ahead: np.ndarray

    def after(self, pulls: list[np.ndarray], lowest: float, done: int = 0) -> _Members:
        """After the steps that ``pulls`` describe, ``done`` steps after the first."""
        rate, ahead = self.rate, self.ahead
        for i, pull in enumerate(pulls, done):
            before, rate = rate, np.maximum(lowest, ahead - self.shares @ pull)
            ahead = rate + (i + 1) / (i + 4) * (rate - before)
        return self._replace(rate=rate, ahead=ahead)


_MEMBERS = "tokens double, shares array<double>, rate double, ahead double"


def _members(batch: pa.RecordBatch, domains: int) -> _Members:
    return _Members(batch["tokens"].to_numpy(), batch["shares"].flatten().to_numpy().reshape(-1, domains), batch["rate"].to_numpy(), batch["ahead"].to_numpy())


def fit_rates(members: DataFrame, targets: np.ndarray, *, tokens: float | None = None, lowest: float = 0.0) -> list[np.ndarray]:
    """The steps that lead to the rates of ``members`` (``tokens`` and ``shares``).

    ``targets`` are the domains' shares of ``tokens``, which by default are so many that no domain has to lose any.
    """
    size = len(targets)
    members = members.select("tokens", "shares", *(F.lit(max(1.0, lowest)).alias(name) for name in ("rate", "ahead")))

    def total(measure) -> np.ndarray:
        """Sums over all documents of the numbers that ``measure`` makes from a batch."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [measure(_members(batch, size)) for batch in batches if batch.num_rows]
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums[0]))), pa.array(np.sum(sums, axis=0))], names=["place", "value"])

        rows = members.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
        return np.array([value for _, value in sorted(rows)])

    curve = total(lambda m: (m.shares.T * m.tokens @ m.shares).ravel())
    if not curve.sum():
        return []
    curve = curve.reshape(size, size)
    here, every = curve.sum(axis=0), curve.sum()
    wanted = targets / targets.sum()
    wanted = wanted * (tokens or (here[wanted > 0] / wanted[wanted > 0]).max()) / every
    step, pulls, before, stored = every / np.linalg.eigvalsh(curve)[-1], [], np.zeros(size), 0

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = _members(batch, size).after(pulls[stored:], lowest, stored)
            yield pa.RecordBatch.from_arrays([batch["tokens"], batch["shares"], pa.array(new.rate), pa.array(new.ahead)], names=batch.schema.names)

    def sums(m: _Members) -> np.ndarray:
        new = m.after(pulls[stored:], lowest, stored)
        return np.concatenate([m.tokens * new.rate @ m.shares, m.tokens * new.ahead @ m.shares])

    while True:
        now, ahead = np.split(total(sums) / every, 2)
        if max(np.abs(now - before).max(), np.abs(ahead - now).max()) <= TOLERANCE:
            return pulls
        if len(pulls) == MOST_STEPS:
            break
        pulls.append(step * (ahead - wanted))
        before = now
        if len(pulls) - stored == STORED_STEPS:
            members, stored = saved(members.mapInArrow(store, _MEMBERS), "rates"), len(pulls)
    if (gap := np.abs(now - wanted).max()) > LARGEST_GAP:
        raise RuntimeError(f"after {MOST_STEPS} steps a domain's tokens are still {gap:.1%} of all tokens from the target")
    return pulls


def mix_domains(documents: DataFrame, model: DomainModel, weights: dict[str, float] | None = None, *, doc_id: str = "doc_id",
                text: str = "text", into: str = "mix", tokens: float | None = None, lowest: float = 0.0,
                keep_text: bool = True) -> DataFrame:
    """Add the column ``into`` to every document: a struct of ``tokens``, ``shares`` by domain, ``rate``, and ``copies``.

    ``weights`` are the domains' target shares, equal by default; all must be domains of the model.  ``copies`` is a whole
    number whose expected value is the rate: the rate rounded up or down by a hash of the id.  Texts without words have no
    tokens and count for nothing, yet get a rate like others; repeated rows count as often as they are given.  An existing
    column ``into`` is replaced.

    Texts are read once: the documents are written with their shares, without the texts if ``keep_text`` is off.  Targets
    that the steps fail to reach are an error.
    """
    if unknown := sorted(set(weights or ()) - set(model.domains)):
        raise ValueError(f"the model doesn't know the domains {', '.join(unknown)}")
    targets = np.array([1.0 if weights is None else weights.get(domain, 0.0) for domain in model.domains])
    out = documents.withColumn(into, memberships(F.col(text), model))
    out = saved(out if keep_text else out.drop(text), "memberships")
    pulls = fit_rates(out.select(f"{into}.*"), targets, tokens=tokens, lowest=lowest)

    @F.arrow_udf("double")
    def rate(shares: pa.Array) -> pa.Array:
        start = np.full(len(shares), max(1.0, lowest))
        own = shares.flatten().to_numpy().reshape(-1, len(targets))
        return pa.array(_Members(start, own, start, start).after(pulls, lowest).rate)

    chance = F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / F.lit(float(1 << 30))
    names = F.array(*map(F.lit, model.domains))
    mix = F.col(into)
    out = out.withColumn(into, F.struct(mix["tokens"].alias("tokens"), mix["shares"].alias("shares"), rate(mix["shares"]).alias("rate")))
    return out.withColumn(into, F.struct(
        mix["tokens"].cast("long").alias("tokens"), F.map_from_arrays(names, mix["shares"]).alias("shares"), mix["rate"].alias("rate"),
        F.floor(mix["rate"] + chance).cast("int").alias("copies")))
