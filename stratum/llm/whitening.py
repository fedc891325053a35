"""Whiten embeddings: centre them, turn them to their principal components, and scale each to variance one.

Entries become fixed-point numbers, so sums over any number of vectors are exact.  To multiply dimensions, each is shifted
to start at zero and cut into bit planes.  A plane packs one bit of many vectors into words; the ones that two planes share,
weighted by both powers of two, add up to the sum of products.  The scatter is centred while it still consists of
integers, and only then becomes floating-point for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.saved import unused_name

#: Steps of the fixed-point numbers to one, and the most steps that an entry can have.
STEPS = 64
_MOST_STEPS = float(1 << 40)
#: Directions with less than this share of the largest variance have none but rounding errors.
_LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """What whitening needs to know of ``count`` vectors, in fixed-point steps."""
    count: int
    sums: list[int]
    components: np.ndarray      # rows, by falling variance
    variances: np.ndarray
    total_variance: float


def fixed_point(vector: Column) -> Column:
    """Every entry c as the integer floor(64 c); null if the vector is null or has an entry that is null or not finite.

    Entries beyond 2**34 count as that.
    """
    def steps(c: Column) -> Column:
        return F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(_MOST_STEPS)), F.lit(-_MOST_STEPS)))

    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, steps))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def products(x: np.ndarray) -> np.ndarray:
    """The exact sum over all rows of the product of each pair of columns of an integer matrix."""
    low = x.min(axis=0)
    x = x - low
    widths = [int(top).bit_length() for top in x.max(axis=0)]
    column = np.repeat(np.arange(len(widths)), widths)
    bit = np.concatenate([np.arange(width) for width in widths])
    planes = np.packbits((x.T[column] >> bit[:, None]) & 1 == 1, axis=1)
    planes = np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).view(np.uint64)
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    # Python's integers where 64 bits could overflow.
    exact = np.int64 if 2 * max(widths) + len(x).bit_length() < 62 else object
    weights = np.zeros((len(widths), len(planes)), exact)
    weights[column, np.arange(len(planes))] = [1 << int(b) for b in bit]
    scatter = (weights @ shared.astype(exact) @ weights.T).astype(object)
    low, sums = low.astype(object), x.sum(axis=0).astype(object)
    return scatter + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _sum_products(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The products of all pairs of dimensions, summed over all vectors; the last dimension is one for every vector."""
    upper = np.triu_indices(dimensions + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0), dimensions)
                total = total + products(np.column_stack([x, np.ones(len(x), np.int64)]))[upper]
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]),
                                              pa.array(map(Decimal, total), pa.decimal128(38, 0))], ["i", "j", "product"])

    out = np.zeros((dimensions + 1, dimensions + 1), object)
    parts = vectors.mapInArrow(partial, "i long, j long, product decimal(38,0)")
    for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect():
        out[i, j] = out[j, i] = int(product)
    return out


def learn_whitening(vectors: DataFrame, column: str, most_components: int = 32) -> Whitening:
    """Learn from all usable vectors that have the most frequent length; one row per pair of dimensions comes to the driver."""
    x = vectors.select(fixed_point(F.col(column)).alias("x")).where("x IS NOT NULL")
    dimensions = x.agg(F.mode(F.size("x"), True)).first()[0] or 0
    total = _sum_products(x.where(F.size("x") == dimensions), dimensions)
    count, sums = int(total[-1, -1]), total[-1, :-1]
    if not count:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    centred = count * total[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / count**2).astype(float)
    variances, components = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:most_components]
    return Whitening(count, [int(s) for s in sums], components.T[order], variances[order], float(np.trace(centred) / count**2))


def _squared_deviation(x: np.ndarray, model: Whitening) -> pa.Array:
    """The sum over dimensions of (count x - sum) squared: exact, and null where it has more than 38 digits."""
    most = max(map(abs, model.sums)) + model.count * int(np.abs(x).max(initial=0))
    kind = pa.decimal128(38, 0)
    if most**2 * len(model.sums) < 1 << 63:
        return pa.array(((model.count * x - np.array(model.sums)) ** 2).sum(axis=1)).cast(kind)
    exact = ((model.count * x.astype(object) - np.array(model.sums, object)) ** 2).sum(axis=1)
    return pa.array([Decimal(d) if d < 10**38 else None for d in exact], kind)


def whiten(vector: Column, model: Whitening) -> Column:
    """A struct of the vector's ``deviation`` from the mean, times the count, squared, and its ``whitened`` components.

    Null for vectors that are unusable or of another length.  Components without variance are null.
    """
    dimensions = len(model.sums)
    spread = np.where(model.variances > _LEAST_SHARE * model.variances.max(initial=0), model.variances, np.nan)
    turn = model.components.T / np.sqrt(spread) if dimensions else np.empty((0, 0))
    mean = np.array([s / model.count for s in model.sums])
    kind = pa.struct({"deviation": pa.decimal128(38, 0), "whitened": pa.list_(pa.float64())})

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        usable = vectors.is_valid()
        x = _matrix(vectors.drop_null(), dimensions) if usable.true_count else np.empty((0, dimensions), np.int64)
        new = (x - mean) @ turn
        whitened = pa.array(new.ravel(), pa.float64(), mask=np.isnan(new.ravel()))
        bounds = pa.array(np.arange(len(x) + 1) * turn.shape[1], pa.int32())
        rows = pa.StructArray.from_arrays([_squared_deviation(x, model), pa.ListArray.from_arrays(bounds, whitened)], fields=list(kind))
        places = np.cumsum(usable.to_numpy(zero_copy_only=False)) - 1
        return rows.take(pa.array(places, mask=~usable.to_numpy(zero_copy_only=False)))

    x = fixed_point(vector)
    return apply(F.when(F.size(x) == dimensions, x)) if dimensions else F.lit(None).cast("struct<deviation:decimal(38,0),whitened:array<double>>")


def identity_error(whitened: DataFrame, column: str) -> float:
    """How far the covariance of arrays of whitened components is from the identity: its largest difference.

    Components without variance don't count.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if rows := batch.column(0).drop_null():
                w = _matrix(rows, len(rows[0]))
                w = np.column_stack([np.nan_to_num(w), np.ones(len(w))])
                total = total + w.T @ w
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(total)), len(total))), pa.array(np.tile(np.arange(len(total)), len(total))),
                                              pa.array(total.ravel())], ["i", "j", "product"])

    parts = whitened.select(column).mapInArrow(partial, "i long, j long, product double")
    found = {(i, j): product for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect()}
    if not found:
        return 0.0
    size = max(i for i, _ in found)
    total = np.array([[found[i, j] for j in range(size + 1)] for i in range(size + 1)])
    count, mean = total[-1, -1], total[-1, :-1] / total[-1, -1]
    covariance = total[:-1, :-1] / count - np.outer(mean, mean)
    present = np.diag(covariance) > 0
    return float(np.abs(covariance - np.eye(size))[np.ix_(present, present)].max(initial=0))


def whiten_vectors(vectors: DataFrame, column: str = "embedding", into: str | None = None) -> tuple[DataFrame, Whitening, float]:
    """All rows with their whitened vectors in the new column ``into``, what was learned, and the identity error."""
    into = into or unused_name(vectors, "whitening")
    model = learn_whitening(vectors, column)
    out = vectors.withColumn(into, whiten(F.col(column), model))
    return out, model, identity_error(out.select(F.col(into)["whitened"].alias("w")), "w")
