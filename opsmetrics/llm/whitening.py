"""Embedding whitening from an exact scatter matrix, summed over bit planes.

Vectors are made whole numbers, ``64 * c`` rounded down. The bits of each dimension are packed across rows
into words of 64; the number of common bits of two planes, weighted by their place values, adds up to the
exact product of two dimensions. Products are centred as whole numbers, so a large common offset costs no
precision, and only then turned into doubles for the eigenvectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A component c of a vector becomes the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Components beyond this size count as infinite, so that sums of their products fit a decimal.
LARGEST = float(1 << 36)
#: Rows whose bits are packed at once.
CHUNK_ROWS = 1 << 14


class Whitening(NamedTuple):
    n: int  # distinct vectors
    sums: list[int]  # by dimension
    projection: np.ndarray  # dimensions x components; gives components of variance 1
    explained: list[float]  # share of the variance by component
    identity_error: float  # largest entry by which the whitened vectors' covariance differs from the identity


def bit_planes(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(planes, places) of whole numbers from 0, rows x dimensions: packed bits of a plane, and its place value by dimension."""
    planes, places = [], []
    for d, bits in enumerate(int(m).bit_length() for m in y.max(axis=0)):
        for b in range(bits):
            packed = np.packbits((y[:, d] >> b & 1).astype(bool))
            planes.append(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64))
            places.append((d, 1 << b))
    value = np.zeros((len(planes), y.shape[1]), object)
    for plane, (d, place) in enumerate(places):
        value[plane, d] = place
    return np.array(planes), value


def products(x: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns of whole numbers, summed over the rows."""
    low = x.min(axis=0)
    planes, value = bit_planes(np.column_stack([x - low, np.ones(len(x), np.int64)]))
    common = np.zeros((len(planes),) * 2, np.int64)
    for i, plane in enumerate(planes):
        common[i, i:] = common[i:, i] = np.bitwise_count(plane & planes[i:]).sum(axis=1, dtype=np.int64)
    if value.sum(axis=0).max() ** 2 * len(x) < 1 << 62:
        value = value.astype(np.int64)
    shifted = (value.T @ common @ value).astype(object)
    # The last column is 1 in each row: with it, shifted products turn into those of x.
    back = np.identity(len(shifted), object)
    back[:-1, -1] = low.tolist()
    return back @ shifted @ back.T


def whole_numbers(vector: Column | str, size: int) -> Column:
    """The vector as whole numbers; shorter ones end in zeros."""
    v = F.col(vector) if isinstance(vector, str) else vector
    scaled = F.transform(v, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    return F.concat(scaled, F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(size) - F.size(v)))


def learn_whitening(vectors: DataFrame, size: int, components: int) -> Whitening:
    """Fit on each distinct vector of the column ``x`` (arrays of ``size`` whole numbers) once."""

    def scan(batches):
        total = None
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, size)
            for at in range(0, len(x), CHUNK_ROWS):
                found = products(x[at : at + CHUNK_ROWS])
                total = found if total is None else total + found
        if total is not None:
            i, j = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["i", "j", "product"])

    summed = vectors.select("x").distinct().mapInArrow(scan, "i int, j int, product decimal(38,0)").groupBy("i", "j").agg(F.sum("product"))
    exact = np.zeros((size + 1, size + 1), object)
    for i, j, product in summed.collect():  # one number for each two dimensions, whatever the number of vectors
        exact[i, j] = exact[j, i] = int(product)
    n, sums = exact[-1, -1], exact[-1, :-1]
    if not n:
        return Whitening(0, sums.tolist(), np.zeros((size, 0)), [], 0.0)
    centred = n * exact[:-1, :-1] - np.outer(sums, sums)
    variance = np.array([[v / n**2 for v in row] for row in centred.tolist()]).reshape(size, size)
    values, axes = np.linalg.eigh(variance)
    trace = float(np.trace(variance))
    order = [k for k in np.argsort(-values)[:components] if values[k] > size * np.finfo(float).eps * trace]
    projection = axes[:, order] / np.sqrt(values[order])
    error = np.abs(projection.T @ variance @ projection - np.identity(len(order))).max(initial=0.0)
    return Whitening(n, sums.tolist(), projection, (values[order] / trace).tolist(), float(error))


def squared_distances(x: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, list[int]]:
    """(rows less the mean, exact sum of (n * x - sums)**2 of each row)."""
    mean, rest = np.array([divmod(s, n) for s in sums], np.int64).reshape(-1, 2).T
    centred = (x - mean) - rest / n
    # Whole numbers of 64 bits give the last digits of the sum, doubles the first ones.
    last = ((np.uint64(n) * (x - mean).astype(np.uint64) - rest.astype(np.uint64)) ** 2).sum(axis=1, dtype=np.uint64)
    first = (centred**2).sum(axis=1) * float(n) ** 2
    return centred, [b + (round((a - b) / 2**64) << 64) for a, b in zip(first.tolist(), last.tolist())]


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened vectors: their first ``components`` principal components, each with variance 1 over the distinct vectors.

    Returns per usable row: the id, ``n`` (distinct vectors), ``deviation`` (squared distance of its whole
    numbers from their mean, times n squared, exact), ``whitened``, and of the fit ``explained`` (share of the
    variance by component) and ``identity_error`` (how far the whitened covariance is from the identity at most).

    Rows whose vector is null or holds a null, non-finite or huge (``LARGEST``) component are left out.
    Shorter vectors end in zeros. Repeated rows are returned as they are and fitted once. Dimensions that
    are constant or depend on others give fewer components. An empty table gives an empty result; other
    columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    usable = rows.filter(F.coalesce(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST)), F.lit(False)))
    size = usable.agg(F.max(F.size("v"))).first()[0] or 0
    numbers = usable.select("id", whole_numbers("v", size).alias("x"))
    fit = learn_whitening(numbers, size, components)

    def project(batches):
        for batch in batches:
            centred, deviation = squared_distances(batch.column(1).flatten().to_numpy().reshape(batch.num_rows, size), fit.n, fit.sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(centred @ fit.projection), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"])

    id_type = rows.schema["id"].dataType.simpleString()
    return numbers.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>").select(
        F.col("id").alias(id_col), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, fit.explained)).cast("array<double>").alias("explained"), F.lit(fit.identity_error).alias("identity_error"))


def whitened_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """All usable embeddings, a row for each of their 16 first components.

    ``deviation`` is null where it doesn't fit a long.
    """
    rows = whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return rows.select("*", F.posexplode("whitened").alias("_k", "_value")).select(
        "vec_id", (F.col("_k") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("_value").alias("whitened"), F.get("explained", "_k").alias("explained"), "identity_error")
