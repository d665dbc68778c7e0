"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

A rotated unit vector is stored as the signs of its components and the factor that makes
products with the signs unbiased estimates of inner products. The other side of a product is
stored with 4 bits per component, so an estimate is a few bit counts. Its error bound tells which
pairs can reach the least cosine; only those are computed again from the vectors.

Candidates share one of many short sign patterns. Large groups of near copies don't become all
their pairs: vectors within half of the largest angle around one centre are all linked with each
other, so they are counted, and only vectors of different centres are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskfall.llm.components import connected_components
from duskfall.llm.storage import durable

LEAST_COSINE = 0.9
MISSED = 1e-4
ERROR_DEVIATIONS = 4.0
LEVEL_BITS = 4
CODE = ("struct<bands: array<bigint>, signs: array<bigint>, factor: double, "
        "levels: array<bigint>, low: double, step: double, level_sum: double>")


def band_shape(n_vectors: int, least_cosine: float) -> tuple[int, int]:
    """Bits per pattern and number of patterns. Patterns get longer with the data, so few vectors
    share one by chance; their number keeps the share of missed pairs at the least cosine."""
    bits = min(max(round(math.log2(max(n_vectors, 2))) - 4, 6), 28)
    same = (1 - math.acos(least_cosine) / math.pi) ** bits
    return bits, 2 * math.ceil(math.log(MISSED) / math.log1p(-same) / 2)


def _matrix(values: pa.Array) -> np.ndarray:
    return np.stack([np.asarray(value, dtype=np.float64) for value in values.to_numpy(False)])


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit integers."""
    return np.packbits(bits, axis=-1).view(np.int64)


def _encode(size: int, bits: int, n_bands: int):
    """Codes of vectors with ``size`` components."""
    random = np.random.default_rng(7)
    width = 64 * math.ceil(size / 64)
    rotation = np.linalg.qr(random.standard_normal((width, width)))[0][:, :size]
    planes = random.standard_normal((size, bits * n_bands))
    place = 2 ** np.arange(bits, dtype=np.int64)

    def run(values: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(values), 1024):
            unit = _unit(_matrix(values.slice(at, 1024)))
            turned = unit @ rotation.T
            above = turned > 0
            low = turned.min(axis=1, keepdims=True)
            step = (turned.max(axis=1, keepdims=True) - low) / (2**LEVEL_BITS - 1)
            level = np.rint((turned - low) / step).astype(np.int64)
            patterns = (unit @ planes > 0).reshape(len(unit), n_bands, bits) @ place
            parts.append((
                patterns * n_bands + np.arange(n_bands), _words(above),
                np.abs(turned).sum(axis=1) / math.sqrt(width),
                np.concatenate([_words((level >> k) & 1 == 1) for k in range(LEVEL_BITS)], axis=1),
                low[:, 0], step[:, 0], level.sum(axis=1).astype(float)))
        arrays = []
        for column in zip(*parts, strict=True):
            column = np.concatenate(column)
            flat = pa.array(column.ravel())
            arrays.append(flat if column.ndim == 1 else pa.FixedSizeListArray.from_arrays(
                flat, column.shape[1]).cast(pa.list_(flat.type)))
        return pa.StructArray.from_arrays(
            arrays, names=["bands", "signs", "factor", "levels", "low", "step", "level_sum"])

    return F.arrow_udf(run, CODE)


def cosines(one: pa.Array, other: pa.Array) -> pa.Array:
    if not len(one):
        return pa.array([], pa.float64())
    return pa.array(np.einsum("ij,ij->i", _unit(_matrix(one)), _unit(_matrix(other))))


def upper_bound(size: int) -> Column:
    """The largest inner product that the codes of ``a`` (signs) and ``b`` (levels) allow."""
    n_words = math.ceil(size / 64)
    width = 64 * n_words
    positive, chosen = F.lit(0), F.lit(0)
    for w in range(n_words):
        signs = F.col("asigns")[w]
        positive = positive + F.bit_count(signs)
        for k in range(LEVEL_BITS):
            both = signs.bitwiseAND(F.col("blevels")[k * n_words + w])
            chosen = chosen + F.bit_count(both) * 2**k
    signed = (F.col("blow") * (2 * positive - width)
              + F.col("bstep") * (2 * chosen - F.col("blevel_sum")))
    factor = F.col("afactor")
    error = F.sqrt((1 - factor * factor) / (width - 1)) / factor
    return signed / math.sqrt(width) / factor + ERROR_DEVIATIONS * error


def _with_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    return (pairs.join(vectors.select(F.col("key").alias("a"), F.col("vector").alias("va")), "a")
            .join(vectors.select(F.col("key").alias("b"), F.col("vector").alias("vb")), "b")
            .withColumn("cosine", F.arrow_udf(cosines, "double")("va", "vb")).drop("va", "vb"))


def _centres(coded: DataFrame, least_cosine: float) -> DataFrame:
    """``key`` and ``centre`` of the vectors that lie close around another one: of those that
    share two patterns with it, the smallest key within half of the largest angle."""
    double = coded.select("key", F.explode(F.expr(
        "transform(sequence(0, size(bands) - 2, 2), i -> xxhash64(bands[i], bands[i + 1]))"))
        .alias("place"))
    firsts = double.groupBy("place").agg(F.min("key").alias("b"), F.max("key").alias("last"))
    pairs = (double.join(firsts.where("b <> last"), "place").where("key <> b")
             .select(F.col("key").alias("a"), "b").distinct())
    half = math.cos(math.acos(least_cosine) / 2) + 1e-9
    return (_with_vectors(pairs, coded).where(F.col("cosine") >= half)
            .groupBy(F.col("a").alias("key")).agg(F.min("b").alias("centre")))


def _cross_links(coded: DataFrame, size: int, least_cosine: float) -> DataFrame:
    """Linked pairs of vectors with different centres."""
    names = ["key", "centre", "signs", "factor", "levels", "low", "step", "level_sum"]
    rows = coded.select(F.explode("bands").alias("band"), *names)
    left = rows.select("band", *[F.col(name).alias(f"a{name}") for name in names])
    right = rows.select("band", *[F.col(name).alias(f"b{name}") for name in names])
    pairs = (left.join(right, "band")
             .where((F.col("akey") < F.col("bkey")) & (F.col("acentre") != F.col("bcentre"))
                    & (upper_bound(size) >= least_cosine))
             .select(F.col("akey").alias("a"), F.col("bkey").alias("b"),
                     F.col("acentre").alias("ca"), F.col("bcentre").alias("cb")).distinct())
    return _with_vectors(pairs, coded).where(F.col("cosine") >= least_cosine)


def duplicates(vectors: DataFrame, least_cosine: float = LEAST_COSINE, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors with at least the cosine),
    ``component_id`` (the smallest id reachable over links, its own included) and ``kept``.

    Vectors that are null, empty, zero or hold a null or non-finite component link with nothing,
    and neither do vectors of different length. Repeated rows count as vectors of their own.
    """
    value = F.col("vector")
    usable = (F.size(value) > 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(
        value, lambda x: x != 0)
    rows = durable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
                   .withColumn("key", F.when(F.coalesce(usable, F.lit(False)),
                                             F.xxhash64("vector"))))
    classes = durable(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")))
    sizes = {row["size"]: row["count"]
             for row in classes.groupBy(F.size("vector").alias("size")).count().collect()}
    groups = [_groups(classes.where(F.size("vector") == size), size, n, least_cosine)
              for size, n in sorted(sizes.items())]
    if not groups:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = groups[0]
    for group in groups[1:]:
        found = found.union(group)
    joined = rows.drop("vector").join(found, "key", "left")
    smallest = joined.where("component IS NOT NULL").groupBy("component").agg(
        F.min("id").alias("component_id"))
    return (joined.join(smallest, "component", "left")
            .withColumn("component_id", F.when(F.col("component").isNull(), F.col("id"))
                        .otherwise(F.col("component_id")))
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def _groups(classes: DataFrame, size: int, n: int, least_cosine: float) -> DataFrame:
    """``key``, ``n_links`` and ``component`` of distinct vectors of one length."""
    coded = durable(classes.withColumn("code", _encode(size, *band_shape(n, least_cosine))(
        "vector")).select("key", "vector", "copies", "code.*"))
    centred = durable(coded.join(_centres(coded, least_cosine), "key", "left").withColumn(
        "centre", F.coalesce("centre", "key")))
    links = durable(_cross_links(centred, size, least_cosine))
    around = centred.groupBy("centre").agg(F.sum("copies").alias("within"))
    copies = centred.select(F.col("key").alias("b"), "copies")
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    outside = both.join(copies, "b").groupBy(F.col("a").alias("key")).agg(
        F.sum("copies").alias("outside"))
    component = connected_components(links.select(F.col("ca").alias("a"), F.col("cb").alias("b")))
    return (centred.select("key", "centre").join(around, "centre").join(outside, "key", "left")
            .join(component.withColumnRenamed("node", "centre"), "centre", "left")
            .select("key", (F.col("within") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "centre").alias("component")))
