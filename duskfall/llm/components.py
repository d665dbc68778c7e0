"""Connected components of graphs of any size, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskfall.llm.storage import durable

LINKS_PER_PARTITION = 200_000


def connected_components(links: DataFrame, rows_per_batch: int | None = None) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``-``b``.

    Links are packed into as few partitions as their number allows, and every partition turns its
    own into stars. What is tied across partitions is joined in rounds: each ties every node's
    larger neighbours to its smallest neighbour, then every node's smaller neighbours to the
    smallest of them. Both keep the components and flatten them, so rounds grow with the logarithm
    of the longest path. Each round is a few joins and minima, which sum up before they shuffle,
    and is stored before the next. ``rows_per_batch`` is for the Python workers that find the links.
    """
    links = durable(links.where("a <> b").select("a", "b"), rows_per_batch)
    partitions = 1 + links.count() // LINKS_PER_PARTITION
    stars = durable(_stars(links.coalesce(partitions)))
    if partitions > 1:
        stars = _joined_stars(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _joined_stars(stars: DataFrame) -> DataFrame:
    links = durable(stars.where("a <> b").distinct())
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
        root = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(root, "a").where("b > low").select(F.col("b").alias("a"),
                                                                 F.col("low").alias("b"))
        links = smaller.union(root.select("a", F.col("low").alias("b"))).distinct()
        links = durable(links.coalesce(1 + state[0] // LINKS_PER_PARTITION))
        before, state = state, _state(links)
        if state == before:
            return links.union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _stars(links: DataFrame) -> DataFrame:
    """Each partition's nodes ``a`` with the smallest node ``b`` that its own links reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stars, waiting, rows = np.zeros((2, 0), dtype=np.int64), [], 0
        for batch in batches:
            waiting.append(np.stack([batch[0].to_numpy(), batch[1].to_numpy()]))
            rows += len(batch)
            if rows > max(LINKS_PER_PARTITION, stars.shape[1]):
                stars, waiting, rows = smallest_reached(np.hstack([stars, *waiting])), [], 0
        stars = smallest_reached(np.hstack([stars, *waiting]))
        yield pa.RecordBatch.from_arrays([pa.array(end) for end in stars], names=["a", "b"])
    return links.mapInArrow(run, "a bigint, b bigint")


def smallest_reached(links: np.ndarray) -> np.ndarray:
    """Two rows, all nodes of the links and the smallest node each reaches, from two rows of ends."""
    nodes, ends = np.unique(links, return_inverse=True)
    one, other = ends.reshape(links.shape)
    root = np.arange(len(nodes))
    while (root[one] != root[other]).any():
        np.minimum.at(root, np.maximum(root[one], root[other]), np.minimum(root[one], root[other]))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])
