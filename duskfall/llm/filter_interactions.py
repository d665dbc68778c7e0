"""What quality filters remove in every order, from one count of failures per part of a corpus.

A document's failures are a mask with one bit per filter. The documents of a part are counted by
mask in a decision diagram: each level asks about one filter, the left branch is for documents
that pass it, and equal branches are shared. Exchanging two neighbouring levels gives another
order of the filters, and the path on which everything passes tells what each step removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskfall.llm.storage import durable
from duskfall.llm.words import portions

# Filters in bit order, as SQL conditions over the measurements: true means that a document fails.
# The last filter compares documents with each other, so it has no condition here.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_upper > 2 * n_chars",
    "D": "n_signs > 0",
}
COPIES = "E"
NAMES = (*FILTERS, COPIES)
MEASURES = ("n_words", "n_distinct", "n_upper", "n_signs", "n_chars")
UPPER = bytes(range(65, 91))
SIGNS = b"#$%&*|"
CONTINUED = bytes(range(0x80, 0xC0))  # bytes that go on with a character

STEP_COLUMNS = ("kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
                "good_lost bigint, toxic_lost bigint, shapley bigint")


def measure(texts: pa.Array) -> pa.Array:
    rows = []
    for text in (text for part in portions(texts) for text in part):
        words = text.split()
        rows.append((len(words), len(set(words)), *(len(text) - len(text.translate(None, signs))
                                                    for signs in (UPPER, SIGNS)),
                     len(text.translate(None, CONTINUED))))
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(MEASURES)).T
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], names=list(MEASURES))


def failure_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source, null as empty) and ``mask``, whose bit k is set if the
    document fails filter k. Among documents of one text, those with the smallest id pass the
    filter of copies; so does a null id, which is neither smaller nor greater than another."""
    kind = "struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">"
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.select(
        "doc_id", F.coalesce(F.col("source"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("text_key"), F.arrow_udf(measure, kind)(text).alias("measured"))
    bits = " + ".join(f"IF({condition}, {1 << k}, 0)"
                      for k, condition in enumerate(FILTERS.values()))
    own = durable(measured.select("doc_id", "part", "text_key", "measured.*")
                  .selectExpr("doc_id", "part", "text_key", f"{bits} AS mask"))
    first = own.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn(
        "is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    mask = F.col("mask") + F.when(copy, 1 << NAMES.index(COPIES)).otherwise(0)
    return own.join(first, ["text_key", "doc_id"], "left").select("doc_id", "part", mask.alias("mask"))


class Diagram:
    """Counts by failure mask. A node is a pair of branches, those that pass and those that fail
    the filter of its level; below the last level lie the counts. Equal nodes are one object."""

    def __init__(self, counts: Mapping[int, tuple[int, ...]], size: int):
        self.order = list(range(size))
        self.width = len(next(iter(counts.values()), (0,)))
        self.nodes: dict = {}
        self.sums: dict[int, np.ndarray] = {}
        self.root = self._build(counts, 0, 0)

    def _node(self, passed, failed):
        return self.nodes.setdefault((id(passed), id(failed)), (passed, failed))

    def _build(self, counts, level: int, mask: int):
        if level == len(self.order):
            leaf = tuple(counts.get(mask, (0,) * self.width))
            return self.nodes.setdefault((leaf,), leaf)
        return self._node(self._build(counts, level + 1, mask),
                          self._build(counts, level + 1, mask | 1 << level))

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one."""
        done = {}

        def below(node, depth: int):
            if id(node) not in done:
                passed, failed = node
                if depth:
                    done[id(node)] = self._node(below(passed, depth - 1), below(failed, depth - 1))
                else:
                    done[id(node)] = self._node(self._node(passed[0], failed[0]),
                                                self._node(passed[1], failed[1]))
            return done[id(node)]

        self.root = below(self.root, level)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def total(self, node, levels: int) -> np.ndarray:
        """All counts below a node that has so many levels under it."""
        if levels == 0:
            return np.array(node, dtype=np.int64)
        if id(node) not in self.sums:
            self.sums[id(node)] = self.total(node[0], levels - 1) + self.total(node[1], levels - 1)
        return self.sums[id(node)]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Along the path on which everything passes: each filter, what it keeps and removes."""
        node = self.root
        for level, name in enumerate(self.order):
            rest = len(self.order) - level - 1
            yield name, self.total(node[0], rest), self.total(node[1], rest)
            node = node[0]


def neighbour_swaps(size: int) -> Iterator[int]:
    """Levels to exchange with the next, one after the other, to meet every order of ``size``
    filters once: the last filter walks from end to end, and at each end the others move on."""
    if size > 1:
        there = list(range(size - 2, -1, -1))
        for inner in [*neighbour_swaps(size - 1), None]:
            yield from there
            if inner is not None:
                yield inner + (there[-1] == 0)
            there.reverse()


def order_steps(counts: Mapping[int, tuple[int, int, int]], names: str) -> Iterator[tuple]:
    """For each order of the filters and each of its steps: the order, the step from 1, documents
    kept, removed, failing but removed before, failing this filter only, removed good ones and
    toxic ones, and what the filter removes in all orders together. ``counts`` gives documents,
    good and toxic ones by failure mask."""
    diagram, rows = Diagram(counts, len(names)), []
    for level in [None, *neighbour_swaps(len(names))]:
        if level is not None:
            diagram.swap(level)
        order = "".join(names[k] for k in diagram.order)
        rows += [(order, step, names[k], kept, removed)
                 for step, (k, kept, removed) in enumerate(diagram.steps(), 1)]
    over_all, failing, alone = dict.fromkeys(names, 0), {}, {}
    for _, step, name, _, removed in rows:
        over_all[name] += int(removed[0])
        if step == 1:
            failing[name] = removed[0]
        if step == len(names):
            alone[name] = removed[0]
    for order, step, name, kept, removed in rows:
        yield (order, step, kept[0], removed[0], failing[name] - removed[0], alone[name],
               removed[1], removed[2], over_all[name])


def interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What ``order_steps`` tells about each part of the documents.

    ``labels`` names good (``quality`` 1) and toxic (``toxic`` 1) documents; documents without a
    label are neither, and of several labels any counts. Null texts and sources count as empty,
    repeated rows as often as they occur. An empty table gives no rows. Only ``doc_id``, ``text``
    and ``source`` are read, so other columns may have any names.
    """
    names = "".join(NAMES)
    flag = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("int"))
    known = labels.groupBy("doc_id").agg(flag("quality").alias("good"), flag("toxic").alias("bad"))
    counts = failure_masks(docs).join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("bad").alias("bad")).fillna(0)

    def run(part: tuple, masks: pd.DataFrame) -> pd.DataFrame:
        by_mask = {row.mask: (row.n, row.good, row.bad) for row in masks.itertuples()}
        return pd.DataFrame([(part[0], *row) for row in order_steps(by_mask, names)])

    return counts.groupBy("part").applyInPandas(
        run, f"part string, filter_order string, step int, {STEP_COLUMNS}")
