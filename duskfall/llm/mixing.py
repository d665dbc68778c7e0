"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mixture's words. A source whose target exceeds its size is
repeated: every document is taken as many whole times as the target holds the source, and the
rest is a sample. For the sample, documents are ranked by their random odds divided by their
inclusion odds and taken in this order until the words are reached. The rank where a source's
sample ends is found from a histogram of ranks and the rows of one of its bins, so a large
source is never sorted as a whole, and the decision for a document needs its own row only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskfall.llm.storage import durable

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
RANK_BINS = 4096
FEW_SOURCES = 100_000


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def random_odds(seed: int, *keys: Column) -> Column:
    """u / (1 - u) for a u between 0 and 1 that is the same in every run."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / F.lit(2.0**52)
    return u / (1 - u)


def plainness(text: Column) -> Column:
    """A preference for plain prose: 1 without symbols, half of it with one in fifty characters."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(1 / (1 + 50 * F.try_divide(symbols, F.length(text))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """The target of each source, for rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, have the given weights in turn. Together they get
    ``total_share`` of all words, none more than ``most_copies`` times its size; what a source
    can't take goes to the others by weight. All targets are then weight times one level, or
    the source's limit: with sources sorted by limit / weight, the level that holds if the
    ones before are at their limit is largest at the right cut.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * total_share
            - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    open_weight = (F.sum("weight").over(everything)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sizes
            .withColumn("weight", cycle[(F.row_number().over(in_order) - 1) % len(weights)])
            .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
            .withColumn("level", left / open_weight)
            .withColumn("target", F.least(F.max("level").over(everything) * F.col("weight"),
                                          "limit"))
            .select("source", "source_size", "target"))


def _rank() -> Column:
    """Random odds over inclusion odds. The inclusion odds are those of the share of its
    source that is sampled, times the document's own ``preference``."""
    share = F.try_divide("sampled", "source_size")
    return F.try_divide(F.col("odds") * (1 - share), share * F.col("preference"))


def _bin(rank: Column) -> Column:
    return F.floor(rank / (1 + rank) * RANK_BINS)


def _matching(left: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on the source. Sources are the parts of a mixture, so they are few; only then are
    they broadcast."""
    few = sources.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES
    right = sources.withColumnRenamed("source", "matched_source")
    return left.join(F.broadcast(right) if few else right,
                     F.col("source").eqNullSafe(F.col("matched_source"))).drop("matched_source")


def plan(rows: DataFrame, **how) -> DataFrame:
    """What is taken of each source: ``source``, ``source_size``, ``target``, ``copies`` (of
    every document) and ``last_rank`` (documents up to it are taken once more).

    ``rows`` holds ``source``, ``size``, ``odds`` and ``preference`` of every document."""
    targets = source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), **how)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = durable(targets.withColumn("copies", whole).withColumn(
        "sampled", F.col("target") - F.col("copies") * F.col("source_size")))
    ranked = _matching(rows.where("size > 0"), targets.where("sampled > 0")).select(
        "source", "size", "sampled", _rank().alias("rank")).withColumn("bin", _bin(F.col("rank")))
    bins = ranked.groupBy("source", "sampled", "bin").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("bin")
    cut = (bins.withColumn("before", F.sum("words").over(upto) - F.col("words"))
           .where("before < sampled AND before + words >= sampled")
           .select("source", F.col("bin").alias("cut_bin"), "before"))
    inside = _matching(ranked, durable(cut)).where("bin = cut_bin")
    so_far = F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("rank")) - F.col("size") / 2
    last = (inside.withColumn("so_far", so_far).groupBy("source", "cut_bin")
            .agg(F.max(F.when(F.col("so_far") <= F.col("sampled"), F.col("rank"))).alias("last"))
            .select("source", F.coalesce("last", F.col("cut_bin") / RANK_BINS
                                         / (1 - F.col("cut_bin") / RANK_BINS)).alias("last_rank")))
    return targets.join(last.withColumnRenamed("source", "s"),
                        F.col("source").eqNullSafe(F.col("s")), "left").drop("s")


def times_taken() -> Column:
    """How often the mixture takes a document of a row matched with its source's plan."""
    once_more = F.coalesce(_rank() <= F.col("last_rank"), F.lit(False))
    return F.col("copies") + F.when(once_more & (F.col("size") > 0), 1).otherwise(0)


def _facts(id_col: str, source_col: str, text_col: str, preference: Column | None,
           seed: int) -> list[Column]:
    return [F.col(source_col).cast("string").alias("source"),
            n_words(F.col(text_col)).alias("size"),
            random_odds(seed, F.col(id_col), F.col(text_col)).alias("odds"),
            (F.lit(1.0) if preference is None else preference).alias("preference")]


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text", preference: Column | None = None, seed: int = 17,
        **how) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``taken`` (words that the mixture takes, repeats counted).

    ``preference`` (positive, 1 if not given) multiplies a document's inclusion odds. A null
    text has no words and is never sampled; null sources form one source. Repeated rows have
    the same rank, so they are taken alike. Other columns may have any names.
    """
    rows = durable(docs.select(F.col(id_col).alias("id"),
                               *_facts(id_col, source_col, text_col, preference, seed)))
    return _matching(rows, durable(plan(rows, **how))).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (times_taken() * F.col("size")).cast("bigint").alias("taken"))


def mixture(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
            text_col: str = "text", preference: Column | None = None, seed: int = 17,
            **how) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken."""
    facts = _facts(id_col, source_col, text_col, preference, seed)
    rows = docs.select(F.struct("*").alias("row"), *facts)
    taken = _matching(rows, durable(plan(durable(docs.select(*facts)), **how)))
    return (taken.select("row", F.explode(F.array_repeat(F.lit(0), times_taken().cast("int"))))
            .select("row.*"))
