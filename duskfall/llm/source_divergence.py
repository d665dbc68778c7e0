"""How the sources of a corpus differ in the terms they use, language by language.

A term's share in a source is smoothed and kept as a whole number of billionths, so all sums are
exact. The terms that a source uses equally often share one bitmap per 64 terms, those that it
never uses included. For two sources, the bits that two bitmaps have in common count the terms
that occur so often in the one and so often in the other; all of them differ by the same amount.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskfall.llm.storage import durable
from duskfall.llm.words import portions

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SHARES_OF = 1_000_000_000
TOP_TERMS = 50
HELD_TERMS = 300_000
# Bytes to term letters: A-Z in lower case, a-z and all bytes of other characters; the rest is space.
LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 128 else 32
                for i in range(256))

GROUP = ["lang", "source"]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed up within the task
    as long as no more than about ``HELD_TERMS`` are held."""
    counts, documents, held = {}, {}, 0

    def release() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(terms), pa.string()),
                "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms.keys(), pa.binary()).cast(pa.string()),
                "n": pa.array(terms.values(), pa.int64()),
                "n_docs": pa.array(map(documents[lang, source].get, terms), pa.int64())})
        counts.clear()
        documents.clear()

    for batch in batches:
        keys = zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True)
        for key, text in zip(keys, (text for part in portions(batch.column(2)) for text in part),
                             strict=True):
            terms = text.translate(LETTERS).split()
            own = counts.setdefault(key, Counter())
            held -= len(own)
            own.update(terms)
            documents.setdefault(key, Counter()).update(set(terms))
            held += len(own)
            if held > HELD_TERMS:
                yield from release()
                held = 0
    yield from release()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term in each language and source, and ``lang_n`` in the whole
    language. Only terms that enough documents of the language hold stay."""
    partial = docs.select("lang", "source", "text").mapInArrow(
        _count_terms, "lang string, source string, term string, n bigint, n_docs bigint")
    by_source = partial.groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    language = Window.partitionBy("lang", "term")
    return (by_source.withColumn("lang_n", F.sum("n").over(language))
            .withColumn("lang_docs", F.sum("n_docs").over(language))
            .where(F.col("lang_docs") >= LEAST_DOCUMENTS).drop("n_docs", "lang_docs"))


def _bitmaps(rows: DataFrame, *group: str) -> DataFrame:
    """One bitmap for each group, 64 terms and number of occurrences."""
    bit = F.expr("shiftleft(1L, CAST(term_id & 63 AS INT))")
    return rows.groupBy("lang", *group, F.shiftright("term_id", 6).alias("word"), "n").agg(
        F.bit_or(bit).alias("bits"))


def _with_unused(used: DataFrame, groups: DataFrame, everything: DataFrame) -> DataFrame:
    """Also the bitmaps of what a group never uses: the complement of all its others."""
    all_bits = everything.groupBy("lang", "word").agg(F.bit_or("bits").alias("bits"))
    columns = ["lang", "source", "word", "bits"]
    unused = (groups.join(all_bits, "lang").select(columns).unionByName(used.select(columns))
              .groupBy("lang", "source", "word").agg(F.bit_xor("bits").alias("bits"))
              .where("bits <> 0").withColumn("n", F.lit(0).cast("bigint")))
    return used.unionByName(unused)


def _with_shares(bitmaps: DataFrame, totals: DataFrame, *group: str) -> DataFrame:
    """``share``: the smoothed share of a term with ``n`` occurrences, in billionths."""
    share = F.expr(f"1 + (({SHARES_OF} * (CAST(n AS DECIMAL(20,0)) + {SMOOTHING})) "
                   f"div (CAST(total AS DECIMAL(20,0)) + {SMOOTHING} * n_terms))")
    return bitmaps.join(totals, ["lang", *group]).withColumn("share", share).drop(
        "total", "n_terms")


def _pair_values(bitmaps: DataFrame, groups: DataFrame) -> DataFrame:
    """For every two sources of a language, the differences of all shares added up."""
    one, other = (bitmaps.select("lang", "word", *(F.col(name).alias(f"{name}_{side}")
                                                   for name in ("source", "share", "bits")))
                  for side in "ab")
    cells = one.join(other, ["lang", "word"]).where("source_a < source_b")
    sums = cells.groupBy("lang", "source_a", "source_b").agg(
        F.sum(F.expr("abs(share_a - share_b) * bit_count(bits_a & bits_b)")).alias("value"))
    both = sums.select("lang", F.inline(F.array(
        F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item"), "value"),
        F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item"), "value"))))
    return (groups.join(groups.withColumnRenamed("source", "item"), "lang")
            .where("source <> item").join(both, ["lang", "source", "item"], "left")
            .fillna(0, ["value"]))


def _top_terms(bitmaps: DataFrame, language: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language does, by the difference. Every bitmap
    holds a term, so one that ``TOP_TERMS`` others surpass needs no decoding."""
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    cells = (bitmaps.where("n > 0").join(
        language.selectExpr("lang", "word", "share AS lang_share", "bits AS lang_bits"),
        ["lang", "word"])
        .selectExpr("lang", "source", "word", "share - lang_share AS value",
                    "bits & lang_bits AS bits")
        .where("bits <> 0 AND value > 0")
        .withColumn("place", F.rank().over(best)).where(F.col("place") <= TOP_TERMS))
    bits = F.explode(F.expr("filter(sequence(0, 63), i -> getbit(bits, i) = 1)"))
    terms = (cells.select("lang", "source", "word", "value", bits.alias("bit"))
             .selectExpr("lang", "source", "value", "word * 64 + bit AS term_id")
             .join(vocabulary.selectExpr("lang", "term_id", "term AS item"), ["lang", "term_id"]))
    return _ranked(terms).where(F.col("rank") <= TOP_TERMS)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", "item", "value", F.row_number().over(order).alias("rank"))


def divergence(docs: DataFrame) -> DataFrame:
    """How far every two sources of a language are apart (``part`` is ``pair``, ``item`` the other
    source), and the terms that a source uses most beyond its language (``part`` is ``term``).

    ``value`` is a difference of shares in billionths, for pairs the sum over all terms; ``rank``
    counts from 1 by falling value, equal values by ``item``. A null text, language or source is
    an empty string. Repeated rows count as often as they occur. Sources without any term take
    part; a language without terms has pairs of value 0. An empty table gives no rows. Only
    ``lang``, ``source`` and ``text`` are read, so other columns may have any names.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                         for name in ("lang", "source", "text")))
    groups = durable(docs.select(GROUP).distinct())
    counts = durable(term_counts(docs))
    # Terms of like frequency lie together, so that many of them share a bitmap.
    vocabulary = durable(counts.select("lang", "term", "lang_n").distinct()
                         .orderBy("lang", "lang_n")
                         .withColumn("term_id", F.monotonically_increasing_id()))
    sizes = vocabulary.groupBy("lang").agg(F.sum("lang_n").alias("total"),
                                           F.count("*").alias("n_terms"))
    totals = (groups.join(counts.groupBy(GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
              .fillna(0, ["total"]).join(sizes.drop("total"), "lang"))
    language = _bitmaps(vocabulary.withColumnRenamed("lang_n", "n"))
    used = _bitmaps(counts.join(vocabulary.drop("lang_n"), ["lang", "term"]), "source")
    bitmaps = durable(_with_shares(_with_unused(used, groups, language), totals, "source"))
    parts = {"pair": _ranked(_pair_values(bitmaps, groups)),
             "term": _top_terms(bitmaps, _with_shares(language, sizes), vocabulary)}
    pairs, terms = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
                    for part, rows in parts.items())
    return pairs.unionByName(terms)
