"""Near-duplicate documents by MinHash, with odd sketches to check candidates.

A document is the set of its word shingles. Equal sets are one node from the start. MinHash
values of a set give bands, and sets that share a band are candidates. All its MinHash values
are also folded into an odd sketch, a bitmap of parities: the number of differing bits of two
sketches tells how many values differ, so most candidates that are not similar enough are
dropped without their sets. What is left is confirmed on the full sets.

Groups of thousands of near copies don't become all their pairs. First every set is compared
with the one most like it among the first sets of its bands, which joins most of a group. What
is still apart is then compared with its surroundings in blocks, and only links come out. Sets
can be like each other but not like the first of their bands, so the surroundings also join sets
that only meet within a band.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskfall.llm.components import connected_components
from duskfall.llm.storage import durable
from duskfall.llm.words import Words, give_memory_back, mix, portions

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
BANDS, ROWS = 24, 4
SAMPLES = 192
SKETCH_LONGS = 4
SKETCH_BITS = 64 * SKETCH_LONGS
FEW_IDS = 2_000_000
REGION_PERCENT = 50
BLOCK = 64
GROUP = 16
LINKS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
SKETCH = "struct<n: bigint, key: bigint, bands: array<bigint>, odd: array<bigint>>"

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles, A-Z ignored. A text of fewer words
    is one shingle, one without words has none."""
    words = Words(texts, ignore_case=True)
    shingles, _ = words.shingles(size)
    out = []
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        if high - low >= size:
            out.append(np.unique(shingles[low:high - size + 1]))
        elif high > low:
            part = Words([b" ".join(words.data[a:b].tobytes() for a, b in zip(
                words.starts[low:high], words.stops[low:high], strict=True))], ignore_case=True)
            out.append(part.shingles(int(high - low))[0][:1])
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def set_key(shingles: np.ndarray) -> int:
    total = np.add.reduce(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of ``SAMPLES`` hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 1024):
        part = low[at:at + 1024, None] * _FACTORS + _SHIFTS
        np.minimum(out, part.min(axis=0), out=out)
    return out


def _bands(samples: np.ndarray) -> np.ndarray:
    parts = samples[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    out = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(samples), axis=0)
    for k in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return out.view(np.int64)


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    place = mix(samples.astype(np.uint64) << np.uint64(16) | np.arange(SAMPLES, dtype=np.uint64))
    place = (place % np.uint64(SKETCH_BITS)).astype(np.int64)
    place += np.arange(len(samples))[:, None] * SKETCH_BITS
    parity = np.bincount(place.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH_LONGS)


def _sketch(size: int):
    def run(texts: pa.Array) -> pa.Array:
        ns, keys, bands, odd = [], [], [np.zeros((0, BANDS), np.int64)], [
            np.zeros((0, SKETCH_LONGS), np.int64)]
        for part in portions(texts):
            sets = shingle_sets(part, size)
            samples = np.stack([minima(one) for one in sets])
            ns += [len(one) for one in sets]
            keys += [set_key(one) for one in sets]
            bands.append(_bands(samples))
            odd.append(_odd_sketches(samples))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(rows).ravel()), width)
                 .cast(pa.list_(pa.int64())) for rows, width in ((bands, BANDS),
                                                                 (odd, SKETCH_LONGS))]
        return pa.StructArray.from_arrays([pa.array(ns, pa.int64()), pa.array(keys, pa.int64()),
                                           *lists], names=["n", "key", "bands", "odd"])
    return F.arrow_udf(run, SKETCH)


def _full_set(size: int):
    def run(texts: pa.Array) -> pa.Array:
        keys, sets = [], []
        for part in portions(texts):
            for one in shingle_sets(part, size):
                keys.append(set_key(one))
                sets.append((one >> np.uint64(32)).astype(np.uint32).view(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(sets, pa.list_(pa.int32()))],
            names=["key", "shingles"])
    # If Spark took it for deterministic, a join by key would add a filter that hashes all texts again.
    return F.arrow_udf(run, "struct<key: bigint, shingles: array<int>>").asNondeterministic()


def _full_sets(texts: DataFrame, sizes: DataFrame, shingle_words: int) -> DataFrame:
    """``shingles`` of the sets whose ``key`` is in ``sizes``, with the columns of ``sizes``."""
    return (texts.select(_full_set(shingle_words)("text").alias("set")).select("set.*")
            .join(sizes, "key").dropDuplicates(["key"]))


def differing_bits(one: str, other: str) -> Column:
    total = F.lit(0)
    for k in range(SKETCH_LONGS):
        total = total + F.bit_count(F.col(f"{one}odd")[k].bitwiseXOR(F.col(f"{other}odd")[k]))
    return total


def most_differing_bits(least_percent: int, deviations: float = 4.0) -> int:
    """Differing bits that sketches of sets at the least similarity don't exceed, but for
    chance of so many standard deviations: that of the MinHash values, and that of values which
    meet in one bit."""
    least, bits = least_percent / 100, SKETCH_BITS
    changes = 2 * SAMPLES * (1 - least)
    same = math.exp(-2 * changes / bits)
    sampled = 4 * SAMPLES * least * (1 - least) * same**2
    folded = (bits + bits * (bits - 1) * (1 - 4 / bits)**changes
              - bits**2 * (1 - 2 / bits)**(2 * changes)) / 4
    return math.ceil(bits / 2 * (1 - same) + deviations * math.sqrt(sampled + folded))


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs ``a``-``b`` whose full sets are similar enough.

    Sets hold 32 bits of each shingle's hash and are joined with their true sizes, so a count
    is off by one in about one of 10,000 pairs of usual texts."""
    one = sets.select(F.col("key").alias("a"), F.col("n").alias("an"),
                      F.col("shingles").alias("ashingles"))
    other = sets.select(F.col("key").alias("b"), F.col("n").alias("bn"),
                        F.col("shingles").alias("bshingles"))
    common = F.size(F.array_intersect("ashingles", "bshingles"))
    return (pairs.select("a", "b").join(one, "a").join(other, "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= least_percent
                   * (F.col("an") + F.col("bn") - F.col("common"))).select("a", "b"))


def _best(pairs: DataFrame) -> DataFrame:
    """For each ``a`` the ``b`` most like it."""
    return pairs.groupBy("a").agg(F.min(F.struct("bits", "b")).alias("best")).select(
        "a", "best.b")


def _links(documents: DataFrame, sketched: DataFrame, size: int, least_percent: int) -> DataFrame:
    """Links that connect all similar sets: pairs of keys."""
    nodes = sketched.where("n > 0").groupBy("key").agg(
        F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("odd").alias("odd"),
        F.min("id").alias("id"))
    rows = nodes.select("key", F.explode("bands").alias("band"))
    firsts = rows.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    shared = durable(rows.join(firsts.where("first <> last"), "band").select(
        "band", "key", "first"))
    about = durable(nodes.select("key", "n", "odd", "id").join(
        shared.select("key").distinct(), "key", "left_semi"))
    one = about.select(F.col("key").alias("a"), F.col("odd").alias("aodd"))
    other = about.select(F.col("key").alias("b"), F.col("odd").alias("bodd"))
    most = most_differing_bits(least_percent)

    ids = about.select(F.col("id").alias("wanted"))
    few = ids.count() <= FEW_IDS
    texts = documents.join(F.broadcast(ids) if few else ids,
                           F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = durable(_full_sets(texts, about.select("key", "n", "odd"), size), rows_per_batch=1000)

    near = durable(shared.where("key <> first").select(F.col("key").alias("a"),
                                                       F.col("first").alias("b")).distinct()
                   .join(one, "a").join(other, "b").withColumn("bits", differing_bits("a", "b"))
                   .where(F.col("bits") <= most_differing_bits(REGION_PERCENT, 0))
                   .select("a", "b", "bits"))
    likely = near.where(F.col("bits") <= most)
    links = durable(_confirmed(_best(likely), sets, least_percent))
    sketches = about.select("key", "odd")
    regions = _regions(near.select("a", "b").union(links), shared.select("band", "key"), sketches,
                       most)
    return links.union(_links_across(regions, connected_components(links), sets, least_percent))


def _regions(near: DataFrame, bands: DataFrame, sketches: DataFrame, most: int) -> DataFrame:
    """``node`` and ``component``, so that sets of one band with at most so many differing bits
    are in one component.

    The links ``near`` tie sets to the first of a band. Sets outside a band's largest component
    are compared with all of the band."""
    found = connected_components(near)
    placed = (bands.withColumnRenamed("band", "place")
              .join(found.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    met = _joined(placed, sketches, _compare(most))
    return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                .union(met))


def _links_across(regions: DataFrame, components: DataFrame, sets: DataFrame,
                  least_percent: int) -> DataFrame:
    """Links between the components of a region.

    All sets outside a region's largest component are compared with all of the region, as blocks
    of about ``BLOCK`` sets against blocks, and only links that join components come out."""
    placed = (regions.select(F.col("node").alias("key"), F.col("component").alias("place"))
              .join(components.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    return _joined(placed, sets.withColumnRenamed("n", "size"),
                   _compare(most_differing_bits(least_percent), least_percent))


def _joined(placed: DataFrame, details: DataFrame, compare) -> DataFrame:
    """Links ``a``-``b`` that ``compare`` finds between the components of each place, for rows of
    ``place``, ``key`` and ``component``, and ``details`` of each key.

    The blocks of a place are dealt into groups of about ``GROUP``, and what is compared with them
    goes to each group, so that many tasks share a large place."""
    placed = durable(placed)
    parts = placed.groupBy("place", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("place").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.sum("n").alias("n"),
        F.count("*").alias("parts")).where("parts > 1")
    member = F.struct("key", "component", *[name for name in details.columns if name != "key"])
    rows = durable(placed.join(largest, "place")
                   .withColumn("block", F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / BLOCK)))
                   .withColumn("groups", F.ceil(F.col("n") / (BLOCK * GROUP)))
                   .join(details, "key")
                   .select("place", "block", "groups", "largest", member.alias("member")))
    blocks = rows.groupBy("place", "block", "groups").agg(
        F.collect_list("member").alias("others")).select(
        "place", F.pmod("block", "groups").alias("group"), "others")
    outside = rows.where("member.component <> largest").groupBy("place", "block", "groups").agg(
        F.collect_list("member").alias("members")).select(
        "place", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("group"),
        "members")
    return outside.join(blocks, ["place", "group"]).select(
        F.explode(compare("members", "others")).alias("link")).select("link.*")


def _compare(most: int, least_percent: int | None = None):
    """Joining links of two blocks. Without a least similarity the sketches decide alone."""
    def run(members: pa.Array, others: pa.Array) -> pa.Array:
        found = pa.array([_joining_links(_block(one), _block(other), most, least_percent)
                          for one, other in zip(members, others, strict=True)], LINKS)
        give_memory_back()
        return found
    return F.arrow_udf(run, "array<struct<a: bigint, b: bigint>>")


def _block(members: pa.ListScalar) -> dict:
    rows = members.values
    block = {field.name: rows.field(field.name) for field in rows.type}
    odd = block["odd"].flatten().to_numpy().reshape(-1, SKETCH_LONGS)
    return block | {"odd": odd} | {name: block[name].to_numpy() for name in (
        "key", "component", "size") if name in block}


def _similar(one: dict, i: int, other: dict, j: int, least_percent: int) -> bool:
    common = len(np.intersect1d(one["shingles"][i].values.to_numpy(),
                                other["shingles"][j].values.to_numpy(), assume_unique=True))
    return 100 * common >= least_percent * (one["size"][i] + other["size"][j] - common)


def _joining_links(one: dict, other: dict, most: int, least_percent: int | None) -> list[dict]:
    """Links between two blocks, without those that join what others have joined before."""
    bits = np.bitwise_count((one["odd"][:, None] ^ other["odd"][None]).view(np.uint64)).sum(axis=2)
    maybe = (bits <= most) & (one["component"][:, None] != other["component"][None])
    joined: dict[int, int] = {}

    def root(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component

    links = []
    rows, columns = np.nonzero(maybe)
    for k in np.argsort(bits[rows, columns], kind="stable"):
        i, j = rows[k], columns[k]
        ends = root(int(one["component"][i])), root(int(other["component"][j]))
        if ends[0] != ends[1] and (least_percent is None
                                   or _similar(one, i, other, j, least_percent)):
            joined[ends[0]] = ends[1]
            links.append({"a": int(one["key"][i]), "b": int(other["key"][j])})
    return links


def _grouped(docs: DataFrame, shingle_words: int, least_percent: int, id_col: str,
             text_col: str) -> DataFrame:
    """Per document ``id``, ``mark`` (a hash of its text), ``n`` and ``component``."""
    documents = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = durable(documents.select("id", F.xxhash64("text").alias("mark"),
                                        _sketch(shingle_words)("text").alias("sketch"))
                       .select("id", "mark", "sketch.*"), rows_per_batch=1000)
    groups = connected_components(_links(documents, sketched, shingle_words, least_percent),
                                  rows_per_batch=32)
    return (sketched.select("id", "mark", "n", "key")
            .join(groups.withColumnRenamed("node", "key"), "key", "left")
            .select("id", "mark", "n", F.coalesce("component", "key").alias("component")))


def duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
               least_percent: int = LEAST_PERCENT, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, its own included) and ``kept`` (whether that is its own).

    Documents are linked if their sets have ``100 * common >= least_percent * all``. Null and
    empty texts have no shingles and no links. Repeated rows give repeated rows; a null id never
    names a group unless all its ids are null. Other columns may have any names.
    """
    rows = _grouped(docs, shingle_words, least_percent, id_col, text_col)
    smallest = rows.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    found = rows.join(smallest, "component", "left").withColumn(
        "component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
             least_percent: int = LEAST_PERCENT, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; null ids come
    last. Texts without words have no duplicates and stay. Different texts may share an id or
    have none. Columns stay as they were."""
    found = durable(_grouped(docs, shingle_words, least_percent, id_col, text_col).where("n > 0"))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "mark")
    best = found.groupBy("component").agg(F.min(order).alias("best"))
    texts = durable(found.join(best, "component").groupBy(F.col("id").alias("gone"), "mark").agg(
        F.bool_or(order.eqNullSafe(F.col("best"))).alias("stays"), F.count("*").alias("rows")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own"),
                       F.xxhash64(text_col).alias("own_mark"))
    removed, repeated = texts.where("NOT stays"), texts.where("stays AND rows > 1")

    def having(texts: DataFrame, kind: str) -> DataFrame:
        texts = texts.select("gone", "mark")
        few = texts.limit(FEW_IDS + 1).count() <= FEW_IDS
        return lambda left: left.join(F.broadcast(texts) if few else texts,
                                      F.col("own").eqNullSafe(F.col("gone"))
                                      & (F.col("own_mark") == F.col("mark")), kind)

    single = rows.transform(having(removed.union(repeated), "left_anti"))
    first = rows.transform(having(repeated, "left_semi")).dropDuplicates(["own", "own_mark"])
    return single.union(first).select("row.*")
