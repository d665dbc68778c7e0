import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from duskfall.llm import components, near_duplicates
from duskfall.llm.components import connected_components
from tests.llm.tables import no_documents, odd_documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent=80):
    """Rows of (id, text) to (id, n, component, kept), comparing all pairs."""
    sets = [shingles(text, size) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if common and 100 * common >= percent * (len(one) + len(sets[j]) - common):
                parent[root(i)] = root(j)
    groups = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            groups[root(i)] = min(key, groups.get(root(i), key))
    found = [groups.get(root(i)) for i in range(len(rows))]
    return sorted(((key, len(sets[i]), found[i], key == found[i])
                   for i, (key, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("size", [2, 5])
def test_same_groups_as_comparing_all_pairs(spark, data_dir, size):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = near_duplicates.duplicates(docs, shingle_words=size).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, size)


def test_chain_and_group_of_near_copies(spark):
    words = sentence(9, 400).split()
    copies = [(i, " ".join(words[i:i + 250])) for i in range(0, 150, 5)]
    edited = [(1000 + i, " ".join([*words[:i], f"new{i}", *words[i + 1:200]])) for i in range(60)]
    docs = spark.createDataFrame(copies + edited, "doc_id bigint, text string")
    found = near_duplicates.duplicates(docs, shingle_words=2).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(copies + edited, 2)


def test_near_copies_unlike_the_first_set_of_their_band(spark, monkeypatch):
    sketch, band = near_duplicates._sketch, F.array(F.lit(1).cast("bigint"))
    monkeypatch.setattr(near_duplicates, "_sketch",
                        lambda size: lambda text: sketch(size)(text).withField("bands", band))
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "GROUP", 4)
    texts = [sentence(i, 80) for i in range(100, 180)]
    rows = list(enumerate(texts + [f"{text} end" for text in texts]))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates.duplicates(docs, shingle_words=2).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, 2)


def test_sketches_of_sets_at_the_least_similarity_stay_within_the_limit():
    rng = np.random.default_rng(5)
    drawn = rng.integers(0, 2**64, (4000, 200), dtype=np.uint64)
    samples = [np.stack([near_duplicates.minima(row[part]) for row in drawn])
               for part in (slice(0, 180), slice(20, 200))]
    one, other = map(near_duplicates._odd_sketches, samples)
    bits = np.bitwise_count((one ^ other).view(np.uint64)).sum(axis=1)
    assert bits.max() <= near_duplicates.most_differing_bits(80)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = near_duplicates.duplicates(docs, shingle_words=2).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, 2)
    assert near_duplicates.duplicates(no_documents(spark)).collect() == []


def test_keep_one_returns_one_row_of_each_group(spark):
    docs = odd_documents(spark)
    kept = near_duplicates.keep_one(docs, shingle_words=2)
    assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    stay = [row for at, row in enumerate(rows) if row[0] not in (1, 2, 7) and row not in rows[:at]]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(stay, key=str)
    assert near_duplicates.keep_one(no_documents(spark)).count() == 0


def test_keep_one_keeps_different_texts_of_one_id_or_none(spark):
    one, two, three, four = (sentence(seed, 60) for seed in range(20, 24))
    rows = [(None, one), (None, two), (None, two), (None, f"{three} end"), (5, three), (5, four),
            (3, f"{four} end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = near_duplicates.keep_one(docs, shingle_words=2).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(None, one), (None, two), (5, three), (3, f"{four} end")], key=str)


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    links = spark.createDataFrame(path + star, "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_full_sets_are_hashed_once_and_only_of_the_wanted_texts(spark):
    docs = spark.createDataFrame([(i, sentence(i, 20)) for i in range(6)], "id bigint, text string")
    texts = docs.join(docs.where("id < 2").select("id"), "id", "left_semi")
    sizes = spark.createDataFrame([(near_duplicates.set_key(one), len(one)) for one in
                                   near_duplicates.shingle_sets([sentence(1, 20).encode()], 5)],
                                  "key bigint, n bigint")
    sets = near_duplicates._full_sets(texts, sizes, 5)
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert [(r.n, len(r.shingles)) for r in sets.collect()] == [(16, 16)]


@pytest.mark.parametrize("links_per_partition", [7, 200_000])
def test_components_within_and_across_partitions(spark, monkeypatch, links_per_partition):
    monkeypatch.setattr(components, "LINKS_PER_PARTITION", links_per_partition)
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(-60, 60, (70, 2))] + [(None, 1), (99, 99)]
    lowest = {node: node for pair in pairs[:70] if pair[0] != pair[1] for node in pair}
    for _ in lowest:
        for a, b in pairs[:70]:
            if a != b:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    links = spark.createDataFrame(pairs * 2, "a bigint, b bigint").repartition(6)
    found = connected_components(links).collect()
    assert sorted(map(tuple, found)) == sorted(lowest.items())


def test_few_links_take_few_jobs(spark):
    """What the driver keeps of jobs and plans must not grow with the length of paths."""
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a bigint, b bigint")
    spark.sparkContext.setJobGroup("components", "a long path")
    try:
        assert connected_components(links).where("component <> 0").count() == 0
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("components")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 8
