from collections import Counter

import pytest

from duskfall.llm import mixing
from tests.llm.tables import no_documents, odd_documents, sentence


def shares(sizes, weights=(5, 2, 1), total=1.5, most=2.0):
    """Targets by giving out what is left, round by round."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), total * sum(sizes.values()), set(order)
    while left > 1e-9 and open_:
        step, all_weight = left, sum(weight[s] for s in open_)
        for s in list(open_):
            target[s] += step * weight[s] / all_weight
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.remove(s)
        left = total * sum(sizes.values()) - sum(target.values())
    return target


def test_targets_and_words_taken(spark):
    docs = spark.createDataFrame(
        [(i, sentence(i, 1 + i % 90), None if i % 7 == 0 else f"s{i % 5}") for i in range(4000)],
        "doc_id bigint, text string, source string")
    rows = mixing.mix(docs).collect()
    by_source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        source = by_source[r.doc_id]
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert targets == pytest.approx(shares(sizes))
    for r in rows:
        assert r.source_size == sizes[by_source[r.doc_id]]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 90
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'a b c' AS text", "'s' AS source")
    mixed = mixing.mix(docs, preference=mixing.F.when(mixing.F.col("doc_id") < 2000, 5.0)
                       .otherwise(1.0), total_share=0.5)
    first = mixed.where("doc_id < 2000").agg({"taken": "sum"}).first()[0]
    last = mixed.where("doc_id >= 2000").agg({"taken": "sum"}).first()[0]
    assert first > 1.8 * last and abs(first + last - 6000) <= 3


def test_plain_prose_is_taken_more_often(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 2000, 'a b c d', '# b $ d') AS text", "'s' AS source")
    mixed = mixing.mix(docs, preference=mixing.plainness(docs["text"]), total_share=0.5)
    plain = mixed.where("doc_id < 2000").agg({"taken": "sum"}).first()[0]
    other = mixed.where("doc_id >= 2000").agg({"taken": "sum"}).first()[0]
    assert other > 0 and plain > 2 * other and abs(plain + other - 8000) <= 4
    texts = spark.createDataFrame([(None,), ("",), ("plain",)], "text string")
    assert [r[0] for r in texts.select(mixing.plainness(texts["text"])).collect()] == [1, 1, 1]


def test_odd_rows_and_mixture(spark):
    docs = odd_documents(spark)
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.size == r.taken == 0 for r in rows if r.doc_id in (3, 4, 5))
    mixed = mixing.mixture(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    expected = Counter()
    for r in rows:
        expected[r.doc_id] += r.taken // max(r.size, 1)
    for key in (6, 7, 8, 9, 10, 11, 12, 13):
        assert copies[key] == expected[key]
    assert mixing.mix(no_documents(spark)).collect() == []
    assert mixing.mixture(no_documents(spark)).collect() == []
