import numpy as np

from duskfall.llm.embedding_duplicates import duplicates

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, least=0.9):
    usable = [i for i, (_, v, _) in enumerate(rows)
              if v and None not in v and np.isfinite(v).all() and np.any(v)]
    unit = np.array([rows[i][1] for i in usable], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    group = np.arange(len(usable))
    for _ in range(len(usable)):
        low = np.array([min([group[i], *group[near[i]]]) for i in range(len(usable))])
        if (low == group).all():
            break
        group = low
    out = {rows[i][0]: (0, rows[i][0], True) for i in range(len(rows))}
    for k, i in enumerate(usable):
        component = min(rows[usable[j]][0] for j in np.flatnonzero(group == group[k]))
        out[rows[i][0]] = (int(near[k].sum()), component, component == rows[i][0])
    return out


def test_same_links_as_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = list(rng.standard_normal((400, 48)))
    for centre, noise, n in ((0, 0.05, 60), (1, 0.2, 40), (2, 0.33, 60), (3, 0.4, 30)):
        vectors += list(vectors[centre] + noise * rng.standard_normal((n, 48)))
    vectors += [vectors[5]] * 3 + [2 * vectors[6]]
    rows = [(i, [float(np.float32(x)) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [float("inf")] + [0.0] * 47, [None] * 48]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept)
             for r in duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = brute_force(rows)
    assert {k: v for k, v in found.items() if v != expected[k]} == {}
    assert found.keys() == expected.keys()


def test_empty_table_and_only_unusable_vectors(spark):
    assert duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = duplicates(spark.createDataFrame([(4, None, 1), (None, [0.0], 2)], SCHEMA)).collect()
    assert sorted(map(tuple, rows), key=str) == [(4, 0, 4, True), (None, 0, None, True)]
