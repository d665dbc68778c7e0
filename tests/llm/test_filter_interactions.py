import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from duskfall.llm import filter_interactions as I
from tests.llm.tables import no_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(docs):
    """The letters of the filters that each row fails, by plain reading."""
    first = {}
    for row in docs:
        if row.doc_id is not None:
            first[row.text or ""] = min(row.doc_id, first.get(row.text or "", row.doc_id))
    for row in docs:
        text = row.text or ""
        words = WORD.findall(text)
        yield row, {name for name, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": row.doc_id is not None and row.doc_id > first[text]}.items() if fails}


def brute_force(docs, labels):
    labels = [row for row in labels if row.doc_id is not None]
    good = {row.doc_id for row in labels if row.quality == 1}
    toxic = {row.doc_id for row in labels if row.toxic == 1}
    parts, out, shapley = defaultdict(list), [], Counter()
    for row, failed in failures(docs):
        parts[row.source or ""].append((row.doc_id, failed))
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shapley[part, name] += len(gone)
                out.append((part, "".join(order), step, len(left), len(gone),
                            sum(name in failed for _, failed in rows) - len(gone),
                            sum(failed == {name} for _, failed in rows),
                            sum(key in good for key, _ in gone), sum(key in toxic for key, _ in gone)))
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in out)


def check(docs, labels):
    found = sorted(map(tuple, I.interactions(docs, labels).collect()))
    assert found == brute_force(docs.collect(), labels.collect())
    return found


def test_equals_applying_the_filters_in_every_order(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
              for name in ("documents", "labels")]
    found = check(*tables)
    assert len(found) % 600 == 0 and any(row[7] for row in found) and any(row[8] for row in found)


def test_odd_documents(spark):
    labels = spark.createDataFrame([(0, 1, None), (1, 0, 1), (2, None, None), (None, 1, 1)],
                                   "doc_id bigint, quality int, toxic int")
    assert check(odd_documents(spark), labels)
    assert I.interactions(no_documents(spark), labels).collect() == []


def test_neighbour_swaps_meet_every_order_once():
    for size in range(1, 6):
        order = list(range(size))
        seen = [tuple(order)]
        for level in I.neighbour_swaps(size):
            order[level:level + 2] = order[level + 1], order[level]
            seen.append(tuple(order))
        assert sorted(seen) == list(permutations(range(size)))


def test_a_swap_keeps_the_counts():
    rng = random.Random(1)
    counts = {mask: (rng.randint(0, 3), 0) for mask in range(16)}
    diagram = I.Diagram(counts, 4)
    for level in (0, 2, 1, 0, 2):
        diagram.swap(level)
        node_names = diagram.order
        for mask, leaf in counts.items():
            node = diagram.root
            for name in node_names:
                node = node[mask >> name & 1]
            assert node == leaf
