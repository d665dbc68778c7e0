import re
from collections import Counter, defaultdict

from duskfall.llm import source_divergence as D
from tests.llm.tables import no_documents, odd_documents, sentence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def brute_force(docs):
    counts, documents, total = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for row in docs:
        lang, source = row.lang or "", row.source or ""
        terms = TERM.findall((row.text or "").translate(UPPER))
        counts[lang, source].update(terms)
        total[lang].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang in total:
        kept = sorted(t for t, n in documents[lang].items() if n >= 30)
        sources = [source for other, source in counts if other == lang]

        def shares(count):
            size = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // size for t in kept}

        share = {source: shares(counts[lang, source]) for source in sources}
        whole = shares(total[lang])
        for source in sources:
            parts = {"pair": [(sum(abs(share[source][t] - share[other][t]) for t in kept), other)
                              for other in sources if other != source],
                     "term": [(share[source][t] - whole[t], t) for t in kept
                              if counts[lang, source][t] and share[source][t] > whole[t]]}
            for part, found in parts.items():
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                for rank, (value, item) in enumerate(found, 1):
                    if part == "pair" or rank <= 50:
                        out.add((lang, source, part, item, value, rank))
    return out


def check(docs):
    found = [tuple(row) for row in D.divergence(docs).collect()]
    expected = brute_force(docs.collect())
    assert len(found) == len(set(found)) and set(found) == expected
    return expected


def test_equals_a_count_of_every_term(spark, data_dir):
    rows = check(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    assert {row[2] for row in rows} == {"pair", "term"}


def test_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(D, "HELD_TERMS", 500)
    rows = odd_documents(spark)
    many = spark.createDataFrame(
        [(i, f"{sentence(i % 7, 90)} Ñandú ñandú É-{i}", "en", f"s{i % 4}", 1, "r", 1)
         for i in range(150)], rows.schema)
    check(rows.unionByName(many))
    assert check(rows) and D.divergence(no_documents(spark)).collect() == []
