import re
from collections import Counter

from duskfall.llm import quality_rules as rules
from tests.llm.tables import no_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), len(lines), len(re.findall("[A-Z]", text)))


def measured(docs):
    return sorted((str(r.doc_id), *[r[name] for name in rules.MEASURES])
                  for r in rules.ledger(docs).collect())


def expected(docs):
    return sorted((str(r.doc_id), *brute_force(r.text)) for r in docs.collect())


def test_measurements(spark, data_dir):
    for docs in (odd_documents(spark), spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")):
        assert measured(docs) == expected(docs)
    assert rules.ledger(no_documents(spark)).collect() == []


def test_policies_and_ablations_read_the_bits(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (2,), (4,)], "failed_rules bigint")
    kept = rows.where(~rules.rejected(rows["failed_rules"], "base")).collect()
    assert sorted(r[0] for r in kept) == [0, 4]
    found = {r.rule: (r.n_failed, r.n_only) for r in rules.ablations(rows).where(
        "policy = 'base'").collect()}
    assert found == {"few_words": (2, 1), "repeated_windows": (2, 1)}


def test_keep_good_leaves_columns_and_clean_documents(spark):
    docs = odd_documents(spark)
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 2, 9, 10, None}  # 1 is in capitals
