from duskfall.llm import quality_classifier
from tests.llm.tables import no_documents, odd_documents, sentence

LABELS = "doc_id bigint, quality int, toxic int"


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = quality_classifier.score(docs, labels.where("doc_id % 2 = 0"))
    held_out = found.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    right = sum(r.kept == (r.quality == 1) for r in held_out)
    good = [r for r in held_out if r.quality == 1]
    assert right >= 0.95 * len(held_out)
    assert sum(r.kept for r in good) >= 0.99 * len(good)


def test_sparse_sites_lean_on_the_global_rate(spark):
    rows = [(f"site{i}", "a", 1.0 if i % 2 else 0.0) for i in range(40) for _ in range(50)]
    rows += [("small", "a", 0.0), (None, None, 1.0)]
    scored = spark.createDataFrame(rows, "site string, section string, probability double")
    base, rates = quality_classifier.section_rates(scored)
    found = {r.site: r.section_rate for r in rates.collect()}
    assert abs(base - 0.5) < 0.01
    assert found["site1"] > 0.95 and found["site0"] < 0.05
    assert 0.05 < found["small"] < 0.45 and 0.55 < found[None] < 0.95


def test_a_document_is_no_evidence_for_its_own_section(spark):
    rows = [("big", "a", 0.9 if i % 2 else 0.1) for i in range(100)] + [("alone", "b", 0.8)]
    rows += [("pair", "c", 0.7), ("pair", "c", 0.2)]
    scored = spark.createDataFrame(rows, "site string, section string, probability double")
    base, rates = quality_classifier.section_rates(scored)
    found = {(r.site, r.probability): r.posterior
             for r in quality_classifier.with_posterior(scored, base, rates).collect()}
    assert abs(found["alone", 0.8] - 0.8) < 1e-9
    # Each of a pair is judged by the other one.
    assert found["pair", 0.7] < 0.7 and found["pair", 0.2] > 0.2


def test_odd_rows_and_no_labels(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(0, 1, 0), (10, 1, 0), (12, 0, 0), (13, 0, 0), (13, 1, None),
                                    (None, 1, 0), (3, None, 0)], LABELS)
    assert quality_classifier.score(docs, labels).count() == docs.count()
    kept = quality_classifier.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {0, 10} <= {r.doc_id for r in kept.collect()}
    none = spark.createDataFrame([], LABELS)
    assert quality_classifier.keep_good(docs, none).count() == docs.count()
    assert quality_classifier.score(no_documents(spark), none).collect() == []
    assert sentence(1, 1)
