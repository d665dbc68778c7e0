import corpus_pipeline
from tests.llm.tables import no_documents, odd_documents


def run_stages(spark, docs, folder):
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        after = stage(spark, docs, folder)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns
        docs = after
    return docs


def test_stages_take_odd_and_empty_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    packed = run_stages(spark, odd_documents(spark), folder).collect()
    assert {0, 9} <= {r.doc_id for r in packed} and not {2, 3, 4, 12} & {r.doc_id for r in packed}
    assert run_stages(spark, no_documents(spark), folder).collect() == []


def test_run_keeps_clean_labelled_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("length > 2048 OR length < 1").count() == 0
    assert packed.count() > 50
