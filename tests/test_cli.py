import pytest

from duskfall.__main__ import main


def test_query_command_writes_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["query", "dataset_counts", f"{data_dir}/sf0.01", "--out", out]) == 0
    rows = {r["dataset"]: r["row_count"] for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"episodes", "players", "actions", "events"}


def test_unknown_query_is_rejected(data_dir):
    with pytest.raises(SystemExit):
        main(["query", "_listing", f"{data_dir}/sf0.01"])
