"""Which files the record tables come from, and the stored timeline, on small made-up rows."""

import pytest

from duskfall.plans import records

BRONZE = "source_sha256 string, source_path string, episode_id long, events array<string>"


def test_each_content_stays_once_under_its_smallest_path(spark):
    rows = [("a", "/2", 1, ["x"]), ("a", "/1", 1, ["x"]), ("a", "/3", 1, ["x"]),
            ("b", "/4", 2, ["y"]), ("b", "/4", 2, ["y"]), ("b", "/5", 2, ["y"]),
            ("c", "/6", 3, None)]
    kept = records.unique_contents(spark.createDataFrame(rows, BRONZE))
    assert sorted((r.source_path, r.episode_id, r.events) for r in kept.collect()) == [
        ("/1", 1, ["x"]), ("/4", 2, ["y"]), ("/6", 3, None)]


def test_two_contents_of_an_episode_fail_without_copies(spark):
    bronze = spark.createDataFrame([("a", "/1", 1, ["x"]), ("b", "/2", 1, ["x"])], BRONZE)
    with pytest.raises(Exception, match="one_source_per_episode"):
        records.unique_contents(bronze).select("events").collect()


def test_no_files_give_no_records(spark):
    assert records.unique_contents(spark.createDataFrame([], BRONZE)).collect() == []
