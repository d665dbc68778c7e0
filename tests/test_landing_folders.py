import pytest

from duskfall.sources.files import UnreadableFiles, episode_files, read_landing
from duskfall.streaming.ingest import file_stream
from tests import episode_docs


def test_folders_with_hidden_names_are_read(spark, tmp_path):
    content = episode_docs.encode(episode_docs.episode())
    deep = "/".join("abcdefghijklmnop")
    names = ["a.json", "_d/b.json", ".e/_f/c.json", "g/_i/j/k.json", f"{deep}/_q/r.json",
             "s._COPYING_/t.json", "_no.json", "g/_no.json", "l.json.tmp", "_d/no.txt"]
    for name in names:
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    folder = str(tmp_path / "landing")
    expected = sorted(names[:6])
    short = lambda rows: sorted(r.path.split("/landing/")[1] for r in rows)
    assert short(episode_files(read_landing(spark, folder)).select("path").collect()) == expected
    query = (episode_files(file_stream(spark, folder)).select("path").writeStream.format("memory")
             .queryName("landed").trigger(availableNow=True).start())
    query.awaitTermination()
    assert short(spark.table("landed").collect()) == expected


def test_a_file_that_spark_passes_over_fails_the_listing(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "b" / ".empty.json").touch()
    (tmp_path / "a" / "c.json").write_bytes(b"{}")
    assert read_landing(spark, str(tmp_path)).count() == 1
    (tmp_path / "a" / "b" / ".h.json").write_bytes(b"{}")
    for read in (read_landing, file_stream):
        with pytest.raises(UnreadableFiles, match="a/b/.h.json"):
            read(spark, str(tmp_path))
