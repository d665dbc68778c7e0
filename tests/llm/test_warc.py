import gzip
import hashlib

import pytest

from duskfall.llm import warc
from duskfall.llm.storage import new_folder

PAGES = "page_id bigint, url string, html string, id string, digest int"


def round_trip(spark, pages):
    whole, split = new_folder(spark, "archives"), new_folder(spark, "records")
    warc.write_archives(pages, whole)
    index = warc.normalise(spark, whole, split)
    return index, warc.read_records(index, split), split


def test_every_page_comes_back_and_copies_refer_to_the_first(spark):
    long = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    rows = [(5, "http://a/ b", long, "x", 1), (3, "http://c", long, None, None), (9, None, long, "", 2),
            (1, "u", "short", "", 1), (2, "u", "short", "", 1), (4, "u", None, "", 1),
            (6, "u", "", "", 1), (3, "http://c", long, None, None), (None, "u", long, "", 1),
            (7, "u", "<p>" * 200_000, "", 1)]
    index, records, folder = round_trip(spark, spark.createDataFrame(rows, PAGES).repartition(3))
    found = sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_bytes, r.payload_digest)
                   for r in records.collect())
    expected = []
    for key, _, html, _, _ in rows:
        data = (html or "").encode()
        again = html == long and key != 3
        expected.append((f"<urn:page:{'' if key is None else key}>", "revisit" if again else "response",
                         "<urn:page:3>" if again else "", len(data), hashlib.sha256(data).hexdigest()))
    assert found == sorted(expected)
    for row in index.collect():
        with open(f"{folder.removeprefix('file:')}/{row.file}", "rb") as archive:
            archive.seek(row.offset)
            assert row.record_id.encode() in gzip.decompress(archive.read(row.length))


def test_empty_table(spark):
    _, records, _ = round_trip(spark, spark.createDataFrame([], PAGES))
    assert records.collect() == []


def test_archives_of_one_name_and_cut_archives(spark, tmp_path):
    record = lambda i: (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\n"
                        "Content-Length: 2\r\n\r\nab\r\n\r\n").encode()
    for folder in "ab":
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "x, 1.warc.gz").write_bytes(gzip.compress(record(folder)))
    index = warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(r.record_id for r in index.collect()) == ["<a>", "<b>"]
    assert warc.read_records(index, str(tmp_path / "out")).count() == 2

    whole = gzip.compress(record("c") + record("d"))
    for cut in (whole[:-9], whole[:-1], gzip.compress(record("c")) + whole[:20]):
        (tmp_path / "in" / "a" / "x, 1.warc.gz").write_bytes(cut)
        with pytest.raises(Exception, match="cut off|within a record"):
            warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "cut"))
