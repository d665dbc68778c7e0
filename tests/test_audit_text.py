"""Prompts and completions behind action pointers, over made-up files."""

import json

from pyspark.sql import functions as F

from duskfall import queries
from duskfall.plans import documents as D
from duskfall.plans.audit_text import recover_audit_text
from tests import episode_docs as docs


def test_each_pointer_gives_the_text_of_its_file(spark):
    first, second, third = (docs.episode(number) for number in (1, 2, 3))
    said = ' Two\tlines\n"é" \\ and {"raw_prompt": 1} '
    first["steps"][0][1]["action"]["kwargs"]["raw_prompt"] = said
    first["steps"][1][2]["action"]["kwargs"]["raw_completion"] = ""
    files = {"/1.json": b"\xef\xbb\xbf" + docs.encode(first), "/2.json": docs.encode(second),
             "/3.json": docs.encode(third)}
    actions = D.action_rows(D.normalize(docs.listing(spark, files)))
    archive = {"/1.json": files["/1.json"], "/copy.json": files["/1.json"],
               "/2.json": files["/2.json"] + b" "}
    found = {(r.episode_id, r.step_index, r.seat_index): (r.source_status, r.raw_prompt,
                                                          r.raw_completion)
             for r in recover_audit_text(actions, docs.listing(spark, archive)).collect()}
    assert found == {(1, 0, 1): ("ok", said, "said hi"), (1, 1, 2): ("ok", None, ""),
                     (2, 0, 1): ("changed", None, None), (3, 0, 1): ("missing", None, None)}


def test_every_stored_action_with_plain_json(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    steps = {row.path: json.loads(bytes(row.content).decode("utf-8-sig"))["steps"]
             for row in spark.read.parquet(f"{folder}/game_files_clean.parquet").where(
                 F.col("path").endswith(".json") & ~F.col("path").rlike("/_[^/]*$")
                 & (F.col("length") > 0)).collect()}
    rows = queries.recover_audit_text(spark, folder).collect()
    assert rows and len({(r.episode_id, r.step_index, r.seat_index) for r in rows}) == len(rows)
    for r in rows:
        texts = steps[r.source_path][r.step_index][r.seat_index]["action"]["kwargs"]
        assert (r.source_status, r.raw_prompt, r.raw_completion) == (
            "ok", texts.get("raw_prompt"), texts.get("raw_completion"))
