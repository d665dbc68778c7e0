import json
from collections import Counter

from duskfall.plans import payload_fields as P


def brute_force(rows):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    counts = Counter()
    for source, variant, text in rows:
        if text is None:
            continue
        found = set()

        def walk(value, path):
            found.add((path, names.get(type(value), "number")))
            below = (((f"{path}.{key}", item) for key, item in value.items())
                     if isinstance(value, dict) else
                     ((f"{path}[]", item) for item in value) if isinstance(value, list) else ())
            for inner_path, item in below:
                walk(item, inner_path)

        try:
            walk(json.loads(text), "$")
        except ValueError:
            found = {("$", "invalid")}
        counts.update((source, variant, *field) for field in found)
    return {(*field, n) for field, n in counts.items()}


def check(texts):
    found = [tuple(row) for row in P.payload_field_inventory(texts).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(map(tuple, texts.collect()))


def test_made_up_texts(spark):
    deep = "1"
    for level in range(20):
        deep = f'{{"k": [{deep}]}}' if level % 2 else f'[{{"K": {deep}}}, null]'
    texts = ['{"a": {"b": 1}, "a.b": 2, "A": "x"}', '{"b": [1, "1", [true], {}], "a": null}', "[]",
             "null", '"text"', "1.5", "{", "", "1 2", '{"é x": [{"q": 1}, {"q": "s"}]}', None, deep]
    rows = [("s", variant, text) for variant in ("v", None) for text in texts]
    check(spark.createDataFrame(rows, "source string, variant string, text string"))


def test_stored_columns(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/sf0.001/game_{name}.parquet")
              for name in ("episodes", "actions", "events")]
    check(P.stored_payloads(*tables))
