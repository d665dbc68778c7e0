from pyspark.sql import functions as F
from tests import timeline_scenario as scenario

# kind, marker, player, group, round, target; worked out by hand. Runa speaks again in step 4, so
# a new round begins; Ida's chat of step 5 has no event but is placed by its step.
MARKERS = {
    ("action", "action:77:2:3", "Runa", 0, 0, None), ("action", "action:77:3:1", "Olof", 0, 0, None),
    ("action", "action:77:4:3", "Runa", 1, 1, None), ("action", "action:77:5:0", "Ida", 1, 1, None),
    ("action", "action:77:7:1", "Olof", 2, 0, "Per"),
    ("action", "action:77:8:0", "Ida", 2, 0, "Abstain"),
    ("vote_result", "event:77:9:0:vote_result", "Per", 3, None, "Per"),
    ("elimination", "event:77:9:0:elimination", "Per", 4, None, "Per"),
    ("save", "event:77:11:0:save", "Ida", 5, None, "Ida"),
} | {("roster", f"roster:77:{phase} 3:{name}", name, group, None, None)
     for phase, group in (("Day", 0), ("Night", 5)) for name in scenario.NAMES}


def test_blocked_ordinal_matches_row_number(spark):
    from pyspark.sql import Window

    from duskfall.operators.ordering import ordinal_within
    rows = [(k, b, e) for k in (1, 2) for b in range(0, 40, 3) for e in (1, 0)] + [(3, 5, 0)]
    df = spark.createDataFrame(rows, "k long, b long, e long")
    got = ordinal_within(df, ["k"], ["b", "e"], "o", block=4)
    want = df.withColumn("o", F.row_number().over(Window.partitionBy("k").orderBy("b", "e")) - 1)
    assert sorted(got.collect()) == sorted(want.collect())


def test_blocked_running_max_matches_window(spark):
    from pyspark.sql import Window

    from duskfall.operators.ordering import max_before
    rows = [(k, b, e, (b * 7 + e * 3 + k) % 11) for k in (1, 2) for b in range(0, 30, 2)
            for e in (0, 1)] + [(3, 4, 0, 5), (1, 13, 0, None)]
    df = spark.createDataFrame(rows, "k long, b long, e long, v long")
    got = max_before(df, ["k"], ["b", "e"], "v", "m", block=4)
    before = Window.partitionBy("k").orderBy("b", "e").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(before))
    assert sorted(got.collect()) == sorted(want.collect())
