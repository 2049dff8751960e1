"""Operators checked against brute force on small rows built here."""

import random

import pytest

from tidewire.operators.dedup import distinct_messages
from tidewire.operators.ordered import count_at_or_above, place_and_later_min, prior_max

KEY = ["topic", "partition", "offset"]


def test_distinct_messages_keeps_one_row_per_key(spark):
    rows = [("t", 0, 1, b"a"), ("t", 0, 1, b"a"), ("t", 0, 2, None), ("t", 1, 1, b""),
            ("u", 0, 1, b"x"), ("u", 0, 1, b"x"), ("u", 0, 1, b"x"), (None, None, 5, b"n"),
            (None, None, 5, b"n")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = [tuple(r[:3]) + (None if r[3] is None else bytes(r[3]),)
           for r in distinct_messages(df, KEY).collect()]
    assert len(got) == len(set(got))
    assert set(got) == set(rows)


def test_distinct_messages_without_copies_is_a_pass_through(spark):
    df = spark.createDataFrame([("t", 0, i, b"v") for i in range(5)],
                               "topic string, partition int, offset long, value binary")
    assert distinct_messages(df, KEY).count() == 5


def test_distinct_messages_with_many_copies(spark):
    rows = [("t", 0, i % 7, b"v") for i in range(40)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    assert distinct_messages(df, KEY).count() == 7


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for part in range(3):
        offsets = rnd.sample(range(0, 200), 60)
        rows += [("t", part, o, rnd.randint(0, 1000)) for o in offsets]
    # one hot partition holding many rows
    rows += [("t", 9, o, rnd.randint(0, 1000)) for o in range(0, 500, 2)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v long")
    got = {(r["partition"], r["offset"]): r["pm"]
           for r in prior_max(df, ["topic", "partition"], "offset", "v", bucket_width=16, out="pm").collect()}
    for (_, part, off, _) in rows:
        earlier = [v for (_, p, o, v) in rows if p == part and o < off]
        assert got[(part, off)] == (max(earlier) if earlier else None)


def test_count_at_or_above_matches_brute_force(spark):
    rnd = random.Random(3)
    keys = sorted({("t", rnd.randint(0, 2), rnd.randint(0, 3000)) for _ in range(900)})
    kdf = spark.createDataFrame(keys, "topic string, partition int, offset long")
    thresholds = [(i, "t", rnd.randint(0, 3), rnd.choice([None, rnd.randint(-5, 3100)]))
                  for i in range(40)]
    tdf = spark.createDataFrame(thresholds, "id int, topic string, partition int, threshold long")
    for width in (1, 8, 64, 1 << 20):
        got = {r["id"]: r["n"] for r in count_at_or_above(
            kdf, tdf, ["topic", "partition"], ["id"], bucket_width=width, out="n").collect()}
        for i, _, part, thr in thresholds:
            want = sum(1 for (_, p, o) in keys if p == part and (thr is None or o >= thr))
            assert got[i] == want, (width, i)


def test_many_thresholds_in_one_bucket_meet_no_key_in_a_join(spark):
    keys = spark.range(2000).selectExpr("'t' topic", "0 partition", "id * 2 offset")
    thresholds = spark.range(500).selectExpr("id", "'t' topic", "0 partition", "id * 7 threshold")
    out = count_at_or_above(keys, thresholds, ["topic", "partition"], ["id"], out="n")
    assert {r["id"]: r["n"] for r in out.collect()} == {
        i: sum(2 * k >= 7 * i for k in range(2000)) for i in range(500)}
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1  # with the buckets' totals


def test_count_at_or_above_without_matches(spark):
    kdf = spark.createDataFrame([("t", 0, 1)], "topic string, partition int, offset long")
    tdf = spark.createDataFrame([(1, "x", 0, 0)], "id int, topic string, partition int, threshold long")
    assert count_at_or_above(kdf, tdf, ["topic", "partition"], ["id"]).first()["count"] == 0


def test_per_message_plans_have_no_keyed_shuffle_and_no_python(spark, tiny):
    """Per-message jobs need no shuffle at all."""
    from tidewire.plans import tables
    for fn in (tables.prefix_events, tables.json_events, tables.avro_documents,
               tables.registry_avro_events):
        plan = fn(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_topic_filter_reaches_the_scan(spark, tiny):
    from tidewire.plans import topics
    df = topics.capture(spark, tiny, "payments").select("value")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,payments)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_distinct_messages_across_files_keeps_one_copy(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("value", pa.binary())])
    first = [("t", 0, 1, b"a"), ("t", 0, 2, b"b"), ("t", 0, 1, b"a"), ("u", 1, 9, None)]
    second = [("t", 0, 1, b"a"), ("t", 0, 3, b""), ("u", 1, 9, None), ("v", 2, 5, b"z")]
    for name, rows in (("one", first), ("two", second)):
        cols = list(zip(*rows))
        pq.write_table(pa.table(cols, schema=schema), str(tmp_path / f"{name}.parquet"))
    df = spark.read.parquet(str(tmp_path))
    out = distinct_messages(df, KEY)
    got = [(r[0], r[1], r[2], None if r[3] is None else bytes(r[3])) for r in out.collect()]
    assert len(got) == len(set(got)) == 5
    assert set(got) == set(first) | set(second)


@pytest.mark.parametrize("name", ["value_decode", "topic_scan", "encode_json", "prefix_backfill",
                                  "capture_dedup", "message_validation", "offset_gap_report",
                                  "out_of_order_messages"])
def test_job_on_odd_rows_matches_sql(spark, odd, name):
    from tests.reference import same_rows
    from tests.test_reference_sql import duck
    from tidewire.plans import topics
    got = getattr(topics, name)(spark, odd).toPandas()
    expected = duck(odd).execute(getattr(topics, name.upper() + "_SQL")).df()
    assert same_rows(got, expected)


def test_hourly_volume_ignores_the_session_time_zone(spark, tiny):
    from tidewire.plans import topics
    utc = sorted(tuple(r) for r in topics.topic_hourly_volume(spark, tiny).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        other = sorted(tuple(r) for r in topics.topic_hourly_volume(spark, tiny).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_bucketed_commit_regressions_match_sql(spark, odd):
    from tests.reference import same_rows
    from tests.test_reference_sql import duck
    from tidewire.plans import delivery
    got = delivery.commit_regressions(spark, odd).toPandas()
    expected = duck(odd).execute(delivery.COMMIT_REGRESSIONS_SQL).df()
    assert same_rows(got, expected)


@pytest.mark.parametrize("width", [1, 7, 1 << 20])
def test_place_and_later_min_never_scans_the_rest_of_a_group_for_each_row(spark, width):
    draw = random.Random(4)
    rows = [(g, o, draw.randrange(1000)) for g in "ab" for o in draw.sample(range(200), 60)]
    got = place_and_later_min(spark.createDataFrame(rows, "g string, o long, v long"), ["g"], "o", "v", width)
    want = {(g, o, v, 1 + sum(h == g and p < o for h, p, _ in rows),
             min((w for h, p, w in rows if h == g and p > o), default=None)) for g, o, v in rows}
    assert {tuple(r) for r in got.select("g", "o", "v", "place", "later_min").collect()} == want
    assert "unboundedfollowing" not in got._jdf.queryExecution().toString().lower()
