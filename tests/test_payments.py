"""Typed payments and their running totals, on payloads made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewire.operators.payments import payment, payment_rows, typed_payments
from tidewire.sources.capture import read_files_stream
from tidewire.sources.frame import FRAME_SCHEMA
from tidewire.streaming.totals import PaymentTotals

UTC = dt.timezone.utc
OPEN = '{"acct": "a", "cur": "EUR", "memo": " m ", "amt": '

CASES = [
    (None, "null_value", None),
    ("", "not_json", None), ("nul", "not_json", None), (OPEN + "1}x", "not_json", None), (OPEN + "1", "not_json", None),
    (OPEN + "01}", "not_json", None), (OPEN + "1.}", "not_json", None), (OPEN + "NaN}", "not_json", None),
    (OPEN.replace('"', "'") + "1}", "not_json", None), (OPEN.replace(" m ", "a\tb") + "1}", "not_json", None),
    ("﻿" + OPEN + "1}", "not_json", None), (" " + OPEN + "1}", "not_json", None),
    ("[1]", "bad_fields", None), ("12", "bad_fields", None), (OPEN + "null}", "bad_fields", None), (OPEN + '"1"}', "bad_fields", None),
    (OPEN + "true}", "bad_fields", None), (OPEN + "1.001}", "bad_fields", None), (OPEN + "10000000000000000}", "bad_fields", None),
    (OPEN.replace("acct", "Acct") + "1}", "bad_fields", None), (OPEN.replace('"EUR"', "null") + "1}", "bad_fields", None),
    (" \t\r\n" + OPEN + "1} \n", "ok", "1.00"), (OPEN + "-0.0}", "ok", "0.00"), (OPEN + "12.3400000}", "ok", "12.34"),
    (OPEN + "1234.5e-1, \"more\": [{}]}", "ok", "123.45"), (OPEN + "1e2}", "ok", "100.00"),
    (OPEN + "-9999999999999999.99}", "ok", "-9999999999999999.99"),
]


def test_status_and_amount(spark):
    rows = spark.createDataFrame([(k, t) for k, (t, _, _) in enumerate(CASES)], "k int, t string")
    got = {r.k: r.p for r in rows.select("k", payment(F.col("t")).alias("p")).collect()}
    for k, (text, status, amount) in enumerate(CASES):
        assert (got[k].status, got[k].amt) == (status, amount and Decimal(amount)), text
        assert (got[k].acct, got[k].cur, got[k].memo) == (("a", "EUR", " m ") if status == "ok" else (None,) * 3), text


def test_escapes_are_resolved(spark):
    text = r'{"acct": "é\n\"", "cur": "😀", "memo": "\ud800", "amt": 1}'
    p = spark.createDataFrame([(text,)], "t string").select(payment(F.col("t")).alias("p")).first().p
    assert (p.status, p.acct, p.cur) == ("ok", 'é\n"', "😀")


def messages(spark, values, topic="t"):
    at = dt.datetime(2026, 6, 1, tzinfo=UTC)
    return spark.createDataFrame([(None, v, topic, 0, k, at + dt.timedelta(hours=k), 0) for k, v in enumerate(values)], FRAME_SCHEMA)


def test_broken_messages_keep_their_bytes(spark, tmp_path):
    values = [(OPEN + "5}").encode(), b"\xff{", None, b""]
    out = typed_payments(messages(spark, values), str(tmp_path / "out"))
    assert {r.src_offset: r.status for r in out.collect()} == {0: "ok", 1: "not_json", 2: "null_value", 3: "not_json"}
    held = spark.read.parquet(str(tmp_path / "out" / "quarantined=true"))
    assert {r.src_offset: r.value and bytes(r.value) for r in held.collect()} == {1: b"\xff{", 2: None, 3: b""}
    assert spark.read.parquet(str(tmp_path / "out" / "quarantined=false")).count() == 1


def test_totals_count_each_payment_once_over_batches_and_restarts(spark, tmp_path):
    texts = [OPEN + f"{k}.10}}" for k in range(1, 6)] + ["broken", OPEN.replace("EUR", "eur") + "-3}"]
    payments = payment_rows(messages(spark, [t.encode() for t in texts]))
    folder = str(tmp_path / "log")

    def deliver(*offsets, out_topic="o"):
        rows = [(out_topic, "t", 0, k) for k in offsets]
        spark.createDataFrame(rows, "out_topic string, src_topic string, src_partition int, src_offset long").coalesce(
            1).write.mode("append").parquet(folder)

    def totals():
        kept = PaymentTotals(spark, str(tmp_path / "totals"), str(tmp_path / "checkpoint"))
        kept.catch_up(read_files_stream(spark, folder, max_files_per_trigger=1), payments, "o")
        return {(r.acct, r.cur): (r.payments, r.total, r.last_timestamp.astimezone(UTC).hour) for r in kept.read().collect()}

    deliver(0, 0, 1, 5)
    deliver(1, 0)
    deliver(4, out_topic="other")
    assert totals() == {("a", "EUR"): (2, Decimal("3.20"), 1)}
    deliver(0, 2, 6, 99)
    deliver(6, 1)
    assert totals() == {("a", "EUR"): (3, Decimal("6.30"), 2), ("a", "eur"): (1, Decimal("-3.00"), 6)}
    assert totals() == {("a", "EUR"): (3, Decimal("6.30"), 2), ("a", "eur"): (1, Decimal("-3.00"), 6)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_match_a_batch_count(spark, data_root, folder):
    from tidewire.plans import jobs, topics
    tables = f"{data_root}/{folder}"
    ok = topics.typed_payments(spark, tables).filter("status = 'ok'")
    log = spark.read.parquet(f"{tables}/delivery_log.parquet").filter("out_topic = 'payments-out' and src_topic = 'payments'")
    expected = (log.select("src_partition", "src_offset").distinct().join(ok, ["src_partition", "src_offset"])
                .groupBy("acct", "cur").agg(F.count("*"), F.sum("amt"), F.max("timestamp")))
    got = jobs.delivered_payment_totals(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
