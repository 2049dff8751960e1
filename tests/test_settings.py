import re

import pytest
from pyspark.sql import functions as F

from tidewire.operators.settings import ENTRY_DEFAULTS, REGISTRY_SUBJECT, parse_args, run_settings
from tidewire.sources.tables import read_table

NUMBER = re.compile(r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$")


def py_parse(args):
    """Brute-force statement of the argument rules: (key, value or None) pairs."""
    pairs, pending = [], None
    for tok in args or []:
        is_value = not tok.startswith("-") or NUMBER.match(tok)
        if pending is not None:
            if is_value:
                pairs.append((pending, tok))
                pending = None
                continue
            pairs.append((pending, None))
            pending = None
        if tok.startswith("-"):
            key = tok[2:] if tok.startswith("--") else tok[1:]
            pending = key or None
    if pending is not None:
        pairs.append((pending, None))
    return pairs


CASES = [
    ["--inputTopic", "a", "--outputTopic", "b"],
    ["-inputTopic", "a", "--jobName", "x y", "--jobName", "z"],
    ["--jobName"],
    ["--jobName", "--broker", "h:1"],
    ["--n", "-5", "--m", "-x"],
    ["stray", "--a", "1"],
    [],
]


@pytest.mark.parametrize("args", CASES)
def test_parse_args(spark, args):
    df = spark.createDataFrame([(args,)], "args array<string>")
    got = [(p["k"], p["v"]) for p in df.select(parse_args(F.col("args")).alias("p")).first()["p"]]
    assert got == py_parse(args)


def py_settings(entry, args, registry_job_name):
    values = dict(py_parse(args))

    def get(key, default):
        return values[key] if key in values else default

    d = ENTRY_DEFAULTS.get(entry)
    if d is None:
        return (None,) * 6
    inp, out, broker = get("inputTopic", d[0]), get("outputTopic", d[1]), get("broker", d[2])
    if entry in ("ModifyKafkaMessageJob", "PublishJsonJob"):
        job = get("jobName", d[3])
    elif entry == "PublishGenericAvroJob":
        job = d[3]
    else:
        job = registry_job_name
    label = None if entry == "ModifyKafkaMessageJob" else job
    subject = REGISTRY_SUBJECT if entry == "ConfluentAvroPubSubJob" else None
    return inp, out, broker, job, label, subject


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_settings_on_job_runs(spark, data_root, folder):
    runs = read_table(spark, f"{data_root}/{folder}", "job_runs")
    got = {r["run_id"]: tuple(r)[2:] for r in run_settings(runs, "RegistryJob").collect()}
    expected = {r["run_id"]: py_settings(r["entry"], r["args"], "RegistryJob") for r in runs.collect()}
    assert got == expected


def test_run_settings_agrees_with_its_sql_on_odd_arguments(spark):
    import duckdb
    import pandas as pd

    from tidewire.plans.delivery import REGISTRY_JOB_NAME, RUN_SETTINGS_SQL
    entries = list(ENTRY_DEFAULTS) + ["SomethingElse"]
    rows = [(i, entries[i % len(entries)], args) for i, args in enumerate(CASES * 2)]
    df = pd.DataFrame(rows, columns=["run_id", "entry", "args"])
    con = duckdb.connect()
    con.register("job_runs", df)
    expected = sorted(con.execute(RUN_SETTINGS_SQL).fetchall())
    runs = spark.createDataFrame(rows, "run_id long, entry string, args array<string>")
    got = sorted(tuple(r) for r in run_settings(runs, REGISTRY_JOB_NAME).collect())
    assert got == expected
