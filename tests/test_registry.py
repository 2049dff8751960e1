import json

import pytest
from pyspark.sql import functions as F

from tidewire.operators.registry import (
    SchemaError,
    current_schemas,
    registry_datum,
    registry_record_json,
    resolve_subject,
    schema_check,
)
from tidewire.sources.tables import read_table

REG_SCHEMA = "subject string, version int, id int, schema string, deleted boolean"


def record(*fields):
    return json.dumps({"type": "record", "name": "P", "fields": [
        {"name": n, "type": t, **({"default": d} if d is not ... else {})} for n, t, d in fields]})


def registry(spark, rows):
    return spark.createDataFrame(rows, REG_SCHEMA)


S_NJ = record(("Name", "string", ...), ("Job", "string", ...))

VARIANTS = [
    (record(("Name", "string", ...), ("Job", "string", ...)), "046869026A"),
    (record(("Job", "string", ...), ("Name", "string", ...)), "026A046869"),
    (record(("Name", ["null", "string"], ...), ("Job", "string", ...)), "02046869026A"),
    (record(("Name", ["string", "null"], ...), ("Job", "string", ...)), "00046869026A"),
    (record(("Name", "string", ...), ("Job", "string", ...), ("Dept", ["null", "string"], None)),
     "046869026A00"),
    (record(("Name", "string", ...), ("Job", "string", ...), ("Dept", ["string", "null"], "x")),
     "046869026A02"),
]

UNFIT = [
    (record(("Name", "string", ...), ("Job", "string", ...), ("Age", "int", 0)), "required_field"),
    (record(("Name", "string", ...)), "no_Job"),
    (record(("name", "string", ...), ("Job", "string", ...)), "no_Name"),
    (record(("Name", "int", ...), ("Job", "string", ...)), "Name_not_string"),
    (record(("Name", "string", ...), ("Job", ["null", "int"], ...)), "Job_not_string"),
    ('"string"', "not_a_record"),
]


@pytest.mark.parametrize("schema,datum", VARIANTS)
def test_schema_variants_encode(spark, schema, datum):
    reg = registry(spark, [("s", 1, 258, schema, False)])
    rs = resolve_subject(reg, "s")
    df = spark.createDataFrame([("hi",)], "t string")
    got = df.select(F.hex(registry_datum(rs, F.col("t"), "j"))).first()[0]
    assert got == datum


@pytest.mark.parametrize("schema,reason", UNFIT)
def test_unfit_schemas_are_rejected(spark, schema, reason):
    reg = registry(spark, [("s", 1, 5, schema, False)])
    assert schema_check(reg).first()["reason"] == reason
    with pytest.raises(SchemaError, match=reason):
        resolve_subject(reg, "s")


def test_latest_is_by_version_not_id(spark):
    reg = registry(spark, [("s", 1, 11, S_NJ, False), ("s", 2, 7, S_NJ, False),
                           ("o", 9, 20, S_NJ, False), ("s", 3, 1, S_NJ, True)])
    assert resolve_subject(reg, "s").id == 7
    rows = {r["subject"]: (r["version"], r["id"]) for r in current_schemas(reg).collect()}
    assert rows == {"s": (2, 7), "o": (9, 20)}


def test_unknown_or_deleted_subject_raises(spark):
    reg = registry(spark, [("s", 1, 11, S_NJ, True)])
    with pytest.raises(SchemaError):
        resolve_subject(reg, "s")
    with pytest.raises(SchemaError):
        resolve_subject(reg, "S")


def test_null_into_plain_string_fails(spark):
    rs = resolve_subject(registry(spark, [("s", 1, 1, S_NJ, False)]), "s")
    df = spark.createDataFrame([("a",), (None,)], "t string")
    with pytest.raises(Exception, match="null in a required field"):
        df.select(registry_datum(rs, F.col("t"), "j")).collect()


def test_record_json_in_schema_order(spark):
    schema = record(("Job", "string", ...), ("Dept", ["null", "string"], None),
                    ("Name", ["null", "string"], ...))
    rs = resolve_subject(registry(spark, [("s", 1, 1, schema, False)]), "s")
    df = spark.createDataFrame([("a\"b",), (None,)], "t string")
    got = [r[0] for r in df.select(registry_record_json(rs, F.col("t"), "j")).collect()]
    assert got == ['{"Job": "j", "Dept": null, "Name": "a\\"b"}',
                   '{"Job": "j", "Dept": null, "Name": null}']


def _py_reason(schema_text):
    """Brute-force statement of the usability rule."""
    try:
        s = json.loads(schema_text)
    except ValueError:
        return "not_a_record"
    if not isinstance(s, dict) or s.get("type") != "record" or not isinstance(s.get("fields"), list):
        return "not_a_record"
    fields = {f["name"]: f["type"] for f in s["fields"]}

    def name(t):
        return t if isinstance(t, str) else (t.get("type") if isinstance(t, dict) else None)

    def string_like(t):
        if isinstance(t, list):
            names = [name(b) for b in t]
            return bool(names) and all(n in ("null", "string") for n in names) and "string" in names
        return name(t) == "string"

    for f in ("Name", "Job"):
        if f not in fields:
            return f"no_{f}"
    for f in ("Name", "Job"):
        if not string_like(fields[f]):
            return f"{f}_not_string"
    for n, t in fields.items():
        if n not in ("Name", "Job") and not (isinstance(t, list) and "null" in [name(b) for b in t]):
            return "required_field"
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schema_check_on_registry_table(spark, data_root, folder):
    reg = read_table(spark, f"{data_root}/{folder}", "registry_schemas")
    got = {r["subject"]: (r["usable"], r["reason"]) for r in schema_check(reg).collect()}
    rows = reg.filter(~F.col("deleted")).collect()
    latest = {}
    for r in rows:
        if r["subject"] not in latest or r["version"] > latest[r["subject"]]["version"]:
            latest[r["subject"]] = r
    expected = {s: (_py_reason(r["schema"]) is None, _py_reason(r["schema"])) for s, r in latest.items()}
    assert got == expected


def test_schema_check_agrees_with_its_sql_on_odd_schemas(spark):
    import duckdb
    import pandas as pd

    from tidewire.plans.registry import REGISTRY_SCHEMA_CHECK_SQL
    rows = [("a", 1, 1, record(("Name", "string", ...), ("Job", {"type": "string"}, ...),
                                ("D", ["string", "null"], ...)), False),
            ("b", 1, 1, record(("Name", ["string"], ...), ("Job", "string", ...), ("X", "null", ...)), False),
            ("c", 1, 1, record(("Name", [], ...), ("Job", "string", ...)), False),
            ("d", 1, 1, '["null", {"type": "record"}]', False),
            ("e", 1, 1, "not json", False),
            ("f", 2, 3, S_NJ, True), ("f", 1, 4, '"string"', False)] + \
        [(f"u{i}", 1, i, schema, False) for i, (schema, _) in enumerate(UNFIT + VARIANTS)]
    df = pd.DataFrame(rows, columns=["subject", "version", "id", "schema", "deleted"])
    con = duckdb.connect()
    con.register("registry_schemas", df)
    expected = sorted(con.execute(REGISTRY_SCHEMA_CHECK_SQL).fetchall())
    got = sorted(tuple(r) for r in schema_check(spark.createDataFrame(df, REG_SCHEMA)).collect())
    assert got == expected


def test_field_order_changes(spark):
    from tidewire.operators.registry import field_order_changes
    nj = record(("Name", "string", ...), ("Job", "string", ...))
    jn = record(("Job", "string", ...), ("Name", "string", ...))
    rows = [("s", 1, 10, nj, False), ("s", 2, 11, jn, True), ("s", 3, 12, nj, False),
            ("s", 4, 13, jn, False), ("s", 4, 13, jn, False), ("t", 1, 20, '"string"', False),
            ("t", 2, 21, record(("Job", "string", ...)), False), ("t", 5, 22, nj, False)]
    got = {(r["subject"], r["version"]): (r["name_pos"], r["job_pos"], r["prev_version"], r["moved"])
           for r in field_order_changes(registry(spark, rows)).collect()}
    assert got == {("s", 1): (1, 2, None, False), ("s", 3): (1, 2, 1, False),
                   ("s", 4): (2, 1, 3, True), ("t", 1): (None, None, None, False),
                   ("t", 2): (None, 1, 1, True), ("t", 5): (1, 2, 2, True)}
