import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import reference as R
from tidewire.functions import (
    avro_long_literal,
    avro_string,
    avro_string_literal,
    decode_utf8,
    framed,
    is_valid_utf8,
    json_string,
    name_job_datum,
    name_job_json,
    prefix_text,
)

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_golden_prefix_pairs(spark):
    df = one_column(spark, ["hello there", "general Kenobi", "", None])
    got = [r[0] for r in df.select(prefix_text("v")).collect()]
    assert got == ["modified value:hello there", "modified value:general Kenobi",
                   "modified value:", "modified value:null"]


def test_json_vectors(spark):
    cases = {
        "": '""',
        'a"b\\c/d': '"a\\"b\\\\c/d"',
        "a\nb\tc": '"a\\nb\\tc"',
        "\x01\x1f\x7f": '"\\u0001\\u001F\\u007F"',
        "\xe9": '"é"',
        "€—": '"\\u20AC\\u2014"',
        "\U0001f600€": '"😀\\u20AC"',
        '{"k": 69}': '"{\\"k\\": 69}"',
        None: "null",
        "\x85 x⃿℀": '"\\u0085\\u2028x\\u20FF℀"',
        "\b\f\r": '"\\b\\f\\r"',
    }
    df = one_column(spark, list(cases))
    got = [r[0] for r in df.select(json_string("v")).collect()]
    assert got == list(cases.values())


def test_record_json_layout(spark):
    df = one_column(spark, ["hello there", None])
    got = [r[0] for r in df.select(name_job_json("v", "PublishJsonJob")).collect()]
    assert got == ['{"Name": "hello there", "Job": "PublishJsonJob"}',
                   '{"Name": null, "Job": "PublishJsonJob"}']


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_json_matches_brute_force(spark, texts):
    df = one_column(spark, texts)
    got = [r[0] for r in df.select(json_string("v")).collect()]
    assert got == [R.json_string(t) for t in texts]


def test_avro_vectors(spark):
    cases = {
        "": "00026A",
        'a"b\\c/d': "0E6122625C632F64026A",
        "a\nb\tc": "0A610A620963026A",
        "\x01\x1f\x7f": "06011F7F026A",
        "\xe9": "04C3A9026A",
        "€—": "0CE282ACE28094026A",
        "\U0001f600€": "0EF09F9880E282AC026A",
        '{"k": 69}': "127B226B223A2036397D026A",
        "hi": "046869026A",
    }
    df = one_column(spark, list(cases))
    got = [r[0] for r in df.select(F.hex(name_job_datum("v", "j"))).collect()]
    assert got == list(cases.values())


def test_avro_fixed_record_label():
    datum = avro_string_literal("hello there") + avro_string_literal("PublishAvroJob")
    assert datum.hex().upper() == "1668656C6C6F2074686572651C5075626C6973684176726F4A6F62"


@pytest.mark.parametrize("size,prefix", [(63, "7E"), (64, "8001"), (8191, "FE7F"),
                                         (8192, "808001"), (1048576, "80808001")])
def test_length_prefix_boundaries(spark, size, prefix):
    df = one_column(spark, ["x" * size])
    got = df.select(F.hex(F.substring(avro_string("v"), 1, 4))).first()[0]
    assert got.startswith(prefix)
    assert avro_string_literal("x" * size).hex().upper().startswith(prefix)


def test_null_name_fails_the_job(spark):
    df = one_column(spark, ["ok", None])
    with pytest.raises(Exception, match="null in a required field"):
        df.select(name_job_datum("v", "j")).collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_avro_matches_brute_force(spark, texts):
    df = one_column(spark, texts)
    got = [bytes(r[0]) for r in df.select(name_job_datum("v", "lbl")).collect()]
    assert got == [R.avro_string(t) + R.avro_string("lbl") for t in texts]


def test_long_literal_matches_column(spark):
    values = [0, 1, 63, 64, 8191, 8192, 2 ** 20, 2 ** 31 - 1]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    from tidewire.functions import avro_long_bytes
    got = [bytes(r[0]) for r in df.select(avro_long_bytes(F.col("n"))).collect()]
    assert got == [avro_long_literal(v) for v in values]


def test_framing(spark):
    df = one_column(spark, ["hi"])
    got = df.select(F.hex(framed(258, name_job_datum("v", "j")))).first()[0]
    assert got == "0000000102046869026A"


# Deliberately malformed UTF-8, made up for the test.
@pytest.mark.parametrize("raw,fixed", [
    ("61FF62", "61EFBFBD62"),
    ("61E282", "61EFBFBD"),
    ("C080", "EFBFBDEFBFBD"),
    ("EDA080", "EFBFBDEFBFBDEFBFBD"),
    ("F09F9880", "F09F9880"),
    ("", ""),
])
def test_malformed_utf8_vectors(spark, raw, fixed):
    df = one_column(spark, [bytes.fromhex(raw)], "binary")
    got = df.select(F.hex(F.encode(decode_utf8("v"), "UTF-8")), is_valid_utf8("v")).first()
    assert got[0] == fixed
    assert got[1] == (raw == fixed)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=24), min_size=1, max_size=30))
def test_decode_matches_python_replace(spark, blobs):
    df = one_column(spark, blobs, "binary")
    got = [r[0] for r in df.select(decode_utf8("v")).collect()]
    assert got == [R.decode(b) for b in blobs]


def test_constant_parts_fold(spark):
    """Label parts are literals in the optimised plan, not per-row work."""
    df = one_column(spark, ["a"]).select(name_job_json("v", "lbl").alias("j"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "to_json(array(lbl" not in plan
