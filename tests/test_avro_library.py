"""Encoders checked against the Avro library on Spark's classpath.

The library is reached through the JVM gateway in tests only: the record's
``toString`` is the JSON layout being matched, and its binary writer is the
datum encoding.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewire.functions import name_job_datum, name_job_json

SCHEMA = ('{"type": "record", "name": "Person", "namespace": "example", "fields": '
          '[{"name": "Name", "type": "string"}, {"name": "Job", "type": "string"}]}')
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@pytest.fixture(scope="module")
def avro(spark):
    jvm = spark._jvm
    try:
        schema = jvm.org.apache.avro.Schema.Parser().parse(SCHEMA)
    except Exception:
        pytest.skip("no Avro library on the classpath")
    return jvm, schema


def library_encode(avro, text, label):
    jvm, schema = avro
    record = jvm.org.apache.avro.generic.GenericData.Record(schema)
    record.put("Name", text)
    record.put("Job", label)
    out = jvm.java.io.ByteArrayOutputStream()
    encoder = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(out, None)
    jvm.org.apache.avro.generic.GenericDatumWriter(schema).write(record, encoder)
    encoder.flush()
    return record.toString(), bytes(out.toByteArray())


@settings(max_examples=20, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=25), TEXT)
def test_json_and_datum_match_the_library(spark, avro, texts, label):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(name_job_json("v", label), name_job_datum("v", label)).collect()
    for text, row in zip(texts, rows):
        js, datum = library_encode(avro, text, label)
        assert row[0] == js
        assert bytes(row[1]) == datum


def test_every_escaped_range_matches_the_library(spark, avro):
    chars = [chr(c) for c in list(range(0, 0x250)) + list(range(0x1FF0, 0x2110))
             if not 0xD800 <= c <= 0xDFFF]
    text = "".join(chars)
    got = spark.createDataFrame([(text,)], "v string").select(name_job_json("v", "j")).first()[0]
    assert got == library_encode(avro, text, "j")[0]
