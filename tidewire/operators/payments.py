"""JSON payments as a typed table.

A payment is a JSON object with the strings ``acct``, ``cur`` and ``memo`` and the number
``amt``.  Texts are read strictly (one JSON text and nothing else), and an amount counts
only if it fits decimal(18,2) without rounding, so a total over payments is exact.
"""

from __future__ import annotations

import json
from decimal import Context, Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK, NULL_VALUE, NOT_JSON, BAD_FIELDS = "ok", "null_value", "not_json", "bad_fields"
PAYMENT = "status string, acct string, amt decimal(18,2), cur string, memo string"
_TEXTS = ("acct", "cur", "memo")
_DIGITS, _CENTS = 18, 2
_EXACT = Context(prec=_DIGITS + 1)


def _refuse(word: str):
    raise ValueError(f"{word} is no JSON number")


# Numbers stay as they are written; NaN and Infinity are no JSON.
_DECODER = json.JSONDecoder(parse_float=Decimal, parse_int=Decimal, parse_constant=_refuse)


def _amount(number: object) -> Decimal | None:
    """The number with two places, or None if that would change it or it has too many digits."""
    if not isinstance(number, Decimal):
        return None
    sign, digits, exponent = number.as_tuple()
    written = "".join(map(str, digits)).rstrip("0")
    exponent += len(digits) - len(written)
    if not written:
        return Decimal("0.00")
    if exponent < -_CENTS or len(written) + exponent > _DIGITS - _CENTS:
        return None
    return Decimal((sign, tuple(map(int, written)), exponent)).quantize(Decimal("0.01"), context=_EXACT)


def _parse(text: str | None) -> dict:
    if text is None:
        return {"status": NULL_VALUE}
    try:
        found = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return {"status": NOT_JSON}
    if not isinstance(found, dict) or not all(isinstance(found.get(c), str) for c in _TEXTS):
        return {"status": BAD_FIELDS}
    amount = _amount(found.get("amt"))
    if amount is None:
        return {"status": BAD_FIELDS}
    # An escape may name half of a surrogate pair, which no text can hold.
    texts = {c: found[c].encode("utf-16", "surrogatepass").decode("utf-16", "replace") for c in _TEXTS}
    return {"status": OK, "amt": amount, **texts}


def payment(text: Column) -> Column:
    """A struct (status, acct, amt, cur, memo) for each text.

    status is the first that applies: ``null_value``, ``not_json``, ``bad_fields``, ``ok``;
    only ``ok`` fills the other fields.  Names are case-sensitive, further members don't
    matter.  Texts nested thousands of levels deep count as ``not_json``.
    """
    kind = pa.struct([("status", pa.string()), ("acct", pa.string()), ("amt", pa.decimal128(_DIGITS, _CENTS)),
                      ("cur", pa.string()), ("memo", pa.string())])

    @F.arrow_udf(PAYMENT)
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([_parse(t) for t in texts.to_pylist()], kind)

    return parse(text)


def typed_payments(messages: DataFrame, path: str) -> DataFrame:
    """The payments among distinct ``messages`` (in the message frame), typed.

    Everything is written under ``path`` in one pass: payments in the folder
    ``quarantined=false``, all other messages with their status and unchanged bytes in
    ``quarantined=true``.  Returns both, read back: src_partition, src_offset, timestamp,
    status, acct, amt, cur, memo.
    """
    broken = F.col("status") != OK
    rows = (messages.withColumn("_p", payment(F.make_valid_utf8(F.col("value").cast("string"))))
            .select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "timestamp", "_p.*", "value")
            .withColumn("value", F.when(broken, F.col("value"))).withColumn("quarantined", broken))
    rows.write.partitionBy("quarantined").parquet(path)
    return messages.sparkSession.read.schema(rows.schema).parquet(path).drop("value", "quarantined")


def payment_rows(messages: DataFrame) -> DataFrame:
    """Only the payments among distinct ``messages``: src_topic, src_partition, src_offset,
    acct, cur, amt, timestamp."""
    text = F.make_valid_utf8(F.col("value").cast("string"))
    # A payment is an object, so nothing else has to be parsed.
    objects = messages.filter(F.ltrim(F.translate(text, "\t\r\n", "   ")).startswith("{"))
    return (objects.withColumn("_p", payment(text)).filter(F.col("_p.status") == OK)
            .select(F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                    F.col("offset").alias("src_offset"), "_p.acct", "_p.cur", "_p.amt", "timestamp"))
