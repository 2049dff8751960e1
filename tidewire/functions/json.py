"""One-line JSON text in the layout of an Avro record printer.

A record prints as ``{"F1": v1, "F2": v2}``: fields in schema order, one space
after each colon and comma, a null field as the bare word null.  Strings are
quoted with these escapes:

* quote, backslash, backspace, form feed, newline, return and tab get the short
  forms ``\\" \\\\ \\b \\f \\n \\r \\t``;
* the other characters U+0000-U+001F, and every character in U+007F-U+009F and
  U+2000-U+20FF, become ``\\uXXXX`` with upper-case hex;
* everything else, ``/`` included, is written as is.

Spark's ``to_json`` already produces the first two rules; only the two extra
ranges are patched afterwards (see :func:`escape_extra`), and only for the
rows that contain one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the record printer escapes as \uXXXX beyond the JSON control range.
EXTRA_ESCAPED = "[\\x{7F}-\\x{9F}\\x{2000}-\\x{20FF}]"


# Splits a string so that every extra-escaped character is a token of its own.
_AROUND_EXTRA = f"(?={EXTRA_ESCAPED})|(?<={EXTRA_ESCAPED})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_extra(token: Column) -> Column:
    """A one-character token in the extra ranges (integer tests, no regex)."""
    cp = F.ascii(token)
    return (F.length(token) == 1) & (((cp >= 0x7F) & (cp <= 0x9F)) | ((cp >= 0x2000) & (cp <= 0x20FF)))


def escape_extra(body: Column) -> Column:
    """Escape the extra ranges of an already JSON-escaped string.

    The string is split so that each extra character is a token of its own;
    those tokens become ``\\u`` + four upper-case hex digits and the tokens
    are joined again.
    """
    return F.array_join(
        F.transform(
            F.split(body, _AROUND_EXTRA),
            lambda tok: F.when(
                _is_extra(tok),
                F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(tok)), 4, "0")),
            ).otherwise(tok),
        ),
        "",
    )


def json_string(text: Column | str) -> Column:
    """The text as a quoted JSON string, or the bare word null for null."""
    wrapped = F.to_json(F.array(_col(text)))
    # to_json(array(x)) is '[' + json(x) + ']'; drop the brackets.
    body = wrapped.substr(F.lit(2), F.length(wrapped) - F.lit(2))
    # The extra passes only run for rows that need them.
    return F.when(body.rlike(EXTRA_ESCAPED), escape_extra(body)).otherwise(body)


def record_json(fields: list[tuple[str, Column]]) -> Column:
    """``{"F": v, ...}`` for (field name, rendered JSON value) pairs in order.

    Each value must already be JSON text, e.g. from :func:`json_string` or the
    literal ``null``.
    """
    parts: list[Column] = [F.lit("{")]
    for i, (name, rendered) in enumerate(fields):
        sep = "" if i == 0 else ", "
        parts.append(F.lit(f'{sep}"{name}": '))
        parts.append(rendered)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def name_job_json(text: Column | str, label: Column | str) -> Column:
    """The fixed two-field record (Name = text, Job = label) as JSON text."""
    label_col = F.lit(label) if isinstance(label, str) else label
    return record_json([("Name", json_string(text)), ("Job", json_string(label_col))])
