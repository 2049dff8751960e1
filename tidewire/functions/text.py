"""Text column builders: UTF-8 decoding, validation and prefixing.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prefix job's prefix; note there is no space after the colon.
DEFAULT_PREFIX = "modified value:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Message bytes as text, each invalid UTF-8 sequence replaced by U+FFFD.

    A null value (a tombstone) stays null and valid text is kept byte for byte.
    An encoded surrogate (ED A0 80) gives three replacement characters, one per
    byte, where a JVM string decoder gives one.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, cut-off
    sequences or encoded surrogates); null for a null value."""
    return F.is_valid_utf8(_col(value).cast("string"))


def prefix_text(text: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """``prefix`` followed by the text; a missing text becomes the word null,
    as string concatenation on the JVM does."""
    return F.concat(F.lit(prefix), F.coalesce(_col(text), F.lit("null")))


def utf8_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of a text column (null stays null)."""
    return F.encode(_col(text), "UTF-8")
