"""Reference SQL fragments (DuckDB dialect) for text encodings.

The jobs' reference SQL states their results independently of the Spark
code; these fragments spell out, in plain SQL, the three encodings every job
uses.  Each is a template with ``{x}`` standing for the input expression.
"""

# UTF-8 byte patterns, as upper-case hex: complete well-formed sequences, then
# the cut-off starts of longer sequences, which are replaced as one unit.
_VALID_HEX = (
    "[0-7][0-9A-F]"
    "|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
_CUT_OFF_HEX = (
    "E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F]([89AB][0-9A-F])?|F[1-3][89AB][0-9A-F]([89AB][0-9A-F])?"
    "|F48[0-9A-F]([89AB][0-9A-F])?"
)

# Bytes (BLOB) to text, each ill-formed sequence replaced by U+FFFD.
UTF8_TEXT_SQL = (
    "(CASE WHEN ({x}) IS NULL THEN NULL "
    "WHEN try(decode({x})) IS NOT NULL THEN decode({x}) "
    "ELSE decode(unhex(array_to_string(list_transform("
    f"regexp_extract_all(hex({{x}}), '{_VALID_HEX}|{_CUT_OFF_HEX}|[0-9A-F]{{{{2}}}}'), "
    f"lambda t: CASE WHEN regexp_full_match(t, '{_VALID_HEX}') THEN t ELSE 'EFBFBD' END), ''))) END)"
)

# Text to a JSON string in the record printer's layout (null -> null).
JSON_STRING_SQL = (
    "(CASE WHEN ({x}) IS NULL THEN 'null' "
    "WHEN NOT regexp_matches({x}, '[\\x00-\\x1F\"\\\\\\x{{7F}}-\\x{{9F}}\\x{{2000}}-\\x{{20FF}}]') "
    "THEN '\"' || ({x}) || '\"' "
    "ELSE '\"' || array_to_string(list_transform(string_split({x}, ''), lambda c: CASE "
    "WHEN c = '\"' THEN '\\\"' WHEN c = '\\' THEN '\\\\' "
    "WHEN c = chr(8) THEN '\\b' WHEN c = chr(12) THEN '\\f' WHEN c = chr(10) THEN '\\n' "
    "WHEN c = chr(13) THEN '\\r' WHEN c = chr(9) THEN '\\t' "
    "WHEN unicode(c) < 32 OR unicode(c) BETWEEN 127 AND 159 OR unicode(c) BETWEEN 8192 AND 8447 "
    "THEN '\\u' || printf('%04X', unicode(c)) ELSE c END), '') || '\"' END)"
)

# Varint hex of a non-negative integer below 2^35.
_VARINT_HEX_SQL = (
    "(CASE WHEN ({z}) < 128 THEN printf('%02X', ({z})) "
    "WHEN ({z}) < 16384 THEN printf('%02X%02X', (({z}) & 127) | 128, ({z}) >> 7) "
    "WHEN ({z}) < 2097152 THEN printf('%02X%02X%02X', (({z}) & 127) | 128, "
    "((({z}) >> 7) & 127) | 128, ({z}) >> 14) "
    "WHEN ({z}) < 268435456 THEN printf('%02X%02X%02X%02X', (({z}) & 127) | 128, "
    "((({z}) >> 7) & 127) | 128, ((({z}) >> 14) & 127) | 128, ({z}) >> 21) "
    "ELSE printf('%02X%02X%02X%02X%02X', (({z}) & 127) | 128, ((({z}) >> 7) & 127) | 128, "
    "((({z}) >> 14) & 127) | 128, ((({z}) >> 21) & 127) | 128, ({z}) >> 28) END)"
)

# Text to the upper-case hex of its Avro string encoding.
AVRO_STRING_HEX_SQL = (
    _VARINT_HEX_SQL.replace("{z}", "(2 * octet_length(encode({x})))")
    + " || hex(encode({x}))"
)


def utf8_text(x: str) -> str:
    return UTF8_TEXT_SQL.format(x=x)


def json_string(x: str) -> str:
    return JSON_STRING_SQL.format(x=x)


def avro_string_hex(x: str) -> str:
    return "(" + AVRO_STRING_HEX_SQL.format(x=x) + ")"


def avro_string_hex_const(text: str) -> str:
    """Hex of the Avro encoding of a constant, as a SQL literal."""
    raw = text.encode("utf-8")
    z, out = 2 * len(raw), bytearray()
    while z >> 7:
        out.append((z & 127) | 128)
        z >>= 7
    out.append(z)
    return "'" + (bytes(out) + raw).hex().upper() + "'"


def sql_quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
