"""Plain-Python statements of the encodings, used as brute-force checks."""


def json_string(text):
    """The record printer's JSON string, character by character."""
    if text is None:
        return "null"
    short = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    out = ['"']
    for ch in text:
        code = ord(ch)
        if ch in short:
            out.append(short[ch])
        elif code < 0x20 or 0x7F <= code <= 0x9F or 0x2000 <= code <= 0x20FF:
            out.append("\\u%04X" % code)
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


def varint(n):
    out = bytearray()
    while True:
        if n >> 7:
            out.append((n & 127) | 128)
            n >>= 7
        else:
            out.append(n)
            return bytes(out)


def avro_string(text):
    raw = text.encode("utf-8")
    return varint(2 * len(raw)) + raw


def decode(value):
    return None if value is None else value.decode("utf-8", errors="replace")


def normalise(df, cols):
    """A pandas frame in a canonical, comparable form."""
    import datetime

    import pandas as pd

    df = df[cols].copy()
    for c in cols:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = pd.to_datetime(df[c], utc=True).dt.tz_localize(None)

        def cell(x):
            if isinstance(x, (bytes, bytearray, memoryview)):
                return bytes(x).hex()
            if x is None:
                return None
            if isinstance(x, datetime.date):
                return str(pd.Timestamp(x))
            if not isinstance(x, (list, dict, tuple)) and pd.isna(x):
                return None
            if isinstance(x, float) and x.is_integer():
                return str(int(x))
            return str(x)
        df[c] = df[c].map(cell)
    return df.sort_values(cols, na_position="first").reset_index(drop=True)


def same_rows(got, expected):
    cols = list(got.columns)
    if list(expected.columns) != cols:
        return False
    if len(got) == 0 and len(expected) == 0:
        return True
    return normalise(got, cols).equals(normalise(expected, cols))
