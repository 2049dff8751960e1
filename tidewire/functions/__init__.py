"""Column builders shared by every job: text, JSON and Avro encoders."""

from tidewire.functions.avro import (
    avro_long_bytes,
    avro_long_literal,
    avro_string,
    avro_string_literal,
    framed,
    name_job_datum,
    registry_frame_header,
    require_non_null,
    varint_hex,
)
from tidewire.functions.json import json_string, name_job_json, record_json
from tidewire.functions.text import (
    DEFAULT_PREFIX,
    decode_utf8,
    is_valid_utf8,
    prefix_text,
    utf8_bytes,
)

__all__ = [
    "DEFAULT_PREFIX",
    "avro_long_bytes",
    "avro_long_literal",
    "avro_string",
    "avro_string_literal",
    "decode_utf8",
    "framed",
    "is_valid_utf8",
    "json_string",
    "name_job_datum",
    "name_job_json",
    "prefix_text",
    "record_json",
    "registry_frame_header",
    "require_non_null",
    "utf8_bytes",
    "varint_hex",
]
