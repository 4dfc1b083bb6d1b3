"""Column expressions: pure, JVM-side building blocks used by the operators."""

from eventlake.functions.attributes import attribute_rows, first_attribute
from eventlake.functions.classify import (
    ISO_TIMESTAMP,
    NUMERIC_TEXT,
    is_iso_timestamp,
    is_numeric_text,
    iso_instant,
    json_kind,
    value_class,
)
from eventlake.functions.jsontext import is_json_object, json_container_kind, parse_object
from eventlake.functions.names import SAFE_NAME, is_safe_name
from eventlake.functions.text import decode_latin1, decode_utf8, strip_one_cr, trim_ascii_ws, trim_json_ws

__all__ = [
    "ISO_TIMESTAMP",
    "NUMERIC_TEXT",
    "SAFE_NAME",
    "attribute_rows",
    "decode_latin1",
    "decode_utf8",
    "first_attribute",
    "is_iso_timestamp",
    "is_json_object",
    "is_numeric_text",
    "is_safe_name",
    "iso_instant",
    "json_container_kind",
    "json_kind",
    "parse_object",
    "strip_one_cr",
    "trim_ascii_ws",
    "trim_json_ws",
    "value_class",
]
