"""Byte and text handling for payloads and landing-file lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WS = " \t\n\x0b\x0c\r"
#: White space that JSON allows around values: space, tab, carriage return, line feed.
JSON_WS = " \t\r\n"


def decode_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid sequence by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def decode_latin1(binary: Column) -> Column:
    """Decode bytes as ISO-8859-1: every byte becomes the character of that code."""
    return F.decode(binary, "ISO-8859-1")


def strip_one_cr(binary: Column) -> Column:
    """Remove a single trailing carriage-return byte, if present."""
    n = F.octet_length(binary)
    ends_cr = (n > 0) & (F.substring(binary, n, 1) == F.lit(b"\r"))
    return F.when(ends_cr, F.substring(binary, 1, n - 1)).otherwise(binary)


def trim_ascii_ws(text: Column) -> Column:
    """Trim ASCII white space at both ends."""
    return F.btrim(text, F.lit(ASCII_WS))


def trim_json_ws(text: Column) -> Column:
    """Trim the four JSON white-space characters at both ends."""
    return F.btrim(text, F.lit(JSON_WS))
