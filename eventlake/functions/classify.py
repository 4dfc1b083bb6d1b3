"""The four warehouse classes of a JSON value: FLOAT, TIMESTAMP, RECORD, STRING.

Rules, first match wins: an object with at least one key is a RECORD (only
at the top level; one level down it is STRING); the empty string is STRING;
a JSON number, or text that reads as a decimal number, is FLOAT; text in ISO
date or instant form naming a real date and time is TIMESTAMP; everything
else (booleans, arrays, other text) is STRING.  A null and an object without
keys are *absent*: they have no class at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal number text, optional sign, exponent and surrounding white space; ASCII digits only.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
#: ISO date, or date and time with optional fraction (up to 9 digits) and zone (Z or +hh:mm).
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?\z"
#: Text the original warehouse loader took for a record: two or more ``key=value`` pairs.
RECORD_TEXT = r"^.*[^=]=(.*[^ ]), .*[^=]=(.*[^ ])$"

#: Offsets beyond the 18 hours that Spark's own parser takes.
WIDE_OFFSET = r"[+-](18:(0[1-9]|[1-5]\d)|(19|2[0-3]):[0-5]\d)\z"

FLOAT = "FLOAT"
TIMESTAMP = "TIMESTAMP"
RECORD = "RECORD"
STRING = "STRING"
CLASSES = (FLOAT, TIMESTAMP, RECORD, STRING)

#: What ``schema_of_variant`` tells of an object without keys.
EMPTY_OBJECT = "OBJECT<>"
#: The first character after all those that a number or a date can begin with: white space, signs, point and digits.
AFTER_DIGITS = ":"


def is_numeric_text(text: Column) -> Column:
    """True for decimal number text such as '00501', ' 12 ', '1e3' or '2.'."""
    return F.coalesce(text.rlike(NUMERIC_TEXT), F.lit(False))


def iso_instant(text: Column) -> Column:
    """The instant an ISO date or date-time denotes (UTC when no zone), else null.

    Impossible dates such as '2019-02-30' and year 0000 give null.
    """
    shaped = text.rlike(ISO_TIMESTAMP) & (F.substring(text, 1, 4) != F.lit("0000"))
    local = F.unix_micros(F.try_to_timestamp(F.concat(F.left(text, F.length(text) - 6), F.lit("Z"))))
    offset = F.substring(text, -5, 2).try_cast("bigint") * 60 + F.substring(text, -2, 2).try_cast("bigint")
    micros = F.when(F.substring(text, -6, 1) == "-", -offset).otherwise(offset) * F.lit(60_000_000)
    return F.when(shaped, F.when(text.rlike(WIDE_OFFSET), F.timestamp_micros(local - micros)).otherwise(F.try_to_timestamp(text)))


def is_iso_timestamp(text: Column) -> Column:
    return iso_instant(text).isNotNull()


def json_kind(schema_text: Column) -> Column:
    """JSON kind ('object', 'array', 'string', 'number', 'boolean', 'null') from ``schema_of_variant``."""
    return (
        F.when(schema_text == "STRING", F.lit("string"))
        .when(schema_text.startswith("OBJECT"), F.lit("object"))
        .when(schema_text.startswith("ARRAY"), F.lit("array"))
        .when(schema_text == "BOOLEAN", F.lit("boolean"))
        .when(schema_text == "VOID", F.lit("null"))
        .when(schema_text.isNotNull(), F.lit("number"))
    )


def text_class(text: Column) -> Column:
    """Class of a JSON string."""
    return (
        F.when(text >= AFTER_DIGITS, F.lit(STRING))
        .when(is_numeric_text(text), F.lit(FLOAT))
        .when(is_iso_timestamp(text), F.lit(TIMESTAMP))
        .otherwise(F.lit(STRING))
    )


def class_of_read(schema_text: Column, text: Column, nested: bool) -> Column:
    """Class of one value from its ``schema_of_variant`` and, for strings, its text.

    Absent values (null, key-less objects) give null.
    """
    return (
        F.when(schema_text == "STRING", text_class(text))
        .when(schema_text.isin("VOID", EMPTY_OBJECT), F.lit(None).cast("string"))
        .when(schema_text.startswith("OBJECT"), F.lit(STRING if nested else RECORD))
        .when((schema_text == "BOOLEAN") | schema_text.startswith("ARRAY"), F.lit(STRING))
        .otherwise(F.lit(FLOAT))
    )


def value_class(value: Column, nested: bool = False) -> Column:
    """Class of a variant value (see module doc)."""
    return class_of_read(F.schema_of_variant(value), F.try_variant_get(value, "$", "string"), nested)


def fits(value_cls: Column, stored_type: Column) -> Column:
    """A value of class ``value_cls`` can be stored in a column of ``stored_type``.

    Same class, or any non-record value in a STRING column.
    """
    return (value_cls == stored_type) | ((stored_type == F.lit(STRING)) & (value_cls != F.lit(RECORD)))
