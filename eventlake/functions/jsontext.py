"""Strict JSON-object detection on the JVM.

Spark's ``try_parse_json`` already rejects what RFC 8259 forbids inside a
value (single quotes, duplicate keys, NaN, leading zeros, raw control
characters, a byte-order mark), but it stops after the first value and so
accepts trailing text such as ``{"a":1} x`` or ``{"a":1}}``.  The check
below closes that gap without leaving the JVM: with string literals removed,
the brackets of a lone object form a single group, so the bracket depth
first returns to zero at the last bracket.  Common shapes (nesting up to
eight levels) are confirmed by one regular expression; anything else is
decided by an exact left-to-right depth count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A JSON string literal, written with possessive quantifiers so long strings cannot overflow the regex stack.
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

#: All that stands between the brackets of JSON text; runs of it are taken at once.
BETWEEN_BRACKETS = STRING_LITERAL + r'|[^\[\]{}"]++|"'


def _group_regex(depth: int) -> str:
    """Regex for one bracket group nested at most ``depth`` levels."""
    group = r"[\[{][\]}]"
    for _ in range(depth):
        group = r"[\[{](?:" + group + r")*+[\]}]"
    return "^" + group + "$"


SINGLE_GROUP_SHALLOW = _group_regex(8)


def bracket_sequence(text: Column) -> Column:
    """The structural brackets of JSON text, string contents removed."""
    return F.regexp_replace(text, BETWEEN_BRACKETS, "")


def _single_group_exact(brackets: Column) -> Column:
    chars = F.regexp_extract_all(brackets, F.lit("(.)"), 1)
    start = F.struct(F.lit(0).alias("d"), F.lit(0).alias("z"))

    def step(acc: Column, c: Column) -> Column:
        d = acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)
        return F.struct(d.alias("d"), (acc["z"] + F.when(d == 0, 1).otherwise(0)).alias("z"))

    return F.aggregate(chars, start, step, lambda acc: (acc["z"] == 1) & (acc["d"] == 0))


def is_single_group(text: Column) -> Column:
    """True when the brackets of ``text`` close exactly once, at the end."""
    b = bracket_sequence(text)
    return F.when(b.rlike(SINGLE_GROUP_SHALLOW), F.lit(True)).otherwise(_single_group_exact(b))


def parse_object(trimmed: Column) -> Column:
    """Parse text to a variant; null when the text does not start with a well-formed value."""
    return F.try_parse_json(trimmed)


def as_field_map(variant: Column) -> Column:
    """The top-level fields of a variant object as ``map<string,variant>``; null otherwise."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def is_json_object(trimmed: Column, fields: Column) -> Column:
    """Exactly one RFC 8259 object with no repeated key, given its parsed field map.

    ``trimmed`` is the text without surrounding JSON white space and
    ``fields`` is :func:`as_field_map` of its parse.
    """
    first_close = F.locate("}", trimmed)
    # An object whose only closing brace ends the text has nothing after it; most payloads are such flat ones.
    single = F.when(first_close == F.length(trimmed), F.lit(True)).otherwise(trimmed.endswith("}") & is_single_group(trimmed))
    return F.coalesce(fields.isNotNull() & single, F.lit(False))


def json_container_kind(trimmed: Column, variant: Column) -> Column:
    """'object' or 'array' for text that is exactly one JSON object or array, else null.

    Repeated keys are allowed here; texts the variant parser rejects are
    settled by :func:`eventlake.functions.pyjson.lenient_container_kind`.
    """
    kind = F.schema_of_variant(variant)
    closes = trimmed.endswith("}") | trimmed.endswith("]")
    single = closes & is_single_group(trimmed)
    return (
        F.when(variant.isNull(), F.lit(None).cast("string"))
        .when(kind.startswith("OBJECT") & single, F.lit("object"))
        .when(kind.startswith("ARRAY") & single, F.lit("array"))
    )
