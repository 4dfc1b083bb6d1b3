"""Typed rows: a message stored under a table's schema.

Each stored top-level field becomes a column (records become structs of
their stored subfields).  A value that fits its column is converted:
FLOAT from a JSON number or numeric text (nearest double), TIMESTAMP from
ISO text, STRING from a JSON string as is or from any other scalar or array
as its JSON text exactly as written.  Absent values, values that do not fit
and keys the schema lacks give null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.classify import EMPTY_OBJECT, is_numeric_text, iso_instant, json_kind
from eventlake.functions.jsontext import as_field_map, parse_object
from eventlake.functions.pyjson import RAW_PATH_SEPARATOR, raw_scalar_texts
from eventlake.functions.text import trim_json_ws
from eventlake.sources.tables import TYPE_ALIASES

SPARK_TYPES = {"FLOAT": "double", "TIMESTAMP": "timestamp", "STRING": "string"}


def schema_rows(fields: DataFrame, table: str, order: tuple[str, ...] = ()) -> list[tuple[str | None, str, str]]:
    """The stored ``(parent, field_name, field_type)`` rows of one table, in a fixed order.

    A single table's field list is small metadata, so it is brought to the
    driver to shape the projection.  Later versions come after earlier ones;
    within a version, the fields that ``order`` names come first in that order,
    then the others by name.
    """
    rows = fields.filter(F.col("table_name") == table).select("parent", "field_name", "field_type", "version").collect()
    known = {name: at for at, name in enumerate(order)}
    rows.sort(key=lambda r: (r.version, known.get(r.field_name, len(known)), r.field_name, r.parent or ""))
    return [(r.parent, r.field_name, TYPE_ALIASES.get(r.field_type, r.field_type)) for r in rows]


def _field(container: Column, name: str) -> Column:
    """The value of one field of a variant object; null where there is none."""
    if name.isascii() and name.isidentifier():
        return F.try_variant_get(container, f"$.{name}", "variant")
    # Other names may hold characters that a path cannot.
    return F.try_element_at(as_field_map(container), F.lit(name))


def _is_record(value: Column) -> Column:
    schema = F.schema_of_variant(value)
    return schema.startswith("OBJECT") & (schema != EMPTY_OBJECT)


def _convert(value: Column, stored: str, raw: Column, raw_key: str) -> Column:
    """A value under the type ``stored``; null where it is absent or does not fit."""
    schema = F.schema_of_variant(value)
    text = F.when(schema == "STRING", F.try_variant_get(value, "$", "string"))
    if stored == "FLOAT":
        number = F.when(json_kind(schema) == "number", F.try_variant_get(value, "$", "double"))
        return F.coalesce(number, F.when(is_numeric_text(text), text.try_cast("double")))
    if stored == "TIMESTAMP":
        return iso_instant(text)
    if stored == "STRING":
        return F.coalesce(text, F.try_element_at(raw, F.lit(raw_key)))
    return F.lit(None).cast("string")


def typed_projection(frame: DataFrame, table_rows: list[tuple[str | None, str, str]], keep: list[str]) -> DataFrame:
    """Project a message frame (with ``is_object`` and ``payload_text``) onto a table's typed columns.

    Each column asks the document for its own field, so that a message takes
    time for the fields of its table alone.  Only messages holding a value
    other than text in a STRING column call the raw-text helper; every other
    row passes it a null.
    """
    top = [(name, stored) for parent, name, stored in table_rows if parent is None]
    subs: dict[str, list[tuple[str, str]]] = {}
    for parent, name, stored in table_rows:
        if parent is not None:
            subs.setdefault(parent, []).append((name, stored))
    document, raw = F.col("_document"), F.col("_raw")
    needs_raw, columns = F.lit(False), []

    def column(value: Column, name: str, stored: str, raw_key: str) -> Column:
        nonlocal needs_raw
        if stored == "STRING":
            needs_raw = needs_raw | F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))
        return _convert(value, stored, raw, raw_key).cast(SPARK_TYPES.get(stored, "string")).alias(name)

    for name, stored in top:
        value = _field(document, name)
        if stored != "RECORD":
            columns.append(column(value, name, stored, name))
        elif name in subs:
            # A record gets its column with its first subfield; a struct without fields cannot be stored.
            fields = [column(_field(value, sub), sub, kind, name + RAW_PATH_SEPARATOR + sub) for sub, kind in subs[name]]
            columns.append(F.when(_is_record(value), F.struct(*fields)).alias(name))
    parsed = F.when(F.col("is_object"), parse_object(trim_json_ws(F.col("payload_text"))))
    df = frame.withColumn("_document", F.col("document") if "document" in frame.columns else parsed)
    df = df.withColumn("_raw", raw_scalar_texts(F.when(needs_raw, F.col("payload_text"))))
    return df.select(*keep, *columns)
