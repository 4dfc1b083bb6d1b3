"""Message-level operators: deduplicate, extract the type, decode and parse.

The central product is a *message frame*: one row per distinct message id
with its event type, decoded payload text, validity and an array of
``cells``, one per top-level key:

``name, kind, cls, text, n_sub, subs``

where ``kind`` is the JSON kind, ``cls`` the warehouse class (null when the
value is absent), ``text`` the string value, ``n_sub`` the key count of an
object, and ``subs`` (record values only) the same for each subfield, one
level deep.  Keeping cells as arrays inside the row lets every downstream
check run map-side; only reports that count *per field* explode them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.attributes import first_attribute
from eventlake.functions.classify import EMPTY_OBJECT, class_of_read, json_kind
from eventlake.functions.jsontext import as_field_map, is_json_object, parse_object
from eventlake.functions.names import is_safe_name
from eventlake.functions.text import decode_utf8, trim_ascii_ws, trim_json_ws

MISSING_EVENT_TYPE = "MISSING_EVENT_TYPE"
INVALID_NAME = "INVALID_NAME"
INVALID_JSON = "INVALID_JSON"
TYPE_MISMATCH = "TYPE_MISMATCH"
UNKNOWN_FIELD = "UNKNOWN_FIELD"
FITS = "FITS"
STAGING_SCHEMA_MISMATCH = "STAGING_SCHEMA_MISMATCH"


def fence(df: DataFrame, stage: str) -> DataFrame:
    """Count the rows leaving an expensive stage, which also fences the optimizer.

    Catalyst pushes filters down through projections by substituting the
    projected expressions, so a later ``filter(is_object)`` would re-run
    the JSON parse (or the whole conformance check) a second time below the
    stage.  Filters are not pushed through an observation node, so each
    expensive column is computed once; the row count is reported as a
    metric named after the stage.
    """
    return df.observe(f"{stage}-{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"))


def by_message(df: DataFrame, key: str = "message_id") -> DataFrame:
    """Hash-partition rows by message id into the session's shuffle parallelism.

    Parsing and checking payloads is CPU-heavy per byte, so the stage after
    the deduplicating shuffle must keep full parallelism; an explicit
    partitioning is not coalesced away by adaptive execution, and the
    deduplication reuses it without a second shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key)


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per message id; redeliveries are identical rows and collapse to one."""
    return by_message(envelopes).dropDuplicates(["message_id"])


def with_delivery_counts(envelopes: DataFrame) -> DataFrame:
    """One row per message id with ``n_deliveries``, the number of envelope rows."""
    cols = [c for c in envelopes.columns if c != "message_id"]
    return by_message(envelopes).groupBy("message_id").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("n_deliveries")
    )


def extract_event_type(messages: DataFrame, fields: DataFrame, field_count: int | None = None) -> DataFrame:
    """Add ``event_type`` and ``type_error`` from the first ``event_type`` attribute.

    The value is trimmed of ASCII white space (case kept).  ``type_error`` is
    MISSING_EVENT_TYPE when the attribute is absent, null or blank, and
    INVALID_NAME when the name is unsafe or equals a stored table name in a
    different case (the two would collide as directories and columns).
    """
    from eventlake.operators.schema_lookup import broadcast_if_bounded, table_name_groups

    trimmed = trim_ascii_ws(first_attribute(F.col("attributes"), "event_type"))
    df = messages.withColumn("event_type", F.when(trimmed != "", trimmed))
    if field_count is None:
        field_count = fields.count()
    # One row per distinct table name: never more rows than the field table.
    groups = broadcast_if_bounded(table_name_groups(fields), field_count)
    df = df.join(groups, F.lower(df["event_type"]) == groups["_lname"], "left")
    case_clash = F.coalesce(F.exists(F.col("_names"), lambda n: n != F.col("event_type")), F.lit(False))
    error = (
        F.when(F.col("event_type").isNull(), F.lit(MISSING_EVENT_TYPE))
        .when(~is_safe_name(F.col("event_type")) | case_clash, F.lit(INVALID_NAME))
    )
    return df.withColumn("type_error", error).drop("_lname", "_names")


def _typed_entries(entries: Column, nested: bool) -> Column:
    """Cells of map entries, each value decoded exactly once.

    Spark does not share common subexpressions inside lambda functions, so
    the first ``transform`` decodes the values and the second reads its fields.
    """
    read = F.transform(
        entries,
        lambda e: F.struct(
            e["key"].alias("name"),
            e["value"].alias("v"),
            F.schema_of_variant(e["value"]).alias("schema"),
            F.try_variant_get(e["value"], "$", "string").alias("text"),
        ),
    )

    def cell(c: Column) -> Column:
        columns = [
            c["name"].alias("name"),
            json_kind(c["schema"]).alias("kind"),
            class_of_read(c["schema"], c["text"], nested=nested).alias("cls"),
            F.when(c["schema"] == "STRING", c["text"]).alias("text"),
        ]
        if not nested:
            fields = F.try_variant_get(c["v"], "$", "map<string,variant>")
            is_record = c["schema"].startswith("OBJECT")
            columns.append(F.when(is_record, F.size(fields)).alias("n_sub"))
            columns.append(F.when(is_record & (c["schema"] != EMPTY_OBJECT), _sub_cells(c["v"])).alias("subs"))
        return F.struct(*columns)

    return F.transform(read, cell)


def _sub_cells(value: Column) -> Column:
    return _typed_entries(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), nested=True)


def cells_of(fields_map: Column) -> Column:
    """Cells of every top-level key of a parsed object (see module doc)."""
    return _typed_entries(F.map_entries(fields_map), nested=False)


def decode_payload(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``payload_text``, the parsed ``document``, its ``fields`` map, ``is_object`` and ``n_keys``.

    ``is_object`` is true when the text, trimmed of JSON white space, is
    exactly one RFC 8259 object with no repeated key.

    Every value of a field map carries the names of all fields, so rows hold
    the document, and the map is made only where a column of it is used.
    """
    text = decode_utf8(F.col(payload_col))
    df = messages.withColumn("payload_text", text)
    df = df.withColumn("_trimmed", trim_json_ws(F.col("payload_text")))
    df = df.withColumn("_parsed", parse_object(F.col("_trimmed")))
    valid = is_json_object(F.col("_trimmed"), F.when(F.col("_trimmed").startswith("{"), F.col("_parsed")))
    df = df.withColumn("is_object", valid)
    df = df.withColumn("document", F.when(F.col("is_object"), F.col("_parsed"))).drop("_parsed", "_trimmed")
    df = fence(df, "decoded").withColumn("fields", as_field_map(F.col("document")))
    return df.withColumn("n_keys", F.when(F.col("is_object"), F.size("fields")))


def with_cells(decoded: DataFrame) -> DataFrame:
    """Add the ``cells`` array (null for invalid payloads) in place of the ``document``."""
    cells = F.when(F.col("is_object"), cells_of(as_field_map(F.col("document"))))
    return fence(decoded.withColumn("cells", cells).drop("document"), "classified")


def with_parsed(messages: DataFrame) -> DataFrame:
    """Add ``payload_text``, ``document``, ``fields`` and ``cells`` to messages whose ``is_object`` is known."""
    df = messages.withColumn("payload_text", decode_utf8(F.col("payload")))
    df = df.withColumn("document", F.when(F.col("is_object"), parse_object(trim_json_ws(F.col("payload_text")))))
    df = df.withColumn("fields", as_field_map(F.col("document")))
    return df.withColumn("cells", cells_of(as_field_map(F.col("document"))))


def message_frame(
    envelopes: DataFrame, fields: DataFrame, cells: bool = True, deliveries: bool = False, field_count: int | None = None
) -> DataFrame:
    """Distinct messages with event type, decoded payload, validity and cells.

    With ``deliveries`` the frame also counts envelope rows per message
    (``n_deliveries``) in the same deduplicating aggregation.
    """
    unique = with_delivery_counts(envelopes) if deliveries else distinct_messages(envelopes)
    df = extract_event_type(unique, fields, field_count)
    df = decode_payload(df)
    return with_cells(df) if cells else df


def usable(frame: DataFrame) -> DataFrame:
    """Messages with a usable event type and a valid object payload."""
    return frame.filter(F.col("type_error").isNull() & F.col("is_object"))


def present(cells: Column) -> Column:
    """Cells whose value is present (has a class)."""
    return F.filter(cells, lambda c: c["cls"].isNotNull())


def flat_present(cells: Column) -> Column:
    """Present values as ``array<struct<parent, field_name, cls>>``.

    Top-level values have a null parent; subfields come from RECORD values
    only, with the record's key as parent.
    """
    top = F.transform(
        present(cells),
        lambda c: F.struct(
            F.lit(None).cast("string").alias("parent"), c["name"].alias("field_name"), c["cls"].alias("cls")
        ),
    )
    subs = F.flatten(
        F.transform(
            F.filter(present(cells), lambda c: c["cls"] == "RECORD"),
            lambda c: F.transform(
                present(c["subs"]),
                lambda s: F.struct(c["name"].alias("parent"), s["name"].alias("field_name"), s["cls"].alias("cls")),
            ),
        )
    )
    return F.concat(top, subs)


def explode_present_cells(frame: DataFrame, keep: list[str]) -> DataFrame:
    """Long form of present values: ``keep`` + ``parent, field_name, cls``.

    One generator pass per message (no union, so the frame is computed once).
    """
    exploded = frame.select(*keep, F.explode(flat_present(F.col("cells"))).alias("_c"))
    return exploded.select(*keep, "_c.parent", "_c.field_name", "_c.cls")
