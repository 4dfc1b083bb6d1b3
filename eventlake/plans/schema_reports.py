"""Schema queries: conformance, inference, evolution and schema history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.functions.classify import fits
from eventlake.functions.names import is_safe_name
from eventlake.operators.conformance import conformance, drop_lookup, unknown_key_paths
from eventlake.operators.infer import diff_nested_fields as nested_diff
from eventlake.operators.infer import diff_new_fields as new_field_diff
from eventlake.operators.infer import diff_new_records as new_record_diff
from eventlake.operators.infer import infer_fields
from eventlake.operators.messages import UNKNOWN_FIELD, explode_present_cells, present, usable
from eventlake.operators.schema_lookup import attach_lookup
from eventlake.plans.context import CLIENT_ORDER, Tables
from eventlake.plans.evolution import evolve
from eventlake.sources.tables import normalize_field_types


def checked_messages(t: Tables) -> DataFrame:
    """Usable messages of types with a stored schema, with status and detail."""
    frame = usable(t.frame())
    return drop_lookup(conformance(frame, t.fields)).filter(F.col("status").isNotNull())


def conformance_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits, drifts, mismatches or bad names of every message against its stored schema."""
    return checked_messages(Tables(spark, tables_dir)).select("message_id", "event_type", "status", "detail")


def infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event type's schema inferred from all its messages."""
    return infer_fields(Tables(spark, tables_dir).shapes()).select("event_type", "parent", "field_name", "field_type", "n_rows")


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per event type, field and value class."""
    frame = usable(Tables(spark, tables_dir).frame())
    long = explode_present_cells(frame, ["event_type"])
    return long.groupBy("event_type", "parent", "field_name", F.col("cls").alias("class")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def _drift_inferred(t: Tables) -> DataFrame:
    return infer_fields(drop_lookup(conformance(t.shapes(), t.fields)).filter(F.col("status") == UNKNOWN_FIELD))


def diff_new_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New top-level scalar fields of drifted messages."""
    t = Tables(spark, tables_dir)
    return new_field_diff(_drift_inferred(t), t.fields)


def diff_new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New records (and their subfields) of drifted messages."""
    t = Tables(spark, tables_dir)
    return new_record_diff(_drift_inferred(t), t.fields)


def diff_nested_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New subfields of stored records in drifted messages."""
    t = Tables(spark, tables_dir)
    return nested_diff(_drift_inferred(t), t.fields)


def merge_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table's widened schema."""
    t = Tables(spark, tables_dir)
    return evolve(t.frame(), t.fields).merged


def evolve_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new version and added field rows of each widened or created table."""
    t = Tables(spark, tables_dir)
    merged = evolve(t.frame(), t.fields).merged
    old = t.fields.groupBy("table_name").agg(F.max("version").alias("old_version"), F.count(F.lit(1)).alias("n_old"))
    new = merged.groupBy("table_name").agg(F.max("version").alias("new_version"), F.count(F.lit(1)).alias("n_fields"))
    out = new.join(old, "table_name", "left").withColumn("old_version", F.coalesce("old_version", F.lit(0)))
    out = out.withColumn("n_added", F.col("n_fields") - F.coalesce("n_old", F.lit(0)))
    return out.filter(F.col("n_added") > 0).select(
        "table_name",
        F.col("old_version").cast("int"),
        F.col("new_version").cast("int"),
        F.col("n_added").cast("bigint"),
        F.col("n_fields").cast("bigint"),
    )


def schema_snapshot_at(spark: SparkSession, tables_dir: str, as_of: str = "2025-10-15T00:00:00Z") -> DataFrame:
    """Every table's schema as it stood at ``as_of``."""
    fields = Tables(spark, tables_dir).fields
    kept = fields.filter(F.col("added_ts") <= F.to_timestamp(F.lit(as_of)))
    parents = kept.filter(F.col("parent").isNull() & (F.col("field_type") == "RECORD")).select(
        "table_name", F.col("field_name").alias("parent")
    )
    top = kept.filter(F.col("parent").isNull())
    subs = kept.filter(F.col("parent").isNotNull()).join(parents, ["table_name", "parent"], "left_semi")
    rows = top.unionByName(subs)
    version = Window.partitionBy("table_name")
    return rows.select(
        "table_name", "parent", "field_name", "field_type", F.max("version").over(version).cast("int").alias("version_at")
    )


def schema_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and version: when added, fields it brought, running totals."""
    fields = Tables(spark, tables_dir).fields
    per_version = fields.groupBy("table_name", "version").agg(
        F.min("added_ts").alias("added_ts"),
        F.count(F.lit(1)).alias("n_added"),
        F.count(F.when(F.col("parent").isNull(), 1)).alias("_top"),
    )
    running = Window.partitionBy("table_name").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return per_version.select(
        "table_name",
        F.col("version").cast("int"),
        "added_ts",
        "n_added",
        F.sum("n_added").over(running).cast("bigint").alias("n_total"),
        F.sum("_top").over(running).cast("bigint").alias("n_top_level"),
    )


def _unknown_paths(t: Tables) -> DataFrame:
    """Present keys (top level or record subfields) not stored under their parent."""
    frame = usable(t.frame())
    with_schema = attach_lookup(frame, "event_type", t.fields).filter(F.col("top").isNotNull())
    long = explode_present_cells(with_schema, ["event_type", "message_id", "publish_ts", "top", "sub"])
    stored_type = F.when(
        F.col("parent").isNull(), F.try_element_at("top", F.col("field_name"))
    ).otherwise(F.try_element_at(F.try_element_at("sub", F.col("parent")), F.col("field_name")))
    return long.filter(stored_type.isNull()).drop("top", "sub")


def new_field_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each unknown field first appeared, in which message, and how often since."""
    unknown = _unknown_paths(Tables(spark, tables_dir))
    return unknown.groupBy("event_type", "parent", "field_name").agg(
        F.min("publish_ts").alias("first_seen"),
        F.min_by("message_id", F.struct("publish_ts", "message_id")).alias("first_message_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.to_date("publish_ts")).alias("n_days"),
    )


def type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fields receiving values of a class they cannot hold."""
    t = Tables(spark, tables_dir)
    frame = usable(t.frame())
    with_schema = attach_lookup(frame, "event_type", t.fields).filter(F.col("top").isNotNull())
    long = explode_present_cells(with_schema, ["event_type", "message_id", "publish_ts", "top", "sub"])
    parent_type = F.try_element_at("top", F.col("parent"))
    stored_type = F.when(F.col("parent").isNull(), F.try_element_at("top", F.col("field_name"))).when(
        parent_type == "RECORD", F.try_element_at(F.try_element_at("sub", F.col("parent")), F.col("field_name"))
    )
    long = long.withColumn("stored_type", stored_type)
    bad = long.filter(F.col("stored_type").isNotNull() & ~fits(F.col("cls"), F.col("stored_type")))
    return bad.groupBy("event_type", "parent", "field_name", "stored_type", F.col("cls").alias("observed_class")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("message_id", F.struct("publish_ts", "message_id")).alias("first_message_id"),
    )


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stored top-level column is filled by incoming messages."""
    t = Tables(spark, tables_dir)
    frame = usable(t.frame())
    stored_top = normalize_field_types(t.fields).filter(F.col("parent").isNull()).select(
        F.col("table_name").alias("event_type"), "field_name"
    )
    per_type = frame.groupBy("event_type").agg(F.count(F.lit(1)).alias("n_messages"))
    top_present = frame.select("event_type", F.explode(present(F.col("cells"))).alias("c")).select(
        "event_type", F.col("c.name").alias("field_name")
    )
    filled = top_present.groupBy("event_type", "field_name").agg(F.count(F.lit(1)).alias("n_present"))
    out = stored_top.join(per_type, "event_type").join(filled, ["event_type", "field_name"], "left")
    out = out.withColumn("n_present", F.coalesce("n_present", F.lit(0)).cast("bigint"))
    return out.select(
        "event_type", "field_name", "n_messages", "n_present", (F.col("n_present") / F.col("n_messages")).alias("fill_rate")
    )


def drift_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and event type: drifted, mismatched and badly named messages."""
    checked = checked_messages(Tables(spark, tables_dir))
    out = checked.groupBy(F.date_trunc("hour", "publish_ts").alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("status") == "UNKNOWN_FIELD", 1)).alias("n_drifted"),
        F.count(F.when(F.col("status") == "TYPE_MISMATCH", 1)).alias("n_mismatch"),
        F.count(F.when(F.col("status") == "INVALID_NAME", 1)).alias("n_bad_name"),
    )
    return out.withColumn("drift_rate", F.col("n_drifted") / F.col("n_messages"))


def invalid_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event type and field names that cannot safely become table or column names."""
    t = Tables(spark, tables_dir)
    frame = t.frame()
    # Event types: the trimmed attribute value; type_error already flags unsafe and case-clashing names.
    types = frame.filter(F.col("type_error") == "INVALID_NAME")
    type_reason = F.when(~is_safe_name(F.col("event_type")), F.lit("pattern")).otherwise(F.lit("case"))
    type_rows = types.select(
        F.lit("event_type").alias("scope"), F.col("event_type").alias("name"), type_reason.alias("reason"), "message_id"
    )
    # Fields: keys at the top level or inside record values of valid payloads of such types, whatever their values.
    msgs = frame.filter(F.col("event_type").isNotNull() & F.col("is_object"))
    with_schema = attach_lookup(msgs, "event_type", t.fields)
    p = F.col("cells")
    top_lc = F.coalesce(F.col("top_lc"), F.create_map().cast("map<string,array<string>>"))
    sub_lc = F.coalesce(F.col("sub_lc"), F.create_map().cast("map<string,map<string,array<string>>>"))

    def reason(name, siblings, stored_groups):
        same_case = F.exists(siblings, lambda o: (F.lower(o["name"]) == F.lower(name)) & (o["name"] != name))
        stored = F.coalesce(F.exists(F.try_element_at(stored_groups, F.lower(name)), lambda s: s != name), F.lit(False))
        return F.when(~is_safe_name(name), F.lit("pattern")).when(same_case | stored, F.lit("case"))

    top = F.transform(p, lambda c: F.struct(c["name"].alias("name"), reason(c["name"], p, top_lc).alias("reason")))
    subs = F.flatten(
        F.transform(
            F.filter(p, lambda c: c["cls"] == "RECORD"),
            lambda c: F.transform(
                c["subs"],
                lambda s: F.struct(
                    s["name"].alias("name"),
                    reason(s["name"], c["subs"], F.try_element_at(sub_lc, c["name"])).alias("reason"),
                ),
            ),
        )
    )
    field_rows = with_schema.select("message_id", F.explode(F.concat(top, subs)).alias("f")).select(
        F.lit("field").alias("scope"), F.col("f.name").alias("name"), F.col("f.reason").alias("reason"), "message_id"
    )
    rows = type_rows.unionByName(field_rows).filter(F.col("reason").isNotNull())
    return rows.groupBy("scope", "name", "reason").agg(F.countDistinct("message_id").alias("n_messages"))


def catalog_schema_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog tables without fields, field tables without catalog entry, empty and orphan records."""
    t = Tables(spark, tables_dir)
    catalog = t.read("table_catalog").select("table_name")
    fields = t.fields
    names = fields.select("table_name").distinct()
    no_fields = catalog.join(names, "table_name", "left_anti").select(
        F.lit("no_fields").alias("finding"), "table_name", F.lit(None).cast("string").alias("field_name")
    )
    no_catalog = names.join(catalog, "table_name", "left_anti").select(
        F.lit("no_catalog").alias("finding"), "table_name", F.lit(None).cast("string").alias("field_name")
    )
    records = fields.filter(F.col("parent").isNull() & (F.col("field_type") == "RECORD")).select("table_name", "field_name")
    with_subs = fields.filter(F.col("parent").isNotNull()).select("table_name", F.col("parent").alias("field_name")).distinct()
    empty = records.join(with_subs, ["table_name", "field_name"], "left_anti").select(
        F.lit("empty_record").alias("finding"), "table_name", "field_name"
    )
    subs = fields.filter(F.col("parent").isNotNull())
    orphan = subs.join(records.withColumnRenamed("field_name", "parent"), ["table_name", "parent"], "left_anti").select(
        F.lit("orphan_subfield").alias("finding"), "table_name", "field_name"
    )
    return no_fields.unionByName(no_catalog).unionByName(empty).unionByName(orphan).distinct()


def conform_null_fill(spark: SparkSession, tables_dir: str, table: str = "match_end") -> DataFrame:
    """Fitting messages of ``table`` as typed rows, null where a field is absent."""
    from eventlake.operators.typed import schema_rows, typed_projection

    t = Tables(spark, tables_dir)
    fitting = checked_messages(t).filter((F.col("event_type") == table) & (F.col("status") == "FITS"))
    return typed_projection(fitting, schema_rows(t.fields, table, CLIENT_ORDER), ["message_id"])


def rekey_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drifted messages keyed for staging and evolution, by attribute and by payload EventName."""
    from eventlake.plans.message_reports import top_string

    drift = checked_messages(Tables(spark, tables_dir)).filter(F.col("status") == UNKNOWN_FIELD)
    df = drift.select("message_id", "event_type", top_string("EventName").alias("event_name"))
    return df.select(
        "message_id",
        "event_type",
        "event_name",
        F.concat("event_type", F.lit("_temp")).alias("staging_table"),
        F.coalesce("event_name", "event_type").alias("evolve_key"),
        F.coalesce(F.col("event_name") == F.col("event_type"), F.lit(False)).alias("agrees"),
    )


def _drift_with_paths(t: Tables, width: str) -> DataFrame:
    frame = usable(t.frame())
    checked = conformance(frame, t.fields).filter(F.col("status") == UNKNOWN_FIELD)
    checked = checked.withColumn("new_fields", unknown_key_paths(F.col("top"), F.col("sub")))
    return drop_lookup(checked).withColumn("w", F.window("publish_ts", width))


def rejected_per_window(spark: SparkSession, tables_dir: str, width: str = "10 seconds") -> DataFrame:
    """Drifted messages per publish-time window and event type, with their new key paths."""
    df = _drift_with_paths(Tables(spark, tables_dir), width)
    out = df.groupBy("w", "event_type").agg(
        F.count(F.lit(1)).alias("n_messages"), F.collect_set("new_fields").alias("_sets")
    )
    return out.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "event_type",
        "n_messages",
        F.array_sort(F.array_distinct(F.flatten("_sets"))).alias("new_fields"),
    )


def first_per_window(spark: SparkSession, tables_dir: str, width: str = "10 seconds") -> DataFrame:
    """The earliest drifted message of each window and event type, with its new key paths."""
    df = _drift_with_paths(Tables(spark, tables_dir), width)
    first = F.min_by(F.struct("message_id", "publish_ts", "new_fields"), F.struct("publish_ts", "message_id"))
    out = df.groupBy("w", "event_type").agg(first.alias("f"))
    return out.select(
        F.col("w.start").alias("window_start"),
        "event_type",
        F.col("f.message_id").alias("message_id"),
        F.col("f.publish_ts").alias("publish_ts"),
        F.col("f.new_fields").alias("new_fields"),
    )


#: Per table and version: first added time, rows added, running totals.
SCHEMA_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT table_name, version, min(added_ts) AS added_ts, count(*) AS n_added,
         count(*) FILTER (WHERE parent IS NULL) AS n_top
  FROM table_fields GROUP BY table_name, version)
SELECT table_name, version, added_ts, n_added,
       sum(n_added) OVER (PARTITION BY table_name ORDER BY version) AS n_total,
       sum(n_top) OVER (PARTITION BY table_name ORDER BY version) AS n_top_level
FROM v
"""

#: Catalog and field-table consistency findings.
CATALOG_SCHEMA_GAPS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'no_fields' AS finding, c.table_name, CAST(NULL AS VARCHAR) AS field_name FROM table_catalog c
  WHERE c.table_name NOT IN (SELECT table_name FROM table_fields)
  UNION ALL
  SELECT 'no_catalog', f.table_name, NULL FROM (SELECT DISTINCT table_name FROM table_fields) f
  WHERE f.table_name NOT IN (SELECT table_name FROM table_catalog)
  UNION ALL
  SELECT 'empty_record', r.table_name, r.field_name FROM table_fields r
  WHERE r.parent IS NULL AND r.field_type = 'RECORD'
    AND NOT EXISTS (SELECT 1 FROM table_fields s WHERE s.table_name = r.table_name AND s.parent = r.field_name)
  UNION ALL
  SELECT 'orphan_subfield', s.table_name, s.field_name FROM table_fields s
  WHERE s.parent IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM table_fields r WHERE r.table_name = s.table_name AND r.parent IS NULL
      AND r.field_type = 'RECORD' AND r.field_name = s.parent))
"""
