"""Schema inference and evolution as aggregations over all messages.

Inference groups present values by ``(event_type, parent, field_name)``
with partial (map-side) aggregation, so only a handful of rows per task and
field cross the shuffle however skewed the event types are.  The type rule:

* only scalar classes seen: the class when all agree, else STRING;
* records and scalars both seen: RECORD when the earliest present value by
  ``(publish_ts, message_id)`` is a record, else the scalar rule over the
  scalar values.

Subfields are kept only under fields inferred as RECORD.  Evolution then
compares inferred fields with stored ones using small anti-joins, and a new
version is the table's largest stored version plus one.  Stored fields are
never retyped, renamed or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.messages import explode_present_cells

KEY = ["event_type", "parent", "field_name"]


def _scalar_rule(classes: Column) -> Column:
    return F.when(F.size(classes) == 1, F.get(classes, 0)).otherwise(F.lit("STRING"))


def resolve_type(classes: Column, first_cls: Column) -> Column:
    """Field type from the set of classes seen and the class of the earliest value."""
    has_record = F.array_contains(classes, "RECORD")
    scalars = F.array_remove(classes, "RECORD")
    return (
        F.when(has_record & (F.size(scalars) == 0), F.lit("RECORD"))
        .when(has_record & (first_cls == "RECORD"), F.lit("RECORD"))
        .when(has_record, _scalar_rule(scalars))
        .otherwise(_scalar_rule(classes))
    )


def field_observations(frame: DataFrame, type_col: str = "event_type", scope: str | None = None) -> DataFrame:
    """Per ``(event_type, parent, field_name)``: classes seen, rows, earliest value.

    With ``scope``, that column of ``frame`` is kept and grouped on too, so
    several inferences share one pass over the messages.  Rows that stand for
    several messages tell how many in ``n_messages``.
    """
    weight = ["n_messages"] if "n_messages" in frame.columns else []
    keep = [type_col, "message_id", "publish_ts", *weight] + ([scope] if scope else [])
    long = explode_present_cells(frame, keep)
    if type_col != "event_type":
        long = long.withColumnRenamed(type_col, "event_type")
    return long.groupBy(*KEY, *([scope] if scope else [])).agg(
        F.collect_set("cls").alias("classes"),
        (F.sum("n_messages") if weight else F.count(F.lit(1))).alias("n_rows"),
        F.min_by("cls", F.struct("publish_ts", "message_id")).alias("first_cls"),
        F.min("publish_ts").alias("first_seen"),
    )


def infer_fields(frame: DataFrame, type_col: str = "event_type", scope: str | None = None) -> DataFrame:
    """Inferred schema rows: ``event_type, parent, field_name, field_type, n_rows, first_seen``.

    ``frame`` is a message frame restricted to the messages to infer from;
    with ``scope`` each value of that column is inferred separately.

    The type rule reads the summaries of the values several times, and so do
    callers; these few rows are cached, so that the messages are read once.
    """
    return types_from_observations(field_observations(frame, type_col, scope).cache(), scope)


def types_from_observations(obs: DataFrame, scope: str | None = None) -> DataFrame:
    """Apply the type rule and keep subfields only under RECORD fields."""
    extra = [scope] if scope else []
    obs = obs.withColumn("field_type", resolve_type(F.col("classes"), F.col("first_cls")))
    obs = obs.select(*KEY, *extra, "field_type", "n_rows", "first_seen")
    top = obs.filter(F.col("parent").isNull())
    records = top.filter(F.col("field_type") == "RECORD").select(
        "event_type", *extra, F.col("field_name").alias("parent")
    )
    subs = obs.filter(F.col("parent").isNotNull()).join(records, ["event_type", *extra, "parent"], "left_semi")
    return top.unionByName(subs)


def _stored(fields: DataFrame) -> DataFrame:
    from eventlake.sources.tables import normalize_field_types

    return normalize_field_types(fields).select(
        F.col("table_name").alias("event_type"), "parent", "field_name", F.col("field_type").alias("stored_type")
    )


def _null_safe_key(left: DataFrame, right: DataFrame):
    return (
        (left["event_type"] == right["event_type"])
        & left["parent"].eqNullSafe(right["parent"])
        & (left["field_name"] == right["field_name"])
    )


def new_fields(inferred: DataFrame, fields: DataFrame) -> DataFrame:
    """Inferred rows whose ``(parent, field_name)`` the table does not store.

    Both sides are per-field summaries; adaptive execution chooses the join
    from their measured sizes.
    """
    stored = _stored(fields)
    return inferred.join(stored, _null_safe_key(inferred, stored), "left_anti")


def diff_new_fields(inferred: DataFrame, fields: DataFrame) -> DataFrame:
    """New top-level scalar fields."""
    new = new_fields(inferred, fields)
    return new.filter(F.col("parent").isNull() & (F.col("field_type") != "RECORD")).select(
        "event_type", "field_name", "field_type", "n_rows", "first_seen"
    )


def diff_new_records(inferred: DataFrame, fields: DataFrame) -> DataFrame:
    """New records with all their subfields."""
    new = new_fields(inferred, fields)
    recs = new.filter(F.col("parent").isNull() & (F.col("field_type") == "RECORD"))
    keys = recs.select("event_type", F.col("field_name").alias("parent"))
    subs = inferred.filter(F.col("parent").isNotNull()).join(keys, ["event_type", "parent"], "left_semi")
    cols = ["event_type", "parent", "field_name", "field_type", "n_rows"]
    return recs.select(*cols).unionByName(subs.select(*cols))


def diff_nested_fields(inferred: DataFrame, fields: DataFrame) -> DataFrame:
    """New subfields of records the table already stores."""
    stored = _stored(fields)
    stored_records = stored.filter(F.col("parent").isNull() & (F.col("stored_type") == "RECORD")).select(
        "event_type", F.col("field_name").alias("parent")
    )
    existing = (
        stored.filter(F.col("parent").isNotNull())
        .groupBy("event_type", "parent")
        .agg(F.count(F.lit(1)).alias("existing_subfields"))
    )
    subs = new_fields(inferred, fields).filter(F.col("parent").isNotNull())
    subs = subs.join(stored_records, ["event_type", "parent"], "left_semi")
    subs = subs.join(existing, ["event_type", "parent"], "left")
    return subs.select(
        "event_type",
        "parent",
        "field_name",
        "field_type",
        "n_rows",
        F.coalesce("existing_subfields", F.lit(0)).cast("bigint").alias("existing_subfields"),
    )


def additions(inferred_drift: DataFrame, fields: DataFrame) -> DataFrame:
    """All field rows a set of drifted messages adds: new fields, records and subfields.

    Subfields count only under records the table stores or that are new here.
    """
    new = new_fields(inferred_drift, fields)
    top = new.filter(F.col("parent").isNull())
    stored = _stored(fields)
    stored_records = stored.filter(F.col("parent").isNull() & (F.col("stored_type") == "RECORD")).select(
        "event_type", F.col("field_name").alias("parent")
    )
    new_records = top.filter(F.col("field_type") == "RECORD").select("event_type", F.col("field_name").alias("parent"))
    subs = new.filter(F.col("parent").isNotNull()).join(
        stored_records.unionByName(new_records), ["event_type", "parent"], "left_semi"
    )
    return top.unionByName(subs).select("event_type", "parent", "field_name", "field_type")


def merge_fields(stored: DataFrame, added: DataFrame, new_tables: DataFrame) -> DataFrame:
    """Widened field table: stored rows untouched, additions under version max+1, new tables at 1.

    ``added`` and ``new_tables`` have ``event_type, parent, field_name, field_type``.
    """
    versions = stored.groupBy("table_name").agg(F.max("version").alias("_max_version"))
    add = added.withColumnRenamed("event_type", "table_name").join(versions, "table_name", "left")
    add = add.select(
        "table_name", "parent", "field_name", "field_type", (F.coalesce("_max_version", F.lit(0)) + 1).cast("int").alias("version")
    )
    fresh = new_tables.select(
        F.col("event_type").alias("table_name"), "parent", "field_name", "field_type", F.lit(1).cast("int").alias("version")
    )
    base = stored.select("table_name", "parent", "field_name", "field_type", F.col("version").cast("int"))
    return base.unionByName(add).unionByName(fresh)
