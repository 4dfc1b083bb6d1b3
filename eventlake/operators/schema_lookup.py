"""Stored schemas shaped for per-row lookups.

A field table (``table_name, parent, field_name, field_type, version``) is
folded into one row per table holding maps, so each message can be checked
against its table with map lookups inside a single map-side stage, without
exploding messages into cells and shuffling them back together.

The lookup is joined to the (large) message side.  It holds one row per
table, and is broadcast only after checking that the field table behind it
is within :data:`BROADCAST_MAX_FIELDS` rows; beyond that the join falls back
to a regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.classify import CLASSES, fits
from eventlake.functions.names import is_safe_name

#: Field tables up to this many rows are broadcast to every task.
BROADCAST_MAX_FIELDS = 200_000

LOOKUP_COLUMNS = ("top", "sub", "top_lc", "sub_lc", "good", "max_version")


def value_key(cls: Column, name: Column, parent: Column | None = None) -> Column:
    """One text for a value's class and place; a safe name holds no U+0000, so no two places share a text."""
    if parent is None:
        return F.concat(cls, F.lit(":"), name)
    return F.concat(cls, F.lit("."), parent, F.lit("\u0000"), name)


def _name_groups(rows: Column) -> Column:
    """map<lower(name), array<name>> over an array of field rows."""
    lowered = F.array_distinct(F.transform(rows, lambda r: F.lower(r["field_name"])))
    return F.map_from_entries(
        F.transform(
            lowered,
            lambda ln: F.struct(
                ln.alias("key"),
                F.transform(F.filter(rows, lambda r: F.lower(r["field_name"]) == ln), lambda r: r["field_name"]).alias(
                    "value"
                ),
            ),
        )
    )


def _type_map(rows: Column) -> Column:
    return F.map_from_entries(
        F.transform(rows, lambda r: F.struct(r["field_name"].alias("key"), r["field_type"].alias("value")))
    )


def _good_values(rows: Column, parents: Column) -> Column:
    """The :func:`value_key` of every value that can be stored whatever else its message holds.

    Its field has a safe name that no other field under the same parent has in another case.
    """

    def under(siblings: Column, parent: Column | None) -> Column:
        def alone(row: Column) -> Column:
            name = row["field_name"]
            twin = F.exists(siblings, lambda o: (F.lower(o["field_name"]) == F.lower(name)) & (o["field_name"] != name))
            return is_safe_name(name) & ~twin

        def keys(row: Column) -> Column:
            classes = F.filter(F.array(*map(F.lit, CLASSES)), lambda cls: fits(cls, row["field_type"]))
            return F.transform(classes, lambda cls: value_key(cls, row["field_name"], parent))

        return F.flatten(F.transform(F.filter(siblings, alone), keys))

    top = F.filter(rows, lambda r: r["parent"].isNull())
    records = F.filter(parents, lambda p: is_safe_name(p) & F.exists(top, lambda r: (r["field_name"] == p) & (r["field_type"] == "RECORD")))
    subs = F.transform(records, lambda p: under(F.filter(rows, lambda r: r["parent"] == p), p))
    return F.concat(under(top, None), F.flatten(subs))


def build_lookup(fields: DataFrame) -> DataFrame:
    """One row per table: ``top`` (name -> type), ``sub`` (parent -> name -> type),
    case-folded name groups ``top_lc`` / ``sub_lc``, ``good`` values and ``max_version``."""
    from eventlake.sources.tables import normalize_field_types

    grouped = normalize_field_types(fields).groupBy("table_name").agg(
        F.collect_list(F.struct("parent", "field_name", "field_type")).alias("rows"),
        F.max("version").alias("max_version"),
    )
    rows = F.col("rows")
    top_rows = F.filter(rows, lambda r: r["parent"].isNull())
    sub_rows = F.filter(rows, lambda r: r["parent"].isNotNull())
    parents = F.array_distinct(F.transform(sub_rows, lambda r: r["parent"]))

    def per_parent(fn):
        return F.map_from_entries(
            F.transform(
                parents,
                lambda p: F.struct(
                    p.alias("key"), fn(F.filter(sub_rows, lambda r: r["parent"] == p)).alias("value")
                ),
            )
        )

    return grouped.select(
        "table_name",
        _type_map(top_rows).alias("top"),
        per_parent(_type_map).alias("sub"),
        _name_groups(top_rows).alias("top_lc"),
        per_parent(_name_groups).alias("sub_lc"),
        _good_values(rows, parents).alias("good"),
        "max_version",
    )


def broadcast_if_bounded(small: DataFrame, bound_rows: int | None) -> DataFrame:
    """Hint a broadcast when ``small`` is known to hold at most :data:`BROADCAST_MAX_FIELDS` rows.

    ``bound_rows`` is an upper bound on its rows (for tables derived from a
    field table, that table's row count).  Without a bound, or beyond the
    limit, no hint is given and adaptive execution picks the join from the
    measured size of the shuffled side.
    """
    if bound_rows is not None and bound_rows <= BROADCAST_MAX_FIELDS:
        return F.broadcast(small)
    return small


def attach_lookup(df: DataFrame, key: str, fields: DataFrame, field_count: int | None = None) -> DataFrame:
    """Left-join the schema lookup of ``fields`` to ``df`` on ``df[key] = table_name``.

    Rows without a stored schema get null lookup columns.
    """
    lookup = build_lookup(fields).withColumnRenamed("table_name", "_lookup_table")
    if field_count is None:
        field_count = fields.count()
    if field_count <= BROADCAST_MAX_FIELDS:
        lookup = F.broadcast(lookup)
    return df.join(lookup, df[key] == lookup["_lookup_table"], "left").drop("_lookup_table")


def table_name_groups(fields: DataFrame) -> DataFrame:
    """``lname -> names``: the distinct table names of a field table grouped case-insensitively."""
    names = fields.select("table_name").distinct()
    return names.groupBy(F.lower("table_name").alias("_lname")).agg(F.collect_list("table_name").alias("_names"))
