"""Message attributes, stored as an ordered list of key/value records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_attribute(attributes: Column, key: str) -> Column:
    """Value of the first entry, in list order, whose key equals ``key`` exactly.

    Null when no entry has that key (or its value is null).
    """
    matches = F.filter(attributes, lambda a: a.isNotNull() & (a["key"] == F.lit(key)))
    return F.get(matches, 0)["value"]


def has_attribute(attributes: Column, key: str) -> Column:
    """True when some entry carries the key exactly."""
    return F.exists(F.coalesce(attributes, F.array()), lambda a: a.isNotNull() & (a["key"] == F.lit(key)))


def attribute_rows(attributes: Column) -> Column:
    """Attributes in dead-letter form: the list as stored, an empty list for null."""
    return F.coalesce(attributes, F.array().cast("array<struct<key:string,value:string>>"))


def map_to_attribute_rows(attributes: Column) -> Column:
    """A ``map<string,string>`` of attributes as key/value records sorted by key.

    A null map gives an empty list.
    """
    return F.coalesce(
        F.array_sort(F.map_entries(attributes)).cast("array<struct<key:string,value:string>>"),
        F.array().cast("array<struct<key:string,value:string>>"),
    )
