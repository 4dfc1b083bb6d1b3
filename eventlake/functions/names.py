"""Names that may become table or column names."""

from __future__ import annotations

from pyspark.sql import Column

#: Safe identifier: a letter or underscore, then letters, digits or underscores (ASCII only).
#: It ends in ``\\z``, since ``$`` also matches before a final line break.
SAFE_NAME = r"^[A-Za-z_][A-Za-z0-9_]*\z"


def is_safe_name(name: Column) -> Column:
    """True when the name can be used as a Parquet directory and column name."""
    return name.rlike(SAFE_NAME)
