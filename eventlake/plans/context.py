"""Loading the inputs a query needs from a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.messages import message_frame, usable
from eventlake.operators.shapes import by_shape, with_shape
from eventlake.sources.tables import read_fields, read_table

#: The order in which clients write the fields of match events, common fields first.
CLIENT_ORDER = (
    "EventName", "EventId", "TitleId", "PlayerId", "Timestamp", "ServerTimestamp", "Platform", "ClientVersion",
    "MatchId", "Mode", "MapName", "DurationSec", "Score", "Party", "Result",
    "size", "leader", "placement", "kills", "outcome",
)


@dataclass
class Tables:
    """Lazily-read tables of one warehouse folder."""

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Days, hours and windows of every report are UTC.
        self.spark.conf.set("spark.sql.session.timeZone", "UTC")

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_fields(self.spark, self.tables_dir) if name == "table_fields" else read_table(
                self.spark, self.tables_dir, name
            )
        return self._cache[name]

    @property
    def envelopes(self) -> DataFrame:
        return self.read("envelopes")

    @property
    def fields(self) -> DataFrame:
        return self.read("table_fields")

    @property
    def field_count(self) -> int:
        """Rows of the field table (small metadata), counted once; bounds every broadcast of schema data."""
        if "_field_count" not in self._cache:
            self._cache["_field_count"] = self.fields.count()
        return self._cache["_field_count"]

    def count_of(self, name: str) -> int:
        """Rows of a small metadata table (catalog, field table), counted once per context."""
        key = f"_count_{name}"
        if key not in self._cache:
            self._cache[key] = self.read(name).count()
        return self._cache[key]

    def frame(self, cells: bool = True) -> DataFrame:
        """Distinct messages with type, decoded payload, validity and cells."""
        return message_frame(self.envelopes, self.fields, cells=cells, field_count=self.field_count)

    def shapes(self) -> DataFrame:
        """The shapes of usable messages, one row per event type and shape (see :func:`by_shape`)."""
        return by_shape(usable(with_shape(self.frame(cells=False))))
