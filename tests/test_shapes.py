"""Shapes of objects, and messages grouped by them; on small made-up events."""

import json

from pyspark.sql import functions as F

from eventlake.functions.shapes import object_shape
from eventlake.operators.messages import cells_of, message_frame, present
from eventlake.operators.shapes import by_shape, with_shape
from eventlake.sources.tables import SCHEMAS
from test_single_pass import _envelopes

TEXTS = ["12", " 1e3 ", "1. ", "", "x", "2024-02-29", "2023-02-29", "2024-02-29T23:59:60Z", "2024-02-29T10:00:00+19:30", "0000-01-01", ":"]


def test_shapes_agree_with_the_classes_of_single_values(spark):
    values = [*TEXTS, 1, 1.5, True, None, [], {}, {"a": None}, {"a": {"b": 1}, "c": "7"}]
    row = spark.createDataFrame([(json.dumps({f"k{at:02d}": value for at, value in enumerate(values)}),)], "t string")
    cells = present(cells_of(F.try_variant_get(F.parse_json("t"), "$", "map<string,variant>")))

    def plain(c):
        return F.struct(c["name"], c["cls"], F.transform(present(c["subs"]), lambda s: F.struct(s["name"], s["cls"])))

    found, expected = row.select(object_shape("t"), F.transform(cells, plain)).first()
    assert [tuple(cell[:2]) for cell in found] == [tuple(cell[:2]) for cell in expected]
    assert found[-1].subs == expected[-1][2]


def test_equal_shapes_are_one_row(spark):
    fields = spark.createDataFrame([], SCHEMAS["table_fields"])
    frame = with_shape(message_frame(_envelopes(spark, [{"A": 1, "B": "x"}, {"B": "y", "A": 2}, {"A": "z"}]), fields, cells=False))
    assert sorted((row.message_id, row.n_messages) for row in by_shape(frame).collect()) == [("0", 2), ("2", 1)]
