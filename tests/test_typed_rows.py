"""Typed rows are read straight from the document, by the fields of their table alone."""

from datetime import datetime

from eventlake.operators.typed import typed_projection

FIELDS = [
    (None, "Zip", "FLOAT"),
    (None, "At", "TIMESTAMP"),
    (None, "Note", "STRING"),
    (None, "odd.name", "STRING"),
    (None, "Item", "RECORD"),
    ("Item", "id", "STRING"),
    ("Item", "price", "FLOAT"),
]


def test_columns_need_only_the_text_of_a_message(spark):
    # Payloads made up for the test.
    rows = [
        ("fits", True, ' {"Zip": "00501", "At": "2026-03-01", "Note": 1.50, "odd.name": "x", "Item": {"id": {"a": 1}, "price": 2}} '),
        ("misfits", True, '{"Zip": "near", "At": "2026-02-30", "Note": {"a": 1}, "odd.name": null, "Item": {}}'),
        ("invalid", False, '{"Zip": 1} {'),
    ]
    frame = spark.createDataFrame(rows, "message_id string, is_object boolean, payload_text string")
    found = {row[0]: tuple(row)[1:] for row in typed_projection(frame, FIELDS, ["message_id"]).collect()}
    assert found == {
        "fits": (501.0, datetime(2026, 3, 1), "1.50", "x", ('{"a": 1}', 2.0)),
        "misfits": (None,) * 5,
        "invalid": (None,) * 5,
    }
