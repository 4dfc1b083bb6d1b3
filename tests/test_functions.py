"""Column functions on small, hand-made rows (odd cases included)."""

import datetime as dt

from pyspark.sql import functions as F

from eventlake.functions.classify import is_numeric_text, iso_instant
from eventlake.functions.jsontext import as_field_map, is_json_object, parse_object
from eventlake.functions.text import decode_utf8, trim_json_ws
from eventlake.operators.messages import cells_of


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_strict_object(spark):
    # Made-up payloads, several deliberately malformed.
    cases = {
        '{"a":1}': True,
        '  {"a": {"b": [1, 2]}}\r\n': True,
        '{"a":1} x': False,
        '{"a":1}}': False,
        '{"a":1}{"b":2}': False,
        '{"a":1} {"b":"}"}': False,
        '{"a":1,"a":2}': False,
        '{"a":{"b":1,"b":2}}': False,
        "{'a':1}": False,
        "﻿{\"a\":1}": False,
        '[1,2]': False,
        '1': False,
        'null': False,
        '': False,
        '   ': False,
        '{"a":NaN}': False,
        '{"a":"}{"}': True,
        '{"a":' + "[" * 12 + "]" * 12 + "}": True,
        '{"a":' + "[" * 12 + "]" * 12 + "}}": False,
    }
    keys = list(cases)

    def valid(c):
        t = trim_json_ws(c)
        return is_json_object(t, as_field_map(parse_object(t)))

    assert _one_col(spark, keys, valid) == [cases[k] for k in keys]


def test_decode_replaces_invalid_sequences(spark):
    raw = [b'{"a":"\xff\xfe"}', b"caf\xc3\xa9", b"\xe2\x82", b"ok"]
    got = _one_col(spark, raw, decode_utf8, "binary")
    assert got == [r.decode("utf-8", "replace") for r in raw]


def test_numeric_text(spark):
    cases = {"00501": True, " 12 ": True, "1e3": True, "2.": True, ".5": True, "-1.5E-3": True,
             "": False, "NaN": False, "1f": False, "12,5": False, "0x1p3": False, "１２": False}
    keys = list(cases)
    assert _one_col(spark, keys, is_numeric_text) == [cases[k] for k in keys]


def test_iso_instant(spark):
    cases = {
        "2026-03-04T12:00:00+19:30": dt.datetime(2026, 3, 3, 16, 30),
        "2026-03-04T12:00:00.5-23:59": dt.datetime(2026, 3, 5, 11, 59, 0, 500000),
        "2026-03-04T12:00:00+24:00": None,
        "2019-02-11T18:25:50Z": dt.datetime(2019, 2, 11, 18, 25, 50),
        "2019-02-11T18:25:50.123+01:00": dt.datetime(2019, 2, 11, 17, 25, 50, 123000),
        "2019-02-11": dt.datetime(2019, 2, 11),
        "2019-02-11T18:25:50.123456789Z": dt.datetime(2019, 2, 11, 18, 25, 50, 123456),
        "2019-02-11 18:25:50": None,
        "2019-02-30": None,
        "2019-W07-1": None,
        "2019-02": None,
        "0000-01-01": None,
    }
    keys = list(cases)
    assert _one_col(spark, keys, iso_instant) == [cases[k] for k in keys]


def test_value_classes(spark):
    # Made-up payload covering each class rule, absent values and one-level nesting.
    payload = (
        '{"n": 100, "neg": -1.5, "e": "1e3", "zip": "00501", "ts": "2019-02-11T18:25:50Z", "day": "2019-02-11",'
        ' "spaced": "2019-02-11 18:25:50", "bad_day": "2019-02-30", "s": "hello", "b": true, "arr": [1, 2],'
        ' "empty": "", "nul": null, "eo": {}, "one": {"a": 1}, "rec": {"x": "5", "y": {"z": 1}, "w": null, "v": {}}}'
    )
    df = spark.createDataFrame([(payload,)], "t string")
    cells = df.select(F.explode(cells_of(as_field_map(parse_object(F.col("t"))))).alias("c")).collect()
    got = {c.c.name: c.c.cls for c in cells}
    assert got == {
        "n": "FLOAT", "neg": "FLOAT", "e": "FLOAT", "zip": "FLOAT", "ts": "TIMESTAMP", "day": "TIMESTAMP",
        "spaced": "STRING", "bad_day": "STRING", "s": "STRING", "b": "STRING", "arr": "STRING",
        "empty": "STRING", "nul": None, "eo": None, "one": "RECORD", "rec": "RECORD",
    }
    rec = [c.c for c in cells if c.c.name == "rec"][0]
    assert {s.name: s.cls for s in rec.subs} == {"x": "FLOAT", "y": "STRING", "w": None, "v": None}
