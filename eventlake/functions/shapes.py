"""The shape of a JSON object: names and classes of its present values, which is all that a schema looks at.

Classes follow :mod:`eventlake.functions.classify`, whose columns tell the same
of single values.  Reading a whole object at once in Arrow batches takes a
third of the time of asking for each of its values.
"""

from __future__ import annotations

import json
import re
from datetime import date
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventlake.functions.classify import AFTER_DIGITS, FLOAT, RECORD, STRING, TIMESTAMP

_NAMED = [T.StructField("name", T.StringType()), T.StructField("cls", T.StringType())]
SHAPE = T.ArrayType(T.StructType([*_NAMED, T.StructField("subs", T.ArrayType(T.StructType(_NAMED)))]))

#: Number text as in ``NUMERIC_TEXT``, whose "$" also stands before a last line end of any kind.
#: Quantifiers give nothing back, so that an id that begins with digits is left at its first letter.
_NUMBER = re.compile(r"\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+[\x85\u2028\u2029]?", re.ASCII)
#: ISO dates and instants with all but the date in range.
_INSTANT = re.compile(
    r"\d{4}-\d\d-\d\d(?:T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?", re.ASCII
)


@lru_cache(10_000)
def _is_date(text: str) -> bool:
    """Whether a day written as YYYY-MM-DD exists; messages of one time share few of them."""
    try:
        date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return False
    return True


def _text_class(text: str) -> str:
    if text >= AFTER_DIGITS or not text:
        return STRING
    # No instant is a number, so the likelier one is tried first.
    if text[4:5] == "-" and _INSTANT.fullmatch(text):
        return TIMESTAMP if _is_date(text[:10]) else STRING
    return FLOAT if _NUMBER.fullmatch(text) else STRING


def _cells(values: dict, record: str) -> tuple:
    """Name, class and, for records, subfields of each present value; objects with keys are of class ``record``."""
    cells = []
    for name, value in values.items():
        kind = type(value)
        if kind is str:
            cells.append((name, STRING if value >= AFTER_DIGITS else _text_class(value), None))
        elif kind is int or kind is float:
            cells.append((name, FLOAT, None))
        elif kind is dict:
            if value:
                cells.append((name, record, _cells(value, STRING) if record == RECORD else None))
        elif value is not None:
            cells.append((name, STRING, None))
    return tuple(cells)


def _row(cells: tuple) -> list[dict]:
    """Cells in the order of their names; a lone surrogate, which no text can hold, becomes "?"."""
    return [
        {"name": name.encode("utf-8", "replace").decode(), "cls": cls, "subs": None if subs is None else _row(subs)}
        for name, cls, subs in sorted(cells, key=lambda cell: cell[0])
    ]


@F.arrow_udf(SHAPE)
def object_shape(texts: pa.Array) -> pa.Array:
    """The shape of each text, which must be a JSON object; null for null."""
    known: dict[tuple | None, int] = {}
    at = [known.setdefault(None if text is None else _cells(json.loads(text), RECORD), len(known)) for text in texts.to_pylist()]
    return pa.array([None if cells is None else _row(cells) for cells in known], to_arrow_type(SHAPE)).take(pa.array(at, pa.int64()))
