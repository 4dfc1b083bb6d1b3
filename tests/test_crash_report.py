"""The crash report against plain Python over the same messages."""

import collections
import json

import pyarrow.parquet as pq
import pytest

from eventlake.plans.crash_reports import crash_report
from model import Model


def _text(value):
    return value if isinstance(value, str) or value in (None, {}) else json.dumps(value)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_crashes_by_build_and_message(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    model = Model(pq.read_table(f"{folder}/envelopes.parquet").to_pylist(), pq.read_table(f"{folder}/table_fields.parquet").to_pylist())
    accepted = [mid for mid, (_, table, error) in model.ingest().items() if error is None and table == "client_crash"]
    crashes = {}
    for mid in sorted(accepted, key=lambda mid: (model.facts[mid]["publish_ts"], mid)):
        event = _text(model.facts[mid]["obj"].get("EventId"))
        crashes.setdefault(("message", mid) if event in (None, {}) else ("event", event), model.facts[mid])
    groups = collections.defaultdict(list)
    for fact in crashes.values():
        build, message, player = (fact["obj"].get(name) for name in ("GameChangelist", "ErrorMessage", "PlayerId"))
        key = (None if build in (None, {}) else float(build), None if message == {} else _text(message))
        groups[key].append((fact["publish_ts"].replace(tzinfo=None), None if player == {} else _text(player)))
    expected = {
        key: (len(found), len({player for _, player in found} - {None}), found[0][0], found[-1][0])
        for key, found in ((key, sorted(found, key=lambda crash: crash[0])) for key, found in groups.items())
    }
    rows = crash_report(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    assert {tuple(row)[:2]: tuple(row)[2:] for row in rows} == expected
