"""The Spark core against the plain-Python model, message by message."""

import os

import pyarrow.parquet as pq
import pytest

from eventlake.plans import message_reports, schema_reports
from model import Model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    env = pq.read_table(os.path.join(d, "envelopes.parquet")).to_pylist()
    fields = pq.read_table(os.path.join(d, "table_fields.parquet")).to_pylist()
    return d, Model(env, fields), fields


def test_extract_and_parse(spark, case):
    d, m, _ = case
    rows = {r.message_id: r for r in message_reports.extract_event_type(spark, d).collect()}
    assert set(rows) == set(m.facts)
    for mid, f in m.facts.items():
        r = rows[mid]
        assert (r.event_type, r.error_code, r.payload_text) == (f["event_type"], f["type_error"], f["text"]), mid
    parsed = {r.message_id: r for r in message_reports.parse_payloads(spark, d).collect()}
    for mid, f in m.facts.items():
        assert parsed[mid].is_object == (f["obj"] is not None), mid
        assert parsed[mid].n_keys == (len(f["obj"]) if f["obj"] is not None else None)


def test_classes(spark, case):
    d, m, _ = case
    got = {(r.message_id, r.field_name): r["class"] for r in message_reports.classify_values(spark, d).collect()}
    exp = {(k, n): c for k, f in m.facts.items() if f["obj"] is not None for p, n, c in f["cells"] if p is None}
    assert got == exp
    got = {(r.message_id, r.parent, r.field_name): r["class"] for r in message_reports.classify_record_fields(spark, d).collect()}
    exp = {(k, p, n): c for k, f in m.facts.items() if f["obj"] is not None for p, n, c in f["cells"] if p is not None}
    assert got == exp


def test_conformance(spark, case):
    d, m, _ = case
    got = {r.message_id: (r.status, r.detail) for r in schema_reports.conformance_split(spark, d).collect()}
    assert got == m.conformance()
