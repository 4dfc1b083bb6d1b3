"""Report queries against the plain-Python model on the sf0.01 tables."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from eventlake.plans import  message_reports, schema_reports
from model import NUMERIC, Model, infer, iso_instant, kind_of


@pytest.fixture(scope="module")
def m(sf001):
    env = pq.read_table(f"{sf001}/envelopes.parquet").to_pylist()
    fields = pq.read_table(f"{sf001}/table_fields.parquet").to_pylist()
    model = Model(env, fields)
    model.envelope_rows = env
    return model


def _drift(m):
    out = collections.defaultdict(list)
    usable = dict(m.usable())
    for mid, (st, _) in m.conformance().items():
        if st == "UNKNOWN_FIELD":
            f = usable[mid]
            out[f["event_type"]].append((f["publish_ts"], mid, f["cells"]))
    return out


def test_infer_and_profile(spark, sf001, m):
    rows = collections.defaultdict(list)
    profile = collections.Counter()
    for mid, f in m.usable():
        rows[f["event_type"]].append((f["publish_ts"], mid, f["cells"]))
        for p, n, c in f["cells"]:
            profile[(f["event_type"], p, n, c)] += 1
    exp = {(et, p, n): v for et, rs in rows.items() for (p, n), v in infer(rs).items()}
    got = {(r.event_type, r.parent, r.field_name): (r.field_type, r.n_rows) for r in schema_reports.infer_schema(spark, sf001).collect()}
    assert got == exp
    got = {(r.event_type, r.parent, r.field_name, r["class"]): r.n_rows for r in schema_reports.field_profile(spark, sf001).collect()}
    assert got == dict(profile)


def test_diffs(spark, sf001, m):
    new_fields, new_records, nested = {}, {}, {}
    for et, rs in _drift(m).items():
        schema = m.schemas[et]
        inferred = infer(rs)
        first = {}
        for ts, _, cells in rs:
            for p, n, _ in cells:
                first[(p, n)] = min(first.get((p, n), ts), ts)
        for (p, n), (t, c) in inferred.items():
            if (p, n) in schema:
                continue
            if p is None and t != "RECORD":
                new_fields[(et, n)] = (t, c, first[(p, n)].replace(tzinfo=None))
            if p is None and t == "RECORD":
                new_records[(et, None, n)] = ("RECORD", c)
                new_records.update({(et, n, nn): v for (pp, nn), v in inferred.items() if pp == n})
            if p is not None and schema.get((None, p)) == "RECORD":
                nested[(et, p, n)] = (t, c, sum(1 for (a, _) in schema if a == p))
    got = {(r.event_type, r.field_name): (r.field_type, r.n_rows, r.first_seen) for r in schema_reports.diff_new_fields(spark, sf001).collect()}
    assert got == new_fields
    got = {(r.event_type, r.parent, r.field_name): (r.field_type, r.n_rows) for r in schema_reports.diff_new_records(spark, sf001).collect()}
    assert got == new_records
    got = {
        (r.event_type, r.parent, r.field_name): (r.field_type, r.n_rows, r.existing_subfields)
        for r in schema_reports.diff_nested_fields(spark, sf001).collect()
    }
    assert got == nested


def test_explode_and_strings(spark, sf001, m):
    exp, strings = {}, collections.Counter()
    for mid, f in m.facts.items():
        if f["obj"] is None:
            continue
        for k, v in f["obj"].items():
            exp[(mid, k)] = (kind_of(v), v if isinstance(v, str) else None, len(v) if isinstance(v, dict) else None)
            if isinstance(v, str):
                strings[v] += 1
            if isinstance(v, dict):
                strings.update(sv for sv in v.values() if isinstance(sv, str))
    got = {(r.message_id, r.field_name): (r.json_kind, r.string_value, r.n_subfields) for r in message_reports.explode_fields(spark, sf001).collect()}
    assert got == exp
    got = {r.value: (r.is_numeric, r.n_values) for r in message_reports.detect_numeric_text(spark, sf001).collect()}
    assert got == {v: (bool(NUMERIC.fullmatch(v)), c) for v, c in strings.items()}
    got = {r.value: (r.is_timestamp, r.instant) for r in message_reports.detect_iso_timestamp(spark, sf001).collect()}
    exp = {}
    for v in strings:
        if not NUMERIC.fullmatch(v):
            inst = iso_instant(v)
            exp[v] = (inst is not None, inst.replace(tzinfo=None) if inst else None)
    assert got == exp


def test_approx_players_accuracy(spark, sf001, m):
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for mid, f in m.usable():
        player = f["obj"].get("PlayerId")
        if isinstance(player, str) and player != "":
            key = (f["publish_ts"].date(), f["event_type"])
            exact[key].add(player)
            counts[key] += 1
    got = {(r.day, r.event_type): (r.n_messages, r.approx_players) for r in message_reports.approx_distinct_players(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, players in exact.items():
        n, approx = got[key]
        assert n == counts[key]
        if len(players) <= 100:
            assert approx == len(players)
        else:
            assert abs(approx - len(players)) <= 0.05 * len(players)


def test_top_players(spark, sf001, m):
    per = collections.defaultdict(lambda: [0, set()])
    total = 0
    for mid, f in m.usable():
        player = f["obj"].get("PlayerId")
        if isinstance(player, str) and player != "":
            per[player][0] += 1
            per[player][1].add(f["event_type"])
            total += 1
    ranked = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    exp = [(i + 1, p, v[0], len(v[1]), v[0] / total) for i, (p, v) in enumerate(ranked)]
    got = [tuple(r) for r in message_reports.top_players(spark, sf001).orderBy("rank").collect()]
    assert got == exp
