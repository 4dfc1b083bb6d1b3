"""A plain-Python model of the ingest rules, used to check the Spark jobs row by row.

It follows the written rules directly (per message, no Spark) and is only
meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

SAFE = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
NUMERIC = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?", re.ASCII)
ASCII_WS = " \t\n\x0b\x0c\r"
JSON_WS = " \t\r\n"


class DuplicateKey(ValueError):
    pass


def _no_dups(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise DuplicateKey(k)
        out[k] = v
    return out


def _reject(name):
    raise ValueError(name)


_STRICT = json.JSONDecoder(object_pairs_hook=_no_dups, parse_constant=_reject)


def parse_object(text: str):
    """The object when ``text`` is exactly one JSON object without repeated keys, else None."""
    s = text.strip(JSON_WS)
    try:
        value, end = _STRICT.raw_decode(s)
    except (ValueError, RecursionError):
        return None
    if end != len(s) or not isinstance(value, dict):
        return None
    return value


def iso_instant(s: str):
    m = ISO.fullmatch(s)
    if not m:
        return None
    year, month, day = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        date = dt.date(year, month, day)
    except ValueError:
        return None
    if m.group(4) is None:
        return dt.datetime(date.year, date.month, date.day, tzinfo=dt.timezone.utc)
    hh, mm, ss = int(m.group(5)), int(m.group(6)), int(m.group(7))
    frac = m.group(8)
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = dt.datetime(date.year, date.month, date.day, hh, mm, ss, micros)
    except ValueError:
        return None
    zone = m.group(9)
    if zone in (None, "Z"):
        offset = dt.timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 23 or zm > 59:
            return None
        offset = sign * dt.timedelta(hours=zh, minutes=zm)
    return (t - offset).replace(tzinfo=dt.timezone.utc)


def kind_of(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def class_of(v, nested: bool = False):
    k = kind_of(v)
    if k == "null":
        return None
    if k == "object":
        return ("STRING" if nested else "RECORD") if v else None
    if k == "number":
        return "FLOAT"
    if k != "string":
        return "STRING"
    if v == "":
        return "STRING"
    if NUMERIC.fullmatch(v):
        return "FLOAT"
    if iso_instant(v) is not None:
        return "TIMESTAMP"
    return "STRING"


def event_type_of(attributes):
    for a in attributes or []:
        if a is not None and a["key"] == "event_type":
            v = a["value"]
            if v is None:
                return None
            v = v.strip(ASCII_WS)
            return v or None
    return None


def type_error(event_type, table_names):
    if event_type is None:
        return "MISSING_EVENT_TYPE"
    if not SAFE.fullmatch(event_type):
        return "INVALID_NAME"
    low = event_type.lower()
    if any(t.lower() == low and t != event_type for t in table_names):
        return "INVALID_NAME"
    return None


def present_cells(obj):
    """[(parent, name, class)] for present values: top level and subfields of records."""
    out = []
    for k, v in obj.items():
        c = class_of(v)
        if c is None:
            continue
        out.append((None, k, c))
        if c == "RECORD":
            for sk, sv in v.items():
                sc = class_of(sv, nested=True)
                if sc is not None:
                    out.append((k, sk, sc))
    return out


def fits(cls, stored):
    return cls == stored or (stored == "STRING" and cls != "RECORD")


def status_of(cells, schema):
    """Conformance status and detail of present cells against {(parent, name): type}."""
    by_parent = {}
    for p, n, _ in cells:
        by_parent.setdefault(p, []).append(n)
    stored_by_parent = {}
    for p, n in schema:
        stored_by_parent.setdefault(p, []).append(n)
    classes = {(p, n): c for p, n, c in cells}
    bad, mis, unk = [], [], []
    for p, n, c in cells:
        path = n if p is None else f"{p}.{n}"
        low = n.lower()
        if (
            not SAFE.fullmatch(n)
            or any(o != n and o.lower() == low for o in by_parent[p])
            or any(s != n and s.lower() == low for s in stored_by_parent.get(p, []))
        ):
            bad.append(path)
        if p is None:
            st = schema.get((None, n))
            if st is None:
                unk.append(path)
            elif not fits(c, st):
                mis.append(path)
        elif schema.get((None, p)) == "RECORD" and classes.get((None, p)) == "RECORD":
            st = schema.get((p, n))
            if st is None:
                unk.append(path)
            elif not fits(c, st):
                mis.append(path)
    if bad:
        return "INVALID_NAME", min(bad)
    if mis:
        return "TYPE_MISMATCH", min(mis)
    if unk:
        return "UNKNOWN_FIELD", min(unk)
    return "FITS", None


def infer(messages):
    """{(parent, name): (type, n_rows)} from [(publish_ts, message_id, cells)]."""
    seen = {}
    for ts, mid, cells in messages:
        for p, n, c in cells:
            classes, first, first_cls, count = seen.get((p, n), (set(), None, None, 0))
            if first is None or (ts, mid) < first:
                first, first_cls = (ts, mid), c
            seen[(p, n)] = (classes | {c}, first, first_cls, count + 1)

    def rule(classes):
        return next(iter(classes)) if len(classes) == 1 else "STRING"

    types = {}
    for key, (classes, _, first_cls, count) in seen.items():
        if "RECORD" in classes:
            scalars = classes - {"RECORD"}
            t = "RECORD" if (not scalars or first_cls == "RECORD") else rule(scalars)
        else:
            t = rule(classes)
        types[key] = (t, count)
    return {k: v for k, v in types.items() if k[0] is None or types.get((None, k[0]), ("",))[0] == "RECORD"}


def normalize(t):
    return {"s": "STRING", "n": "FLOAT"}.get(t, t)


class Model:
    """All per-message facts for a list of envelope rows and field-table rows."""

    def __init__(self, envelopes, fields):
        self.messages = {}
        for r in envelopes:
            self.messages.setdefault(r["message_id"], r)
        self.fields = fields
        self.table_names = sorted({f["table_name"] for f in fields})
        self.schemas = {}
        self.versions = {}
        for f in fields:
            self.schemas.setdefault(f["table_name"], {})[(f["parent"], f["field_name"])] = normalize(f["field_type"])
            self.versions[f["table_name"]] = max(self.versions.get(f["table_name"], 0), f["version"])
        self.facts = {}
        for mid, r in self.messages.items():
            et = event_type_of(r["attributes"])
            text = bytes(r["payload"]).decode("utf-8", "replace")
            obj = parse_object(text)
            self.facts[mid] = {
                "event_type": et,
                "type_error": type_error(et, self.table_names),
                "text": text,
                "obj": obj,
                "cells": present_cells(obj) if obj is not None else None,
                "publish_ts": r["publish_ts"],
            }

    def usable(self):
        for mid, f in self.facts.items():
            if f["type_error"] is None and f["obj"] is not None:
                yield mid, f

    def conformance(self):
        out = {}
        for mid, f in self.usable():
            schema = self.schemas.get(f["event_type"])
            if schema:
                out[mid] = status_of(f["cells"], schema)
        return out

    def merged(self):
        """{table: {(parent, name): (type, version)}} after widening."""
        conf = self.conformance()
        drift_by_type, new_by_type = {}, {}
        for mid, f in self.usable():
            et = f["event_type"]
            row = (f["publish_ts"], mid, f["cells"])
            if et in self.schemas:
                if conf[mid][0] == "UNKNOWN_FIELD":
                    drift_by_type.setdefault(et, []).append(row)
            else:
                if status_of(f["cells"], {})[0] != "INVALID_NAME":
                    new_by_type.setdefault(et, []).append(row)
        merged = {t: {k: (v, None) for k, v in s.items()} for t, s in self.schemas.items()}
        for et, rows in drift_by_type.items():
            schema = self.schemas[et]
            inferred = infer(rows)
            version = self.versions[et] + 1
            for (p, n), (t, _) in inferred.items():
                if (p, n) in schema:
                    continue
                if p is None or schema.get((None, p)) == "RECORD" or (
                    (None, p) not in schema and inferred.get((None, p), ("",))[0] == "RECORD"
                ):
                    merged[et][(p, n)] = (t, version)
        for et, rows in new_by_type.items():
            merged[et] = {k: (t, 1) for k, (t, _) in infer(rows).items()}
        return merged

    def ingest(self):
        """{message_id: (event_type, destination, error_code)}."""
        merged = {t: {k: v[0] for k, v in s.items()} for t, s in self.merged().items()}
        out = {}
        for mid, f in self.facts.items():
            err = f["type_error"]
            if err is None and f["obj"] is None:
                err = "INVALID_JSON"
            if err is None:
                schema = merged.get(f["event_type"], {})
                status, _ = status_of(f["cells"], schema)
                if status in ("INVALID_NAME", "TYPE_MISMATCH"):
                    err = status
            out[mid] = (f["event_type"], "dead_letters" if err else f["event_type"], err)
        return out


def widen(schema, drifted_rows):
    """Schema plus the fields ``drifted_rows`` add (new fields, records and subfields of records)."""
    inferred = {k: t for k, (t, _) in infer(drifted_rows).items()}
    out = dict(schema)
    for (p, n), t in inferred.items():
        if (p, n) in schema:
            continue
        if p is None or schema.get((None, p)) == "RECORD" or ((None, p) not in schema and inferred.get((None, p)) == "RECORD"):
            out[(p, n)] = t
    return out


def staged_run(model):
    """{message_id: (hour, event_type, destination, error_code)} for hourly batches in publish order."""
    out, by_type = {}, {}
    for mid, f in model.facts.items():
        hour = f["publish_ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        err = f["type_error"] or (None if f["obj"] is not None else "INVALID_JSON")
        if err:
            out[mid] = (hour, f["event_type"], "dead_letters", err)
        else:
            by_type.setdefault(f["event_type"], []).append((hour, f["publish_ts"], mid, f["cells"]))
    for et, rows in by_type.items():
        schema = dict(model.schemas[et]) if et in model.schemas else None
        hours = {}
        for r in rows:
            hours.setdefault(r[0], []).append(r)
        for h in sorted(hours):
            batch = hours[h]
            if schema is None:
                usable = [(ts, mid, c) for _, ts, mid, c in batch if status_of(c, {})[0] != "INVALID_NAME"]
                created = infer(usable)
                if created:
                    schema = {k: t for k, (t, _) in created.items()}
            staged = []
            for _, ts, mid, c in batch:
                st, _ = status_of(c, schema or {})
                if st in ("INVALID_NAME", "TYPE_MISMATCH"):
                    out[mid] = (h, et, "dead_letters", st)
                elif st == "UNKNOWN_FIELD" and schema is not None:
                    out[mid] = (h, et, et + "_temp", None)
                    staged.append((ts, mid, c))
                else:
                    out[mid] = (h, et, et, None)
            if staged:
                schema = widen(schema, staged)
    return out
