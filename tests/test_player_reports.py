"""Player reports against plain Python over the same messages."""

import collections
import datetime as dt
import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from eventlake.operators.sessions import cut_sessions, latest_before
from eventlake.plans import message_reports, player_reports
from model import Model

START = dt.datetime(2026, 5, 4)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def played(request, data_root):
    """The tables' folder and its accepted messages with a player: (publish_ts, message_id, type, player, object)."""
    folder = f"{data_root}/{request.param}"
    model = Model(pq.read_table(f"{folder}/envelopes.parquet").to_pylist(), pq.read_table(f"{folder}/table_fields.parquet").to_pylist())
    rows = []
    for mid, (kind, _, error) in model.ingest().items():
        fact = model.facts[mid]
        player = fact["obj"].get("PlayerId") if error is None else None
        if isinstance(player, str) and player:
            rows.append((fact["publish_ts"].replace(tzinfo=None), mid, kind, player, fact["obj"]))
    return folder, sorted(rows, key=lambda row: row[:2])


def _sessions(rows, gap):
    """{(player, start): (end, events, types)} of rows (time, kind, player)."""
    of_player = collections.defaultdict(list)
    for at, kind, player in sorted(rows):
        sessions = of_player[player]
        if not sessions or (at - sessions[-1][-1][0]).total_seconds() > gap:
            sessions.append([])
        sessions[-1].append((at, kind))
    return {
        (player, found[0][0]): (found[-1][0], len(found), len({kind for _, kind in found}))
        for player, sessions in of_player.items() for found in sessions
    }


def _events(rows):
    """The earliest message of each event; re-sent ones share type and event id."""
    seen, out = set(), []
    for row in rows:
        event = row[4].get("EventId")
        key = (row[2], event) if isinstance(event, str) and event else row[1]
        if key not in seen:
            seen.add(key)
            out.append(row)
    return out


def test_sessions(spark, played):
    folder, rows = played
    found = player_reports.player_sessions(spark, folder).collect()
    expected = _sessions([(at, kind, player) for at, _, kind, player, _ in rows], 1800)
    assert {(r.player_id, r.session_start): (r.session_end, r.n_events, r.n_types) for r in found} == expected
    assert len(found) == len(expected)


def test_sessions_at_the_edges_of_slots(spark):
    """Made-up events around multiples of the gap, before 1970 too."""
    draw = random.Random(5)
    rows = []
    for at in range(600):
        near = dt.timedelta(seconds=10 * draw.randrange(-40, 40), microseconds=draw.choice([-1, 0, 1]))
        rows.append((dt.datetime(1970, 1, 1) + near, draw.choice("ab"), f"p{at % 12}"))
    found = cut_sessions(spark.createDataFrame(rows, "at timestamp, kind string, player string"), "player", "at", 10, "kind").collect()
    assert {(r.player, r.session_start): (r.session_end, r.n_events, r.n_types) for r in found} == _sessions(rows, 10)


def test_latest_before(spark):
    """Made-up events and marks with ties, nulls and keys without any."""
    draw = random.Random(6)

    def rows(count, keys):
        return [
            (draw.choice(keys), START + dt.timedelta(seconds=draw.randrange(200)), str(at), draw.choice(["x", "y", None])) for at in range(count)
        ]

    events, marks = rows(300, "abc"), rows(60, "abd")
    frames = [spark.createDataFrame(part, "key string, at timestamp, id string, value string") for part in (events, marks)]
    found = latest_before(frames[0].drop("value"), frames[1], "key", ("at", "id"), 20, "value").collect()
    assert len(found) == len(events)
    for row in found:
        near = [(at, name, value) for key, at, name, value in marks if key == row.key and 0 <= (row.at - at).total_seconds() <= 20]
        latest = max(near, key=lambda mark: mark[:2], default=None)
        assert (row.matched, row.value) == (latest is not None, latest and latest[2])


def test_retention(spark, played):
    folder, rows = played
    days = collections.defaultdict(set)
    for at, _, _, player, _ in rows:
        days[player].add(at.date())
    active = collections.Counter((min(seen), (day - min(seen)).days) for seen in days.values() for day in seen)
    found = {(r.cohort_day, r.day_number): (r.n_players, r.cohort_size) for r in player_reports.player_retention(spark, folder).collect()}
    assert found == {key: (count, active[key[0], 0]) for key, count in active.items()}


def test_funnel(spark, played):
    folder, rows = played
    steps = player_reports.PURCHASE_STEPS
    taken = collections.Counter()
    for _, _, kind, player, _ in rows:
        if taken[player] < len(steps) and kind == steps[taken[player]]:
            taken[player] += 1
    counts = [sum(count >= step for count in taken.values()) for step in (1, 2, 3)]
    expected = [(step, steps[step - 1], count, count / counts[0] if counts[0] else None) for step, count in enumerate(counts, 1)]
    assert sorted(map(tuple, player_reports.player_funnel(spark, folder).collect())) == expected


def test_daily_report(spark, played):
    folder, rows = played
    events, first = _events(rows), {}
    groups = collections.defaultdict(list)
    for at, _, kind, player, obj in events:
        first.setdefault(player, at.date())
        platform = obj.get("Platform")
        platform = platform.strip(" \t\n\x0b\x0c\r") if isinstance(platform, str) else ""
        platform = re.sub("[A-Z]", lambda letter: letter[0].lower(), platform) or None
        groups[at.date(), False, platform].append((kind, player))
        groups[at.date(), True, None].append((kind, player))
    expected = {}
    for key, found in groups.items():
        players = {player for _, player in found}
        kinds = collections.Counter(kind for kind, _ in found)
        new = sum(first[player] == key[0] for player in players)
        expected[key] = (len(players), new, kinds["match_end"], kinds["item_purchase"], kinds["client_crash"])
    assert {tuple(row)[:3]: tuple(row)[3:] for row in player_reports.daily_report(spark, folder).collect()} == expected


def test_ad_revenue(spark, played):
    folder, rows = played
    clicks, expected = {}, collections.defaultdict(list)
    purchases = {row[1] for row in _events(rows)}
    # Clicks come before purchases of the same time.
    for at, mid, kind, player, obj in sorted(rows, key=lambda row: (row[0], row[2] != "ad_click", row[1])):
        if kind == "ad_click":
            clicks[player] = (at, obj.get("Placement"))
        elif kind == "item_purchase" and mid in purchases:
            clicked, placement = clicks.get(player, (None, None))
            near = clicked is not None and (at - clicked).total_seconds() <= 86400
            key = (near, placement if near and isinstance(placement, str) else None, obj.get("Currency") if isinstance(obj.get("Currency"), str) else None)
            expected[key].append(obj.get("Amount"))
    found = {tuple(row)[:3]: (row.n_purchases, row.amount) for row in player_reports.ad_revenue(spark, folder).collect()}
    assert set(found) == set(expected)
    for key, amounts in expected.items():
        known = [float(amount) for amount in amounts if amount not in (None, {})]
        assert found[key] == (len(amounts), pytest.approx(sum(known)) if known else None)


def test_pseudonyms(spark, played):
    folder, _ = played

    def pseudonym(found):
        return b"anon_" + hashlib.sha256(b"share-1" + found[0]).hexdigest()[:16].encode()

    payloads = {row["message_id"]: row["payload"] for row in pq.read_table(f"{folder}/envelopes.parquet").to_pylist()}
    found = message_reports.pseudonymise_messages(spark, folder).collect()
    assert len(found) == len(payloads)
    for row in found:
        assert (bytes(row.payload), row.n_replaced) == re.subn(rb"plr_[0-9]+", pseudonym, payloads[row.message_id])
