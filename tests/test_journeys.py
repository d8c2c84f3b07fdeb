"""Last touches, paths, properties, survival and paid periods on invented rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest

from tidemark.operators import activity, attribution, changes, paid_usage, paths
from tidemark.plans import reports
from tidemark.sources import tables

START = dt.datetime(2024, 3, 1, 23, 0)
EVENTS = "event_id long, user_id long, event_time timestamp_ntz, event_name string, platform string"


def log(seed: int, n: int, names: list[str], spread_minutes: int):
    """Events of three users and an anonymous one, with many ties and gaps of exactly 30 minutes."""
    pick = random.Random(seed)
    return [
        (i, pick.choice([0, 1, 2, None]), START + dt.timedelta(minutes=10 * pick.randrange(spread_minutes // 10)), pick.choice(names), pick.choice(["ios", "web", None]))
        for i in range(n)
    ]


@pytest.mark.parametrize("split_seconds", [600, 3600, 10**9])
def test_last_touch_looks_back_across_buckets(spark, split_seconds):
    rows = log(1, 300, ["purchase", "page_view", "page_view ", "click"], 3 * 24 * 60)
    found = attribution.last_touch(spark.createDataFrame(rows, EVENTS), within_hours=5, split_seconds=split_seconds).collect()
    expected = []
    for i, user, time, name, platform in rows:
        if name == "purchase":
            views = [(t, j, p) for j, u, t, n, p in rows if n == "page_view" and u == user is not None and dt.timedelta() <= time - t <= dt.timedelta(hours=5)]
            latest = max(views, default=(None, None, None), key=lambda v: v[:2])
            expected.append((i, user, time, platform, latest[0], latest[2]))
    assert sorted(map(tuple, found)) == expected and any(e[4] for e in expected)


@pytest.mark.parametrize("split_seconds", [600, 3600, 10**9])
def test_paths_cross_buckets_and_midnight_but_no_pause(spark, split_seconds):
    rows = log(2, 400, ["a", "B ", "b", "c"], 36 * 60)
    triples = paths.event_triples(spark.createDataFrame(rows + rows[:50], EVENTS), split_seconds=split_seconds)
    expected: Counter = Counter()
    for user in (0, 1, 2):
        own = sorted({(t, n.strip().lower()) for _, u, t, n, _ in rows if u == user})
        for x, y, z in zip(own, own[1:], own[2:]):
            if max(y[0] - x[0], z[0] - y[0]) < dt.timedelta(minutes=30):
                expected[user, x[1], y[1], z[1]] += 1
    assert Counter(map(tuple, triples.collect())) == expected
    ranked = paths.frequent_paths(triples, top=3).collect()
    totals = Counter()
    for (_, *path), n in expected.items():
        totals[tuple(path)] += n
    for r in ranked:
        path = tuple(r[:3])
        assert r.paths == totals[path] and r.users == sum(k[1:] == path for k in expected)
        assert r.rank == 1 + sum(n > r.paths for n in totals.values()) <= 3


def members(text: str):
    """Types by key, or None if the text isn't one valid object without repeated keys."""

    def once(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError
        return dict(pairs)

    def no_constant(_):
        raise ValueError

    try:
        value = json.loads(text, object_pairs_hook=once, parse_constant=no_constant)
    except ValueError:
        return None
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    return [(k, kinds[type(v)]) for k, v in sorted(value.items())] if isinstance(value, dict) else None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_properties_profile_matches_plain_python(spark, folder, request):
    base = request.getfixturevalue(folder)
    first: dict = {}
    for r in tables.app_events(spark, base).where("event_date = to_date(event_time) and year(event_date) between 2022 and 2024").collect():
        if r.event_id not in first or r.received_at < first[r.event_id].received_at:
            first[r.event_id] = r
    counts, totals, keys = Counter(), Counter(), {}
    for r in first.values():
        name = r.event_name.strip(" ").lower()
        totals[name] += 1
        found = [] if r.properties is None else members(r.properties)
        for key, kind in [(None, "broken")] if found is None else found:
            counts[name, key, kind] += 1
            if key is not None:
                keys.setdefault((name, key), Counter())[kind] += 1
    for (name, key), kinds in keys.items():
        if missing := totals[name] - sum(kinds.values()):
            counts[name, key, "missing"] = missing
    got = reports.event_properties_profile(spark, base).collect()
    assert {(r.event_name, r.key, r.type): r.events for r in got} == dict(counts) and len(got) == len(counts)
    assert all(r.share == pytest.approx(r.events / totals[r.event_name]) for r in got)


def test_rollup_counts_a_user_of_two_platforms_once_in_subtotals(spark):
    day = dt.date(2024, 5, 6)
    rows = [(1, day, "click", "web"), (1, day, "click", "ios"), (1, day, "click", None), (2, day, "click", "web"), (3, day, "x", "web"), (None, day, "click", "web")]
    events = spark.createDataFrame(rows, "user_id long, event_date date, event_name string, platform string")
    users = spark.createDataFrame([(1, "SE", "pro")], "user_id long, country string, plan string")
    got = activity.active_users_rollup(events, users, targets=["click"]).collect()
    found = {(r.platform, r.country, r.plan, r.all_platforms, r.all_countries, r.all_plans): r.users for r in got}
    assert found[None, None, None, True, True, True] == 2
    assert found["web", None, None, False, True, True] == 2 and found[None, None, None, False, True, True] == 1
    assert found[None, "SE", None, True, False, True] == 1 and found[None, None, None, True, False, False] == 1
    assert len(found) == len(got) == 3 + 1 + 2 * 3 + 3 * 4  # by what is kept: platform, nothing, attributes, and both


def test_paid_periods_join_until_the_balance_is_gone(spark):
    # made-up subscriptions: a change within a day, a gap, an expansion that doesn't split the period
    moves = [(1, 7, "2024-01-10", 5), (2, 7, "2024-02-01", 5), (3, 7, "2024-03-01", -10), (4, 7, "2024-03-01", 10), (5, 7, "2024-04-01", -10), (6, 7, "2024-06-01", 1), (6, 7, "2024-06-01", 1), (7, 8, "2025-02-01", 9)]
    ledger = spark.createDataFrame([(i, s, dt.date.fromisoformat(d), a) for i, s, d, a in moves], "activity_id long, subscriber_id long, activity_date date, activity_arr_movement int")
    days = [("2024-01-09", 1.0), ("2024-01-10", 2.0), ("2024-03-31", 4.0), ("2024-04-01", 8.0), ("2024-03-31", 0.5)]
    sessions = spark.createDataFrame([(7, dt.date.fromisoformat(d), m) for d, m in days], "user_id long, date date, session_length double")
    got = paid_usage.paying_user_engagement(sessions, ledger, "2024-12-31").orderBy("paid_from").collect()
    assert [(str(r.paid_from), str(r.paid_until), r.active_days, float(r.minutes)) for r in got] == [("2024-01-10", "2024-03-31", 2, 6.5), ("2024-06-01", "2024-12-31", 0, 0.0)]


def test_changes_between_versions_of_a_table(spark):
    pick = random.Random(4)

    def version():
        return {pick.choice([None, *range(300)]): (pick.choice([None, "", "a"]), pick.randrange(2)) for _ in range(200)}

    old, new = version(), version()
    new |= {k: v for k, v in old.items() if k is None or k % 3}
    tables_ = [spark.createDataFrame([(k, *v) for k, v in rows.items()], "k long, a string, b int") for rows in (old, new)]
    for (before, after), dfs in (((old, new), tables_), ((new, old), tables_[::-1]), ((old, old), tables_[:1] * 2)):
        expected = {}
        for k in before.keys() | after.keys():
            if before.get(k) != after.get(k):
                x, y = (side.get(k, (None, None)) for side in (before, after))
                expected[k] = ("added" if k not in before else "removed" if k not in after else "changed", x[0], y[0], x[1], y[1])
        assert {r.k: tuple(r)[1:] for r in changes.version_changes(*dfs, ["k"]).collect()} == expected
    bags = [[pick.choice([(None, 1), (1, None), (2, 2)]) for _ in range(n)] for n in (9, 12)]
    got = changes.row_changes(*[spark.createDataFrame(b, "x int, y int") for b in bags]).collect()
    assert {tuple(r) for r in got} == {(*r, *(b.count(r) for b in bags)) for r in set(bags[0] + bags[1]) if bags[0].count(r) != bags[1].count(r)}
