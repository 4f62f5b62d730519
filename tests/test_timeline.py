"""Histories and finding periods against rebuilding both systems at every moment of change."""

import collections
import datetime
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from concord.functions.rules import CUSTOMER_COLUMNS
from concord.operators import timeline
from concord.sources.tables import CUSTOMER_SCHEMA, UPDATES_SCHEMA, both_systems, read_table
from test_properties import CITIES, EMAILS, KEYS, STATUSES, TIMES, model

MOMENTS = [datetime.datetime(2026, 8, day, hour, 0, 0, micro) for day in (1, 2, 4) for hour, micro in ((0, 0), (9, 1), (23, 999999))]
GOOD = ["a@b.io", "c@d.io"]
NAMES = ["K1", "K2", "K3", "K4", "K5", "K6"]

# Few values, so that keys meet, values return and several changes share a moment. All made up.
record = st.tuples(st.sampled_from(["Ann", None]), st.sampled_from(GOOD * 3 + EMAILS), st.sampled_from(CITIES), st.sampled_from(["ACTIVE"] * 6 + STATUSES), st.sampled_from(TIMES))
starting = st.lists(st.tuples(st.sampled_from(NAMES * 2 + KEYS), record).map(lambda r: (r[0], *r[1])), max_size=20)
change = st.tuples(
    st.sampled_from(["A", "B"] * 5 + ["a", None]), st.sampled_from(["UPSERT"] * 4 + ["DELETE"] * 2 + ["MERGE", None]),
    st.sampled_from(NAMES * 3 + [k for k in KEYS if k is not None]), record, st.sampled_from(MOMENTS), st.integers(0, 3),
)


def feed_rows(changes):
    """Rows of the feed in the order given; some arrive twice."""
    rows = []
    for k, (system, op, key, values, at, copies) in enumerate(changes):
        row = (100 + k, system, op, key, *(values if op == "UPSERT" else (None,) * 5), at, at)
        rows += [row] * (2 if copies == 0 else 1)
    return rows


def at_moment(a, b, feed, moment):
    """Both systems after the changes up to `moment`."""
    state = {"A": list(a), "B": list(b)}
    last = {}
    for row in feed:
        if row[1] in state and row[2] in ("UPSERT", "DELETE") and row[9] <= moment:
            last[row[1], row[3]] = max(last.get((row[1], row[3]), (MOMENTS[0], -1, None)), (row[9], row[0], row), key=lambda c: c[:2])
    for (system, key), (_, _, row) in last.items():
        state[system] = [r for r in state[system] if r[0] != key] + ([row[3:9]] if row[2] == "UPSERT" else [])
    return state["A"], state["B"]


def frames(spark, a, b, feed):
    numbered = [spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], CUSTOMER_SCHEMA) for rows in (a, b)]
    return *numbered, spark.createDataFrame(feed[::-1], UPDATES_SCHEMA)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.generate])
@given(a=starting, b=starting, changes=st.lists(change, min_size=20, max_size=60))
def test_periods_equal_a_full_run_at_every_change(spark, a, b, changes):
    feed = feed_rows(changes)
    moments = sorted({row[9] for row in feed})
    want, open_ = [], {f: None for f in model(a, b)}
    for moment in moments:
        now = set(model(*at_moment(a, b, feed, moment)))
        want += [(*f, since, moment) for f, since in open_.items() if f not in now]
        open_ = {f: open_.get(f, moment) for f in now}
    want += [(*f, since, None) for f, since in open_.items()]
    got = timeline.finding_periods(*frames(spark, a, b, feed)).collect()
    assert collections.Counter(tuple(r) for r in got) == collections.Counter(want)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.generate])
@given(a=starting, b=starting, changes=st.lists(change, min_size=20, max_size=60))
def test_history_and_daily_findings_equal_past_states(spark, a, b, changes):
    feed = feed_rows(changes)
    data = frames(spark, a, b, feed)
    history = timeline.customer_history(*data).collect()
    for moment in [datetime.datetime(2026, 7, 1), *MOMENTS]:
        alive = [r for r in history if (r.valid_from is None or r.valid_from <= moment) and (r.valid_to is None or r.valid_to > moment)]
        state = at_moment(a, b, feed, moment)
        want = collections.Counter((side, *r) for side, rows in zip("AB", state) for r in rows)
        assert collections.Counter(tuple(r)[:7] for r in alive) == want
    days = [datetime.date(2026, 8, d) for d in (1, 2, 3, 4)]
    found = timeline.on_days(timeline.findings_by_day(*data), days).collect()
    for day in days:
        end = datetime.datetime.combine(day, datetime.time.max)
        assert collections.Counter(tuple(r)[:7] for r in found if r.day == day) == model(*at_moment(a, b, feed, end))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_of_whole_tables(spark, data_dir, folder):
    """Periods neither overlap nor touch, and those open now are the findings of the last state."""
    a, b = both_systems(spark, f"{data_dir}/{folder}")
    updates = read_table(spark, f"{data_dir}/{folder}", "customer_updates")
    periods = collections.defaultdict(list)
    for row in timeline.finding_periods(a, b, updates).collect():
        periods[tuple(row)[:7]].append((row.opened_at or datetime.datetime.min, row.closed_at or datetime.datetime.max))
    for spans in periods.values():
        spans.sort()
        assert all(start < end for start, end in spans) and all(x[1] < y[0] for x, y in zip(spans, spans[1:]))
    feed = [tuple(r) for r in updates.collect()]
    rows = [[tuple(r) for r in side.select(*CUSTOMER_COLUMNS).collect()] for side in (a, b)]
    for moment in sorted(r[9] for r in feed)[:: max(1, len(feed) // 5)]:
        holding = {f for f, spans in periods.items() if any(s <= moment < e for s, e in spans)}
        assert holding == set(model(*at_moment(*rows, feed, moment)))


def test_periods_shuffle_each_table_once(spark, data_dir):
    """Snapshots are dealt by key and changes by key and day; what follows uses that, apart from one shuffle of the periods."""
    a, b = both_systems(spark, f"{data_dir}/sf0.001")
    updates = read_table(spark, f"{data_dir}/sf0.001", "customer_updates")
    plan = timeline.finding_periods(a, b, updates)._jdf.queryExecution().executedPlan().toString()
    dealt = {re.sub(r"#\d+L?", "", x) for x in re.findall(r"Exchange (hashpartitioning\(.*?\), \w+)", plan)}
    assert len(dealt) == 4, dealt  # starting states, days of a key (also of the feed), last states of days, periods


def test_next_times_with_and_without_days(spark):
    """Made-up rows: null keys are equal, several times fall on one day, and one key has a null time."""
    at = lambda day, hour: datetime.datetime(2026, 8, day, hour)
    times = {None: [at(1, 1), at(1, 2), at(1, 3), at(4, 0)], "x": [None, at(2, 5), at(3, 1), at(3, 2)], "y": [at(2, 2)]}
    rows = [(k, t, None if t is None else t.date()) for k, ts in times.items() for t in ts]
    frame = spark.createDataFrame(rows, "k string, at timestamp_ntz, day date")
    want = {(k, t, after) for k, ts in times.items() for t, after in zip(ts, [*ts[1:], None])}
    for day in (None, "day"):
        got = timeline.with_next(frame, ["k"], "at", "after", day=day).select("k", "at", "after").collect()
        assert len(got) == len(rows) and {tuple(r) for r in got} == want
