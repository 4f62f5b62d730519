"""Property tests: the fused run equals a plain-Python model of the rules on random small tables."""

import collections
import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from concord.operators import detect
from concord.sources.tables import CUSTOMER_SCHEMA

EMAIL = re.compile(r"\A[^@ \t\n\x0b\f\r]+@[^@ \t\n\x0b\f\r]+\.[^@ \t\n\x0b\f\r]+\Z")
KEYS = ["K1", "K2", "k1", "K1 ", None, "", "  ", "\t", " "]
EMAILS = ["a@b.io", "A@b.io", "bad", "x@y", None, " ", "x y@z.io", "x@..."]
STATUSES = ["ACTIVE", "INACTIVE", "SUSPENDED", "active", None, "ACTIVE "]
CITIES = ["Oslo", "Rome", "", None, "Oslo "]
TIMES = [datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 1, 0, 0, 0, 500), None]

rows = st.lists(
    st.tuples(st.sampled_from(KEYS), st.sampled_from(["Ann", None]), st.sampled_from(EMAILS),
              st.sampled_from(CITIES), st.sampled_from(STATUSES), st.sampled_from(TIMES)),
    max_size=12,
)


def _blank(v):
    return v is None or v.strip(" ") == ""


def _violation(r):
    key, _, email, _, status, _ = r
    if _blank(key):
        return ("customer_id", "missing_customer_id")
    if _blank(email):
        return ("email", "missing_email")
    if not EMAIL.match(email):
        return ("email", "malformed_email")
    if status not in ("ACTIVE", "INACTIVE", "SUSPENDED"):
        return ("status", "invalid_status")
    return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return v.isoformat(sep=" ").rstrip("0").rstrip(".") if v.microsecond else v.isoformat(sep=" ")


def model(a, b):
    """The reconciliation rules, written out row by row."""
    out = collections.Counter()
    for side, rs in (("A", a), ("B", b)):
        for r in rs:
            v = _violation(r)
            if v:
                out[("INVALID_RECORD", r[0], side, v[0], None, None, v[1])] += 1
    by_key = collections.defaultdict(lambda: ([], []))
    for i, rs in enumerate((a, b)):
        for r in rs:
            if not _blank(r[0]):
                by_key[r[0]][i].append(r)
    fields = ["name", "email", "city", "status", "updated_at"]
    for key, (ra, rb) in by_key.items():
        for side, rs in (("A", ra), ("B", rb)):
            if len(rs) > 1:
                out[("DUPLICATE", key, side, None, None, None, f"record_count={len(rs)}")] += 1
        if len(ra) == 1 and not rb:
            out[("MISSING_IN_B", key, None, None, None, None, None)] += 1
        if len(rb) == 1 and not ra:
            out[("MISSING_IN_A", key, None, None, None, None, None)] += 1
        if len(ra) == 1 and len(rb) == 1 and _violation(ra[0]) is None and _violation(rb[0]) is None:
            for i, f in enumerate(fields, start=1):
                if ra[0][i] != rb[0][i]:
                    out[("FIELD_MISMATCH", key, None, f, _text(ra[0][i]), _text(rb[0][i]), None)] += 1
    return out


def _frame(spark, rs):
    return spark.createDataFrame([(i,) + r for i, r in enumerate(rs)], CUSTOMER_SCHEMA)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=rows, b=rows)
def test_fused_run_matches_rule_model(spark, a, b):
    fa, fb = _frame(spark, a), _frame(spark, b)
    got = collections.Counter(tuple(r) for r in detect.reconcile(fa, fb).collect())
    assert got == model(a, b)
    assert got == collections.Counter(tuple(r) for r in detect.reconcile_by_detectors(fa, fb).collect())


FEED_SCHEMA = (
    "change_id BIGINT, system STRING, op STRING, customer_id STRING, name STRING, email STRING, city STRING, "
    "status STRING, updated_at TIMESTAMP_NTZ, event_time TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
)
T0 = datetime.datetime(2026, 8, 1)

changes_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "a", None]),
        st.sampled_from(["UPSERT", "DELETE", "upsert", None]),
        st.sampled_from(["K1", "K2", "K3"]),
        st.sampled_from(["Ann", "Bo"]),
        st.integers(0, 3),
        st.booleans(),
    ),
    max_size=10,
)


def apply_model(base_a, base_b, feed):
    """Latest event_time wins per system and key (ties: greatest change_id); UPSERT keeps one row, DELETE none."""
    winners = {}
    for row in feed:
        cid, system, op, key, name, minute = row[0], row[1], row[2], row[3], row[4], row[9]
        if op not in ("UPSERT", "DELETE") or system not in ("A", "B"):
            continue
        rank = (minute, cid)
        if (system, key) not in winners or rank > winners[(system, key)][0]:
            winners[(system, key)] = (rank, op, name)
    out = collections.Counter()
    for system, rows_ in (("A", base_a), ("B", base_b)):
        for r in rows_:
            if (system, r[1]) not in winners:
                out[(system, r[1], r[2])] += 1
    for (system, key), (_, op, name) in winners.items():
        if op == "UPSERT":
            out[(system, key, name)] += 1
    return out
