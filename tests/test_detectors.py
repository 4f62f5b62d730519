"""Detector semantics on small hand-built tables, one case per rule."""

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from concord.operators import detect, keys
from concord.sources.tables import CUSTOMER_SCHEMA

DEFAULT = {
    "name": "Ann",
    "email": "ann@example.com",
    "city": "Oslo",
    "status": "ACTIVE",
    "updated_at": "2024-01-01 00:00:00",
}

# (case, key, rows in A, rows in B, expected findings); each row is a set of overrides.
CASES = [
    ("E01", "K01", [{}], [{}], []),
    ("E02", "K02", [{}], [], ["MISSING_IN_B"]),
    ("E03", "K03", [], [{}], ["MISSING_IN_A"]),
    ("E04", "K04", [{}, {}], [], ["DUP:A:2"]),
    ("E05", "K05", [{}], [{}, {"city": "Rome"}], ["DUP:B:2"]),
    ("E06", "K06", [{}, {}, {}], [{}, {}], ["DUP:A:3", "DUP:B:2"]),
    ("E07", "K07", [{}, {"email": "bad"}], [{"city": "Rome"}], ["DUP:A:2", "BAD:A:malformed_email"]),
    ("E08", "K08", [{"email": "bad"}], [], ["MISSING_IN_B", "BAD:A:malformed_email"]),
    ("E09", "K09", [{}], [{"status": "active", "city": "Rome"}], ["BAD:B:invalid_status"]),
    (
        "E10",
        None,
        [{}, {}],
        [{"email": None}],
        ["BAD:A:missing_customer_id", "BAD:A:missing_customer_id", "BAD:B:missing_customer_id"],
    ),
    ("E11", "", [{}], [{"city": "Rome"}], ["BAD:A:missing_customer_id", "BAD:B:missing_customer_id"]),
    ("E12", "  ", [], [{}, {}], ["BAD:B:missing_customer_id", "BAD:B:missing_customer_id"]),
    ("E13", "\t", [{}], [], ["MISSING_IN_B"]),
    ("E14", "K14", [{}], [{"customer_id": "K14 "}], ["MISSING_IN_B", "MISSING_IN_A"]),
    ("E15", "K15", [{}], [{"customer_id": "k15"}], ["MISSING_IN_B", "MISSING_IN_A"]),
    ("E16", "K16", [{"name": None}], [{}], ["DIFF:name"]),
    ("E17", "K17", [{"updated_at": None}], [{"updated_at": None}], []),
    ("E18", "K18", [{"city": None}], [{"city": ""}], ["DIFF:city"]),
    (
        "E19",
        "K19",
        [{}],
        [{"name": "Sam", "email": "sam@example.com", "city": "Rome", "status": "INACTIVE", "updated_at": None}],
        ["DIFF:city", "DIFF:email", "DIFF:name", "DIFF:status", "DIFF:updated_at"],
    ),
    ("E20", "K20", [{"email": None, "status": "X"}], [{}], ["BAD:A:missing_email"]),
    ("E21", "K21", [{"email": " "}], [{"email": "\t"}], ["BAD:A:missing_email", "BAD:B:malformed_email"]),
    (
        "E22",
        "K22",
        [{"email": "x@z", "status": None}],
        [{"email": "x@@z.io"}],
        ["BAD:A:malformed_email", "BAD:B:malformed_email"],
    ),
    ("E23", "K23", [{"status": None}], [{"status": "ACTIVE "}], ["BAD:A:invalid_status", "BAD:B:invalid_status"]),
    (
        "E24",
        "K24",
        [{"email": "x@z.io\n"}],
        [{"email": "x y@z.io"}],
        ["BAD:A:malformed_email", "BAD:B:malformed_email"],
    ),
    ("E25", "K25", [{}], [{"updated_at": "2024-01-01 00:00:00.000001"}], ["DIFF:updated_at"]),
    ("E26", "\u00a0", [], [{}], ["MISSING_IN_A"]),
    ("E27", "K27", [{}], [{"email": "Ann@example.com", "city": "Oslo "}], ["DIFF:city", "DIFF:email"]),
    ("E28", "K28", [{"email": "x@..."}], [{"email": "x@..."}], []),
    ("E29", "K29", [], [], []),
]


def _ts(v):
    if v is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in v else "%Y-%m-%d %H:%M:%S"
    return datetime.datetime.strptime(v, fmt)


def _rows(side_index):
    out, next_id = [], 1
    for case, key, rows_a, rows_b, _ in CASES:
        for over in (rows_a, rows_b)[side_index]:
            r = dict(DEFAULT, customer_id=key)
            r.update(over)
            out.append(
                (next_id, r["customer_id"], r["name"], r["email"], r["city"], r["status"], _ts(r["updated_at"]))
            )
            next_id += 1
    return out


@pytest.fixture(scope="module")
def tables(spark):
    a = spark.createDataFrame(_rows(0), CUSTOMER_SCHEMA)
    b = spark.createDataFrame(_rows(1), CUSTOMER_SCHEMA)
    return a, b


def _code(r):
    t = r["issue_type"]
    if t == "DUPLICATE":
        return r["customer_id"], f"DUP:{r['source_system']}:{r['details'].split('=')[1]}"
    if t == "FIELD_MISMATCH":
        return r["customer_id"], f"DIFF:{r['field']}"
    if t == "INVALID_RECORD":
        return r["customer_id"], f"BAD:{r['source_system']}:{r['details']}"
    return r["customer_id"], t


def _case_keys():
    return {case: key for case, key, *_ in CASES}


def test_every_edge_case(tables):
    a, b = tables
    found = collections.Counter(_code(r) for r in detect.reconcile(a, b).collect())
    want = collections.Counter()
    for case, key, _, _, expected in CASES:
        for e in expected:
            # E14/E15: the B row carries its own key.
            k = key
            if case in ("E14", "E15") and e == "MISSING_IN_A":
                k = {"E14": "K14 ", "E15": "k15"}[case]
            want[(k, e)] += 1
    assert found == want


def test_fused_plan_equals_union_of_detectors(tables):
    a, b = tables
    fused = collections.Counter(tuple(r) for r in detect.reconcile(a, b).collect())
    union = collections.Counter(tuple(r) for r in detect.reconcile_by_detectors(a, b).collect())
    assert fused == union


def test_swapping_systems_mirrors_findings(tables):
    a, b = tables
    swap_type = {"MISSING_IN_A": "MISSING_IN_B", "MISSING_IN_B": "MISSING_IN_A"}
    swap_side = {"A": "B", "B": "A", None: None}
    forward = collections.Counter(tuple(r) for r in detect.reconcile(a, b).collect())
    mirrored = collections.Counter(
        (swap_type.get(r[0], r[0]), r[1], swap_side[r[2]], r[3], r[5], r[4], r[6])
        for r in detect.reconcile(b, a).collect()
    )
    assert forward == mirrored


def test_partitioning_and_order_change_nothing(tables):
    a, b = tables
    base = collections.Counter(tuple(r) for r in detect.reconcile(a, b).collect())
    shuffled = detect.reconcile(a.repartition(7).orderBy(F.rand(3)), b.repartition(3).orderBy(F.rand(5)))
    assert collections.Counter(tuple(r) for r in shuffled.collect()) == base


def test_timestamps_render_without_trailing_zeros(tables):
    a, b = tables
    rows = detect.field_mismatches(a, b).where("customer_id = 'K25'").collect()
    assert [(r.value_in_a, r.value_in_b) for r in rows] == [("2024-01-01 00:00:00", "2024-01-01 00:00:00.000001")]


def test_null_differs_from_empty(tables):
    a, b = tables
    rows = detect.field_mismatches(a, b).where("customer_id = 'K18'").collect()
    assert [(r.field, r.value_in_a, r.value_in_b) for r in rows] == [("city", None, "")]


def test_duplicate_order(tables):
    a, b = tables
    rows = detect.duplicates(a, b, ordered=True).collect()
    got = [(r.customer_id, r.source_system) for r in rows]
    assert got == sorted(got)


def test_invalid_order_puts_null_keys_last(tables):
    a, b = tables
    rows = detect.invalid_records(a, b, ordered=True).collect()
    for side in ("A", "B"):
        ks = [r.customer_id for r in rows if r.source_system == side]
        non_null = [k for k in ks if k is not None]
        assert ks[: len(non_null)] == sorted(non_null)
        assert all(k is None for k in ks[len(non_null):])
    assert [r.source_system for r in rows] == sorted(r.source_system for r in rows)


def test_missing_and_mismatch_order(tables):
    a, b = tables
    ks = [r.customer_id for r in detect.missing(a, b, ordered=True).collect()]
    assert ks == sorted(ks)
    mm = [(r.customer_id, r.field) for r in detect.field_mismatches(a, b, ordered=True).collect()]
    assert mm == sorted(mm)


def test_comparable_pairs_need_valid_unique_rows(tables):
    a, b = tables
    got = {r.customer_id for r in keys.comparable_pairs(a, b).collect()}
    assert "K09" not in got and "K05" not in got and "K07" not in got
    assert {"K01", "K16", "K17", "K18", "K19", "K25", "K27", "K28"} <= got


def test_invalid_records_plan_has_no_shuffle_and_no_python(tables):
    a, b = tables
    plan = detect.invalid_records(a, b)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_fused_plan_has_one_shuffle(spark, data_dir):
    from concord.sources.tables import both_systems

    a, b = both_systems(spark, f"{data_dir}/sf0.001")
    plan = detect.reconcile(a, b)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_tables_identical_and_diff(spark, tables):
    a, b = tables
    assert detect.tables_identical(a, a.orderBy(F.rand(1))).first().identical is True
    assert detect.tables_identical(a, b).first().identical is False
    assert detect.table_diff(a, a.drop("id").withColumn("id", F.lit(0))).count() == 0
    doubled = a.unionByName(a.limit(1))
    diff = detect.table_diff(a, doubled).collect()
    assert len(diff) == 1 and diff[0].count_in_a == 1 and diff[0].count_in_b == 2


def test_composite_keys_for_duplicates_and_missing(spark):
    from concord.functions.rules import Spec

    spec = Spec(keys=("order_key", "line"), compare=(), rules=())
    # Made-up line items: (1, 1) twice in A, (2, 1) only in A, (3, 1) only in B, a null part is unusable.
    a = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (None, 1), (4, 1)], "order_key BIGINT, line INT")
    b = spark.createDataFrame([(3, 1), (4, 1), (1, 1)], "order_key BIGINT, line INT")
    dups = {tuple(r) for r in detect.duplicates(a, b, spec).collect()}
    assert dups == {("DUPLICATE", "A", 1, 1, 2)}
    miss = {tuple(r) for r in detect.missing(a, b, spec).collect()}
    assert miss == {("MISSING_IN_B", 2, 1), ("MISSING_IN_A", 3, 1)}


def test_keyed_run_equals_customer_run(tables):
    from concord.functions.rules import CUSTOMER

    a, b = tables
    keyed = detect.reconcile_keyed(a, b, CUSTOMER).select(*detect.ISSUE_COLUMNS)
    assert collections.Counter(tuple(r) for r in keyed.collect()) == collections.Counter(
        tuple(r) for r in detect.reconcile(a, b).collect()
    )


def test_keyed_run_on_a_composite_key(spark):
    from concord.functions.rules import Rule, Spec

    spec = Spec(
        keys=("order_key", "line"),
        compare=("qty",),
        rules=(Rule("qty", "negative_qty", lambda: F.coalesce(F.col("qty") < 0, F.lit(False))),),
    )
    # Made-up line items: a mismatch, a duplicate, a missing line, a null key part and a negative quantity.
    a = spark.createDataFrame(
        [(1, 1, 5.0), (1, 2, 1.0), (1, 2, 1.0), (2, 1, 3.0), (None, 1, 1.0), (3, 1, -1.0)],
        "order_key BIGINT, line INT, qty DOUBLE",
    )
    b = spark.createDataFrame([(1, 1, 6.0), (1, 2, 1.0), (3, 1, -1.0)], "order_key BIGINT, line INT, qty DOUBLE")
    got = collections.Counter(tuple(r) for r in detect.reconcile_keyed(a, b, spec).collect())
    assert got == collections.Counter(
        {
            (1, 1, "FIELD_MISMATCH", None, "qty", "5.0", "6.0", None): 1,
            (1, 2, "DUPLICATE", "A", None, None, None, "record_count=2"): 1,
            (2, 1, "MISSING_IN_B", None, None, None, None, None): 1,
            (3, 1, "INVALID_RECORD", "A", "qty", None, None, "negative_qty"): 1,
            (3, 1, "INVALID_RECORD", "B", "qty", None, None, "negative_qty"): 1,
        }
    )


def test_key_jobs_read_only_the_key_with_the_filter_pushed(spark, data_dir):
    import re

    from concord.sources.tables import both_systems

    a, b = both_systems(spark, f"{data_dir}/sf0.001")
    for df in (detect.missing(a, b), detect.duplicates(a, b)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)) == {"struct<customer_id:string>"}
        assert "IsNotNull(customer_id)" in plan


def test_empty_systems(spark, tables):
    from concord.operators import profile

    a, _ = tables
    empty = spark.createDataFrame([], CUSTOMER_SCHEMA)
    counts = {r.source_system: r.record_count for r in profile.record_counts(a, empty).collect()}
    assert counts["B"] == 0 and counts["A"] == a.count()
    card = {r.source_system: r for r in profile.data_quality_scorecard(empty, empty).collect()}
    assert set(card) == {"A", "B"} and all(v == 0 for r in card.values() for v in tuple(r)[1:])
    complete = profile.field_completeness(empty, empty).collect()
    assert len(complete) == 12 and all(r.rows == 0 and r.nulls == 0 and r.blanks == 0 for r in complete)
    assert detect.reconcile(empty, empty).count() == 0
    assert detect.tables_identical(empty, empty).first().identical is True
    only_a = collections.Counter(r.issue_type for r in detect.reconcile(a, empty).collect())
    assert "MISSING_IN_A" not in only_a and only_a["MISSING_IN_B"] > 0
