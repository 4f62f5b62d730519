"""A planted cause of mismatches is found, and nothing where mismatches fall at random."""

import datetime
import random

from concord.operators.patterns import mismatch_patterns
from concord.sources.tables import CUSTOMER_SCHEMA


def test_a_planted_cause_is_found_and_chance_is_not(spark):
    # Made-up customers: B got another name for most of those in Oslo at x.io, and for a few elsewhere.
    pick, a, b, planted = random.Random(2), [], [], 0
    for k in range(6000):
        city, domain = pick.choice(["Oslo", "Rome", "Bonn", None]), pick.choice(["x.io", "Y.io", "z.io", "w.io"])
        cause = city == "Oslo" and domain == "x.io"
        planted += cause
        row = (k, f"K{k}", "Ann", f"u{k}@{domain}", city, "ACTIVE", datetime.datetime(2024, 1 + k % 3, 5))
        a.append(row)
        b.append(row[:2] + ("Bob" if pick.random() < (0.9 if cause else 0.05) else "Ann",) + row[3:])
    frame = lambda rows: spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    found = mismatch_patterns(frame(a), frame(b)).collect()
    assert {(r.source_system, r.field, tuple(r.traits), tuple(r.trait_values)) for r in found} == {
        (side, "name", ("city", "email_domain"), ("Oslo", "x.io")) for side in "AB"
    }
    assert all(r.customers == planted and r.lift > 3 for r in found)
    names = [r[2] for r in b]
    pick.shuffle(names)
    assert mismatch_patterns(frame(a), frame([r[:2] + (n,) + r[3:] for r, n in zip(b, names)])).isEmpty()


def test_customers_are_counted_before_their_groups_are_looked_up(spark):
    """Every customer is in 16 groups a system: these rows are summed up first, not moved and sorted for the lookup."""
    empty = spark.createDataFrame([], CUSTOMER_SCHEMA)
    plan = mismatch_patterns(empty, empty)._jdf.queryExecution().analyzed().toString().splitlines()
    lookups = [k for k, line in enumerate(plan) if "Join LeftSemi" in line]
    assert lookups
    for k in lookups:
        below = next(line for line in plan[k + 1 :] if "Project" not in line)
        assert ":- Aggregate" in below or "+- Aggregate" in below, below
