"""Repairs and three-way comparisons keep their laws on random tables and on whole ones."""

import collections
import datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from concord.operators import repair
from concord.sources.tables import BASE_CUSTOMER_SCHEMA
from test_properties import CITIES, EMAILS, KEYS, STATUSES, TIMES, _frame

# Made-up records with few values; CUST-1 and CUST-01 look alike.
SIMILAR = ["CUST-1", "CUST-01", "CUST-2", "CUST-3", "CUST-4", "CUST-5", "CUST-6"]
TIMES_LATER = [*TIMES, datetime.datetime(2025, 5, 5)]
record = st.tuples(
    st.sampled_from(SIMILAR * 3 + KEYS), st.sampled_from(["Ann", "Ann", None]), st.sampled_from(["a@b.io"] * 12 + EMAILS),
    st.sampled_from(["Oslo"] * 4 + CITIES), st.sampled_from(["ACTIVE"] * 12 + STATUSES), st.sampled_from(TIMES_LATER),
)
table = st.lists(record, max_size=14)
often = dict(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.generate])


@settings(**often)
@given(base=table, a=table, b=table)
def test_swapping_systems_swaps_the_outcome(spark, base, a, b):
    start = spark.createDataFrame(base, BASE_CUSTOMER_SCHEMA)
    one = repair.three_way_diff(start, _frame(spark, a), _frame(spark, b)).collect()
    other = repair.three_way_diff(start, _frame(spark, b), _frame(spark, a))
    outcome = F.when(F.col("outcome") == "A", "B").when(F.col("outcome") == "B", "A").otherwise(F.col("outcome"))
    swapped = other.select("customer_id", "field", "base_value", F.col("value_in_b"), F.col("value_in_a"), outcome).collect()
    assert collections.Counter(tuple(r) for r in one) == collections.Counter(tuple(r) for r in swapped)
