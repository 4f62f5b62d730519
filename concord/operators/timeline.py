"""How customers and findings changed while the feed was applied.

A change takes effect at its event_time, whenever it arrived. Everything here
comes from one pass over each customer's changes: no moment of the past is
rebuilt for all customers.

A single key may hold a large share of all changes. Its changes are therefore
put in order day by day; what is then ordered for a key as a whole is one row a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.rules import CUSTOMER, CUSTOMER_COLUMNS, KEY, Spec, first_failure, key_usable, row_valid
from concord.operators.changes import ignore_reason
from concord.operators.detect import ISSUE_COLUMNS, invalid_issue, key_issues
from concord.operators.keys import SIDE, tag_sources

HISTORY_COLUMNS = (SIDE, *CUSTOMER_COLUMNS, "valid_from", "valid_to")


def with_next(rows: DataFrame, keys: Sequence[str], time: str, name: str, day: str | None = None) -> DataFrame:
    """Add `name`, the time of the following row with the same keys, null for the last one.

    Rows with equal keys (nulls equal) have different times; a null time comes first.
    `day` names a column that puts the rows in the same order as their days do. Rows
    that are dealt by it and some of the keys already are shuffled once less.
    """
    placed = rows.withColumn("_day", F.col(day) if day else F.to_date(time))
    of_day = Window.partitionBy(*keys, "_day").orderBy(F.asc_nulls_first(time))
    placed = placed.withColumn("_next", F.lead(time).over(of_day)).withColumn("_opens", F.first(time).over(of_day))
    # The last rows of days are put in order together; the others stay parted by day.
    followed = F.col("_next").isNotNull()
    placed = placed.withColumn("_followed", F.when(followed, F.struct("_day")))
    days = Window.partitionBy(*keys, "_followed").orderBy(F.asc_nulls_first("_day"))
    return placed.withColumn(name, F.coalesce("_next", F.lead("_opens").over(days))).drop("_day", "_next", "_opens", "_followed")


def latest_of_moment(changes: DataFrame, *of_time: str) -> DataFrame:
    """One change for each source_system, customer_id and event_time: the one with the greatest change_id.

    `of_time` names columns that follow from event_time; they are kept.
    """
    moment = (KEY, *of_time, "event_time", SIDE)  # in this order the rows are also sorted for what looks at a key's moments
    last = F.max(F.struct("change_id", "op", *[c for c in CUSTOMER_COLUMNS if c != KEY])).alias("c")
    return changes.groupBy(*moment).agg(last).select(SIDE, KEY, *of_time, "event_time", "c.*")


def effective_changes(updates: DataFrame, *of_time: str) -> DataFrame:
    """The changes of a feed that took effect, at most one for each system, customer_id and event_time."""
    return latest_of_moment(updates.where(ignore_reason().isNull()).withColumnRenamed("system", SIDE), *of_time)


def history_of_changes(a: DataFrame, b: DataFrame, changes: DataFrame) -> DataFrame:
    """`customer_history` from effective changes."""
    first = changes.groupBy(SIDE, KEY).agg(F.min("event_time").alias("valid_to"))
    starting = tag_sources(a, b).join(first, [SIDE, KEY], "left").withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    written = with_next(changes, (SIDE, KEY), "event_time", "valid_to").where(F.col("op") == "UPSERT")
    return starting.select(*HISTORY_COLUMNS).unionByName(written.withColumnRenamed("event_time", "valid_from").select(*HISTORY_COLUMNS))


def customer_history(a: DataFrame, b: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every record with the time it was valid, from valid_from up to but not at valid_to.

    Starting rows have no valid_from, current ones no valid_to. Repeated
    starting rows stay repeated. Each effective change ends the rows of its key in
    its system; an UPSERT starts a new one, even with the same values.
    """
    return history_of_changes(a, b, effective_changes(updates))


def rows_by_day(a: DataFrame, b: DataFrame, updates: DataFrame) -> DataFrame:
    """day, a, b: the rows of each system at the end of every day that has a row in the feed.

    Versions are counted on the days they start and end; only those counts are summed up over the days.
    """
    history = customer_history(a, b, updates)
    started = history.select(SIDE, F.to_date("valid_from").alias("day"), F.lit(1).alias("n"))
    ended = history.where("valid_to is not null").select(SIDE, F.to_date("valid_to").alias("day"), F.lit(-1).alias("n"))
    of_feed = updates.select(F.lit(None).cast("string").alias(SIDE), F.to_date("event_time").alias("day"), F.lit(0).alias("n"))
    moved = lambda side: F.sum(F.when(F.col(SIDE) == side, F.col("n")).otherwise(0)).alias(side.lower())
    days = started.unionByName(ended).unionByName(of_feed).groupBy("day").agg(moved("A"), moved("B"))
    until = Window.orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", F.sum("a").over(until).alias("a"), F.sum("b").over(until).alias("b")).where("day is not null")


def _side_state(rows: Column, row: Column, failed: Column) -> Column:
    """What findings need to know about a key in one system: its rows, the row if it is alone, and failed rules."""
    return F.struct(rows.cast("bigint").alias("rows"), row.alias("row"), failed.alias("failed"))


def _row(spec: Spec) -> Column:
    return F.struct(*spec.compare, row_valid(spec).alias("valid"))


def _failed(spec: Spec) -> Column:
    """The rule that a row failed first as a number with one bit for each rule; 0 for none."""
    reason = first_failure(spec)["reason"]
    return F.coalesce(*[F.when(reason == r.reason, F.lit(1 << k)) for k, r in enumerate(spec.rules)], F.lit(0))


def starting_states(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """customer_id, a, b: the state of each key in both systems before any change. One aggregation."""
    rows = tag_sources(a, b).select(SIDE, KEY, _failed(spec).alias("failed"), _row(spec).alias("row"))
    aggregates, states = [], []
    for side, name in (("A", "a"), ("B", "b")):
        of = lambda value, side=side: F.when(F.col(SIDE) == side, value)
        aggregates += [F.count(of(F.lit(1))).alias(f"rows_{name}"), F.bit_or(of(F.col("failed"))).alias(f"failed_{name}"), F.first(of(F.col("row")), ignorenulls=True).alias(f"row_{name}")]
        states.append(_side_state(F.col(f"rows_{name}"), F.col(f"row_{name}"), F.col(f"failed_{name}")).alias(name))
    return rows.groupBy(KEY).agg(*aggregates).select(KEY, *states)


def changed_states(updates: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """customer_id, day, at, a, b: the state that a moment's changes leave in each system, null where it didn't change.

    The changes of a key and day are brought together once; all that follows within a day needs no further shuffle.
    """
    upserted = _side_state(F.lit(1), _row(spec), _failed(spec))
    deleted = _side_state(F.lit(0), F.lit(None), F.lit(0))
    of_days = updates.withColumn("day", F.to_date("event_time")).repartition(KEY, "day")
    states = effective_changes(of_days, "day").select(
        KEY, SIDE, "day", F.col("event_time").alias("at"), F.when(F.col("op") == "UPSERT", upserted).otherwise(deleted).alias("state")
    )
    of = lambda side: F.first(F.when(F.col(SIDE) == side, F.col("state")), ignorenulls=True).alias(side.lower())
    return states.groupBy(KEY, "day", "at").agg(of("A"), of("B"))


def _issues(a: Column, b: Column, spec: Spec) -> Column:
    """The distinct findings of a key in the states `a` and `b`, in the shape of the issue log."""
    of_key = F.when(key_usable(spec), key_issues(spec, F.coalesce(a["rows"], F.lit(0)), F.coalesce(b["rows"], F.lit(0)), a["row"], b["row"]))

    def of_rows(side: str, state: Column) -> list[Column]:
        return [F.when(state["failed"].bitwiseAND(1 << k) != 0, F.array(invalid_issue(F.col(KEY), side, F.lit(r.field), F.lit(r.reason)))) for k, r in enumerate(spec.rules)]

    return F.flatten(F.array_compact(F.array(of_key, *of_rows("A", a), *of_rows("B", b))))


def _last_of_days(moments: DataFrame) -> DataFrame:
    """customer_id, day, a, b: the last state of each system among a day's changes, null where it didn't change."""
    last = lambda side: F.max_by(side, F.when(F.col(side).isNotNull(), F.col("at"))).alias(side)
    return moments.groupBy(KEY, "day").agg(last("a"), last("b"))


def finding_periods(a: DataFrame, b: DataFrame, updates: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """When each finding held: the issue columns, opened_at and closed_at.

    opened_at is null for what held before the first change, closed_at for what
    still holds after the last. Equal findings are one, which holds while any of
    them does; periods of a finding neither overlap nor touch.

    Each key's findings are taken after each of its moments of change and compared
    with those before. What is new opens, what is gone closes. Most keys never
    change: their findings come straight from their starting states.
    """
    start = starting_states(a, b, spec).withColumn("day", F.lit(None).cast("date"))
    moments = changed_states(updates, spec)
    days = Window.partitionBy(KEY).orderBy(F.asc_nulls_first("day"))
    before = [F.last(side, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{side}_before") for side in ("a", "b")]
    # The starting states are dealt by key already, so only the days are shuffled here.
    by_key = start.unionByName(_last_of_days(moments).repartition(KEY)).select("*", *before, F.lag("day").over(days).alias("earlier"), F.lead("day").over(days).alias("later"))
    lasting = by_key.where("day is null and later is null").select(F.inline(F.array_distinct(_issues(F.col("a"), F.col("b"), spec))))
    # Each day of a key begins with the states that earlier days left, the first one with those from before all changes.
    no_time = F.lit(None).cast("timestamp_ntz")
    carried = by_key.where("day is not null").select(KEY, "day", no_time.alias("at"), F.col("a_before").alias("a"), F.col("b_before").alias("b"), F.col("earlier").isNull().alias("used"))
    rows = carried.repartition(KEY, "day").unionByName(moments.withColumn("used", F.lit(True)))
    order = Window.partitionBy(KEY, "day").orderBy(F.asc_nulls_first("at"))
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = rows.select(KEY, "day", "at", "used", *[F.last(side, ignorenulls=True).over(until).alias(side) for side in ("a", "b")])
    found = states.select(KEY, "day", "at", "used", _issues(F.col("a"), F.col("b"), spec).alias("now"))
    steps = found.withColumn("was", F.lag("now").over(order)).where("used")
    was = F.coalesce("was", F.filter("now", lambda f: F.lit(False)))
    marked = lambda found, opens: F.transform(found, lambda f: F.struct(F.lit(opens).alias("opens"), f.alias("f")))
    turns = steps.select(KEY, "day", "at", F.inline(F.concat(marked(F.array_except("now", was), True), marked(F.array_except(was, "now"), False))))
    # The key is that of the rows, not its copy in the finding, so Spark knows that a day's turns are together.
    turns = turns.select(KEY, *[f"f.{c}" for c in ISSUE_COLUMNS if c != KEY], "day", F.col("at").alias("opened_at"), "opens")
    # A finding opens and closes in turn.
    periods = with_next(turns, ISSUE_COLUMNS, "opened_at", "closed_at", day="day").where("opens").select(*ISSUE_COLUMNS, "opened_at", "closed_at")
    return lasting.select(*ISSUE_COLUMNS, no_time.alias("opened_at"), no_time.alias("closed_at")).unionByName(periods)


def key_findings_by_day(a: DataFrame, b: DataFrame, updates: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Findings about keys at the ends of days: the issue columns, from_day and to_day.

    A finding holds at the end of every day from from_day (null: from the start)
    to before to_day (null: on). Invalid records are not among them.
    """
    start = starting_states(a, b, spec).withColumn("day", F.lit(None).cast("date"))
    order = Window.partitionBy(KEY).orderBy(F.asc_nulls_first("day"))
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = start.unionByName(_last_of_days(changed_states(updates, spec))).where(key_usable(spec))
    states = days.select(KEY, F.col("day").alias("from_day"), F.lead("day").over(order).alias("to_day"), *[F.last(s, ignorenulls=True).over(until).alias(s) for s in ("a", "b")])
    rows = lambda side: F.coalesce(F.col(side)["rows"], F.lit(0))
    issues = key_issues(spec, rows("a"), rows("b"), F.col("a")["row"], F.col("b")["row"])
    return states.select("from_day", "to_day", F.inline(issues)).select(*ISSUE_COLUMNS, "from_day", "to_day")


def invalid_records_by_day(history: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """The invalid versions of a customer history at the ends of days, in the same shape. Repeats stay."""
    failed = history.select(
        KEY, SIDE, first_failure(spec).alias("v"), F.to_date("valid_from").alias("from_day"), F.to_date("valid_to").alias("to_day")
    ).where("v is not null and not (from_day <=> to_day and from_day is not null)")
    issue = invalid_issue(F.col(KEY), F.col(SIDE), F.col("v.field"), F.col("v.reason"))
    return failed.select(issue.alias("i"), "from_day", "to_day").select("i.*", "from_day", "to_day")


def findings_by_day(a: DataFrame, b: DataFrame, updates: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """All findings of a full reconciliation at the end of each day, repeats included, as ranges of days."""
    invalid = invalid_records_by_day(customer_history(a, b, updates), spec)
    return key_findings_by_day(a, b, updates, spec).unionByName(invalid)


def covered_days(days: Sequence) -> Column:
    """Those of `days` that a row's range from_day to to_day covers, as an array."""
    listed = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    covers = lambda d: F.coalesce(F.col("from_day") <= d, F.lit(True)) & F.coalesce(F.col("to_day") > d, F.lit(True))
    return F.filter(listed, covers)


def on_days(ranges: DataFrame, days: Sequence) -> DataFrame:
    """One row for each of `days` that a row's range from_day to to_day covers, with the column day."""
    return ranges.withColumn("day", F.explode(covered_days(days))).drop("from_day", "to_day")
