import hashlib
import string

from pyspark.sql import functions as F

from concord.llm.exact_duplicates import INBOX, exact_duplicates, track_digests

SCHEMA = "doc_id long, text string, file string, digest string"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ROWS = [(1, "Same"), (9, "sAME"), (5, "same"), (2, "same "), (3, "É"), (4, "é"), (6, None), (7, ""), (8, "long " * 40000), (10, "LONG " * 40000)]


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(FOLD), []).append(i)
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def test_groups_of_equal_texts(spark):
    got = exact_duplicates(spark.createDataFrame([(*r, "x", "y") for r in ROWS], SCHEMA))
    assert {tuple(r)[:5] for r in got.collect()} == expected(ROWS)


def test_equal_digests_of_different_texts_are_told_apart(spark):
    rows = ROWS + [(100 + i, f"text {i // 2}") for i in range(60)]
    got = exact_duplicates(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), digest_digits=1)
    assert {tuple(r)[:5] for r in got.collect()} == expected(rows)


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    rows = [(1, "a", None, None)] * 3 + [(None, "b", None, None)] * 2 + [(None, "c", None, None), (0, "c", None, None)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text_sha256[:4], str(r.keep_id), r.group_size) for r in got if r.kept) == sorted(
        (hashlib.sha256(t.encode()).hexdigest()[:4], k, n) for t, k, n in (("a", "1", 3), ("b", "None", 2), ("c", "0", 2))
    )
    assert len(got) == 7


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_state_goes_on_after_a_restart(spark, scratch):
    inbox, state = f"{scratch}/inbox", f"{scratch}/state"
    arrive = lambda rows: spark.createDataFrame(rows, INBOX).write.mode("append").parquet(inbox)
    arrive([(1, 0, 0, "d", "s"), (2, 0, 1, "e", "s")])
    assert {(r.digest, r.group_size) for r in track_digests(spark, inbox, state).collect()} == {("d", 1), ("e", 1)}
    arrive([(3, 1, 0, "d", "s"), (0, 1, 1, "d", "s")])
    found = track_digests(spark, inbox, state).select("digest", "group_size", F.col("keep.doc_id"))
    assert {tuple(r) for r in found.collect()} == {("d", 3, 3), ("e", 1, 2)}
