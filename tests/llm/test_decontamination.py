import random
import re

import pytest

from concord.llm.decontamination import COORDINATES, contaminated_documents, plan

SCHEMA = "doc_id long, text string, item_id string, size string"


def shingles(text):
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(docs, items):
    found = set()
    for item, text in items:
        own = shingles(text)
        found |= {(d, item, len(own), len(own & shingles(t))) for d, t in docs if own and 100 * len(own & shingles(t)) >= 80 * len(own)}
    return found


def test_equal_to_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"v{i}" for i in range(4000)]
    words = lambda n: rng.choices(vocabulary, k=n)
    items = [(i, " ".join(words(rng.choice([5, 6, 9, 30, 60, 200])))) for i in range(60)] + [(90, "Too short"), (91, ""), (92, None)]
    docs = []
    for d in range(200):
        text = words(rng.choice([3, 50, 400, 4000]))
        for _ in range(rng.choice([0, 0, 1, 2])):  # whole items, items with edits, and parts of items
            passage = rng.choice(items[:60])[1].split()
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "edited"
            if rng.random() < 0.3:
                passage = passage[: len(passage) * 3 // 4]
            at = rng.randrange(len(text))
            text[at:at] = [w.upper() + "," for w in passage]
        docs.append((d, " ".join(text)))
    docs += [(900, "too SHORT."), (901, "this is too short by far"), (902, None), (903, ""), (904, "\n".join(i[1] for i in items[:60]))]
    got = contaminated_documents(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r)[:4] for r in got.collect()} == expected(docs, items)


def test_odd_rows(spark):
    passage = "one two three four five six seven"
    docs = spark.createDataFrame([(None, passage, "", ""), (1, passage, "", ""), (1, passage, "", ""), (1, "other", "", "")], SCHEMA)
    items = spark.createDataFrame([("a", passage), ("a", passage), (None, passage), ("b", passage)], "item_id string, text string")
    assert sorted(tuple(r) for r in contaminated_documents(docs, items).collect()) == [(1, "a", 3, 3, 1.0), (1, "b", 3, 3, 1.0)]


@pytest.mark.parametrize("side", ["docs", "items", "both"])
def test_empty_tables(spark, side):
    row = [(1, "one two three four five six", "i", "")]
    docs = spark.createDataFrame([] if side in ("docs", "both") else row, SCHEMA)
    items = spark.createDataFrame([] if side in ("items", "both") else row, SCHEMA).select("item_id", "text")
    assert contaminated_documents(docs, items).collect() == []


def test_plans_find_what_they_promise():
    for item in (1, 5, 40, 700):
        for largest in (1, 8, 64, 1024, 1 << 20):
            rows, bands = plan(item, largest)
            if rows:
                common = 0.8 * item
                similar = common / max(common, largest + item - common)
                assert rows * bands <= COORDINATES and (1 - similar**rows) ** bands <= 1.001e-6
    assert plan(5, 1 << 20) == (0, 0)
