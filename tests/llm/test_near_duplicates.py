import random

import numpy as np
import pytest

from concord.llm.near_duplicates import group_links, near_duplicates

SCHEMA = "doc_id long, text string, source string, component string"


def shingles(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for space in "\t\n\x0b\x0c\r":
        text = (text or "").replace(space, " ")
    words = [w for w in text.translate(table).split(" ") if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    """Union-find over every pair of documents."""
    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(i, len(sets[i]), find(i), find(i) == i) for i in ids}


def corpus(seed=3):
    """Made-up texts: families of edited copies of several sizes among unrelated texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for copies in (1, 2, 3, 40, 90):
        base = rng.choices(vocabulary, k=160)
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited))
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 300))) for _ in range(60)]
    texts += ["", " \n\t", None, "one two", "ONE  two", "one two three", "Ünë two", "ünë two", "a b", "x " * 5000]
    rng.shuffle(texts)
    return [(i * 7 % 1009, t, "s", "c") for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [2048, 16])
def test_equal_to_all_pairs(spark, block):
    rows = corpus()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), block=block).collect()
    assert {tuple(r) for r in got} == expected(rows)
    assert len(got) == len(rows)


def test_odd_rows(spark):
    text = "a b c d e f g h"
    rows = [(None, text, None, None), (None, text, None, None), (4, text, None, None), (4, text, None, None), (2, text, None, None), (9, None, None, None)]
    got = sorted((tuple(r) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted([(None, 4, None, True)] * 2 + [(4, 4, 2, False)] * 2 + [(2, 4, 2, True), (9, 0, 9, True)], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_group_links_counts_shared_shingles():
    a = np.arange(100, dtype=np.uint64)
    sets = [a, a[:85], a[:84], a[50:], np.arange(200, 210, dtype=np.uint64)]
    assert group_links(sets, 85).tolist() == [0, 0, 0, 3, 4]  # the third is linked through the second
    assert group_links([a, a[:84]], 85).tolist() == [0, 1]
