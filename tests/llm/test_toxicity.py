import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from concord.llm.toxicity import THRESHOLD, TextFilters, _learning, _packed, _unpacked, best_threshold, likely_labelled, toxicity_column, train_toxicity

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = train_toxicity(labels.where(~held_out), docs)
    test = docs.where(held_out).join(labels, "doc_id")
    got = test.select("toxic", toxicity_column(test, model).alias("score")).toPandas()
    said = got.score >= THRESHOLD
    hit = (said & (got.toxic == 1)).sum()
    precision, recall = hit / said.sum(), hit / (got.toxic == 1).sum()
    assert got.score.between(0, 1).all()
    assert precision > 0.9 and recall > 0.85, (precision, recall)


def test_odd_rows(spark):
    """Made-up texts: one insult marks the toxic ones."""
    rows = [(i, f"w{i} and {'scum' if i % 3 == 0 else 'friend'} said w{i + 1}", "en", None) for i in range(60)]
    rows += [(100, None, "en", None), (101, "text", None, None), (None, "text", "en", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(100, 1), (101, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    model = train_toxicity(labels, docs)
    texts = [None, "", "...", "you scum", "my friend", "friend " * 60000 + "scum", "unseen words only"]
    odd = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], SCHEMA)
    got = [r[0] >= THRESHOLD for r in odd.orderBy("doc_id").select(toxicity_column(odd, model)).collect()]
    assert got == [False, False, False, True, False, True, False]


def test_every_labelled_text_counts(spark):
    """Made-up texts: of 6,000, a few dozen hold each of the insults, so a part of the rows would leave some unknown."""
    insults = [f"{a}{b}scum" for a in "bdfgklmn" for b in ("ra", "lo", "ti")]
    word = F.element_at(F.array(*map(F.lit, insults)), (F.col("id") % 240 / 10).cast("int") + 1)
    toxic = F.col("id") % 10 == 0
    text = F.concat(F.lit("you are my "), F.when(toxic, word).otherwise("friend"), F.lit(" number "), F.col("id").cast("string"))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"))
    labels = spark.range(6000).select(F.col("id").alias("doc_id"), toxic.cast("int").alias("toxic"))
    model = train_toxicity(labels, docs, group_rows=1000)
    odd = spark.createDataFrame([(w,) for w in [*insults, "friend"]], "word string").select("word", F.concat(F.lit("you are my "), "word").alias("text"))
    got = {r.word: r.score >= THRESHOLD for r in odd.select("word", toxicity_column(odd, model).alias("score")).collect()}
    assert got == {w: w != "friend" for w in got}


def test_kept_texts_are_small_and_come_back_whole():
    texts = pa.array(["", "ein schöner Tag 🌞 ", *(" ".join(f"word{i * k % 97}" for i in range(400)) for k in range(1, 50))])
    packed = _packed(texts)
    assert packed.nbytes < texts.nbytes / 2
    sizes = pa.array([len(t.encode()) for t in texts.to_pylist()])
    (back,) = _unpacked([pa.RecordBatch.from_arrays([packed, sizes], names=["text", "size"])])
    assert back["text"].equals(texts)


def test_learning_needs_little_memory():
    """Made-up texts of 300 words. The hashes of all their words at once would take four times the memory of the texts."""
    texts = [" ".join(f"word{i * k % 997}" for i in range(300)) for k in range(1, 3001)]
    group = pa.table({"doc_id": np.arange(3000), "text": texts, "toxic": np.arange(3000) % 2})
    network = TextFilters.untrained(np.arange(1, 100))
    work = _learning(SimpleNamespace(value=(network, [np.full(p.shape, 1e-6, np.float32) for p in network.params()])), 0)
    tracemalloc.start()
    try:
        work(group)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * sum(map(len, texts))
    finally:
        tracemalloc.stop()


def test_a_task_holds_one_python_process(spark, monkeypatch):
    """Python steps that follow each other without a shuffle run in processes of their own, all at once."""
    docs = spark.createDataFrame([(i, f"text {i}", "en", None) for i in range(20)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    plans, plain = [], type(docs).mapInArrow

    def noted(self, *args, **more):
        out = plain(self, *args, **more)
        plans.append(out._jdf.queryExecution().analyzed().toString())
        return out

    monkeypatch.setattr(type(docs), "mapInArrow", noted)
    train_toxicity(labels, docs)
    assert plans and not [p for p in plans if re.search(r"MapInArrow.*\n(\W*(Project|Filter).*\n)*\W*MapInArrow", p)]


def test_nothing_to_learn_from(spark):
    model = train_toxicity(spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], SCHEMA))
    one = spark.createDataFrame([(1, "text", None, None)], SCHEMA)
    assert 0 <= one.select(toxicity_column(one, model)).first()[0] <= 1


def test_threshold_lies_between_the_labels():
    assert best_threshold(np.array([0.9, 0.8, 0.2, 0.1]), np.array([1, 1, 0, 0])) == 0.5
    assert 0.5 < best_threshold(np.array([0.9, 0.8, 0.7, 0.1]), np.array([1, 1, 0, 0])) < 0.8


def test_texts_without_a_label_are_left_out_before_the_join(spark):
    """No labelled text gets lost, whatever its id; hardly any other stays."""
    ids = [*range(-3, 20_000), 2**62, -(2**62), None]
    texts = spark.createDataFrame([(i, "text") for i in ids], "doc_id long, text string")
    for kind in ("long", "string"):
        labelled = spark.createDataFrame([(i,) for i in ids if i is not None and i % 5 == 0] * 2, "doc_id long").select(F.col("doc_id").cast(kind))
        got = [r.doc_id for r in likely_labelled(texts, labelled).collect()]
        want = {i for i in ids if i is not None and i % 5 == 0}
        assert len(got) == len(set(got)) and want <= set(got) and len(got) < len(want) + 100
    assert likely_labelled(texts, labelled.limit(0)).columns == texts.columns
