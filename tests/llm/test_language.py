from pyspark.sql import functions as F

from concord.llm.language import LanguageModel, language_column, train_language_model

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    model = train_language_model(docs.where(part != 0))
    held = docs.where(part == 0)
    got = held.select("lang", language_column(held, model).alias("found")).select("lang", "found.*").collect()
    assert len(got) > 150
    assert sum(r.lang == r.lang_pred for r in got) / len(got) > 0.98
    assert all(0 <= r.score <= 1 for r in got)


def test_training_on_a_sample(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = train_language_model(docs, rows=100)
    got = docs.select("lang", language_column(docs, model)["lang_pred"].alias("found")).collect()
    assert sum(r[0] == r[1] for r in got) / len(got) > 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en", None), (2, "der hund und die katze", "de", None), (3, None, "en", None), (4, "x", None, None)]
    model = train_language_model(spark.createDataFrame(rows, SCHEMA))
    texts = [None, "", "123 !?", "the dog", "Der Hund", "the " * 50000, "\U0001f600"]
    odd = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], SCHEMA)
    got = [tuple(r.found) for r in odd.orderBy("doc_id").select(language_column(odd, model).alias("found")).collect()]
    assert [g[0] for g in got] == ["und", "und", "und", "en", "de", "en", "und"]
    assert [g[1] > 0.5 for g in got] == [False, False, False, True, True, True, False]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = train_language_model(empty)
    assert isinstance(model, LanguageModel) and model.languages == []
    assert empty.select(language_column(empty, model)).collect() == []
    one = spark.createDataFrame([(1, "text", None, None)], SCHEMA)
    assert one.select(language_column(one, model)["lang_pred"]).first()[0] == "und"
