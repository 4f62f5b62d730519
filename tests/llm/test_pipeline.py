import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from concord.llm import queries


def test_decisions_take_effect(spark, scratch):
    """Made-up documents: one of each kind that a stage removes, among texts that stay."""
    clean = {i: " ".join(f"w{i}x{k} the" for k in range(60)) for i in range(5)}
    leaked = "alpha beta gamma delta epsilon zeta eta theta"
    rows = [(i, t) for i, t in clean.items()]
    rows += [(10, clean[0].upper()), (11, clean[1] + " more"), (12, f"before {leaked} after"), (13, None), (14, "12 34"), (None, "no id but text")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, row string")
    clashing = ["document", "found", "found_language", "content_file", "content_row", "kept", "component_id", "item_id", "digest"]
    docs = docs.withColumns({name: F.lit(name) for name in clashing})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left, frame = [], spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, frame, scratch)
        if name != "sequences":
            assert out.schema == frame.schema
            out.write.parquet(f"{scratch}/{name}")
            frame = spark.read.parquet(f"{scratch}/{name}")
            left.append({r.doc_id for r in frame.collect()})
    assert left[0] == {0, 1, 2, 3, 4, 10, 11, 12, None}
    assert left[1] == left[0] - {0}
    assert left[2] == left[1] - {11}
    assert left[3] == left[2] - {12}
    assert {r.doc_id for r in out.collect()} == left[3]


def test_stages_of_an_empty_table(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "alpha beta gamma delta epsilon")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).collect() == []


def test_similar_from_80_percent(spark):
    """Made-up pairs of texts that share 82 % and 78 % of their shingles: one of the first two stays, both of the others."""
    docs = []
    for pair in range(20):
        for shared, first in ((82, 0), (78, 100)):
            words = [f"p{pair}n{first}w{k}" for k in range(104)]
            cut = 100 - shared  # 100 shingles in the longer text, `shared` of them in the shorter one
            docs += [(first + 2 * pair, " ".join(words)), (first + 2 * pair + 1, " ".join(words[:-cut]))]
    frame = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long, row string")
    left = {r.doc_id for r in corpus_pipeline.one_of_similar_texts(spark, frame, "").collect()}
    assert left == {2 * pair for pair in range(20)} | set(range(100, 140))


def test_whole_run(spark, data_dir):
    got = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert 0 < got.select("doc_id").distinct().count() < docs.count()


@pytest.mark.parametrize("job", [queries.document_languages, queries.near_duplicate_documents, queries.exact_duplicate_documents])
def test_jobs_return_every_document(spark, data_dir, job):
    for folder in ("sf0.001", "odd"):
        if os.path.exists(f"{data_dir}/{folder}/documents.parquet"):
            docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
            assert job(spark, f"{data_dir}/{folder}").groupBy("doc_id").count().exceptAll(docs.groupBy("doc_id").agg(F.count("*"))).isEmpty()
