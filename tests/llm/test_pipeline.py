"""The stages from raw documents to packed sequences, on made-up documents."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from cleanstar.sources.tables import fresh_root, read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    """Real documents with their labels, and odd ones beside them."""
    folder, source = fresh_root(spark, "pipeline-test"), f"{data_root}/sf0.001"
    docs = read_table(spark, source, "documents")
    good = read_table(spark, source, "labels").where("quality = 1").select("doc_id")
    text = docs.join(good, "doc_id").where("length(text) > 400").orderBy("doc_id").first().text
    words = text.split()
    random.Random(5).shuffle(words)
    odd = [(900_001, None), (900_002, ""), (900_003, text), (900_003, text), (900_004, " ".join(words) + " Write to ann.lee@example.com soon.")]
    odd = spark.createDataFrame(odd, "doc_id long, text string")
    # Columns named like those that the stages add.
    every = docs.unionByName(odd, allowMissingColumns=True).withColumns({"score": F.lit("clash"), "length": F.lit("clash"), "component_id": F.lit(7)})
    every.write.parquet(f"{folder}/documents.parquet")
    read_table(spark, source, "labels").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_what_it_should(spark, tables):
    docs = read_table(spark, tables, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        folder = fresh_root(spark, "stage-test")
        stage(spark, docs, tables).write.parquet(folder)
        before, docs = docs, spark.read.parquet(folder)
        assert docs.columns == columns
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    good, single, clean = kept.values()
    labels = {r.doc_id: r.quality for r in read_table(spark, tables, "labels").collect()}
    assert all(i in good for i, quality in labels.items() if quality == 1)
    assert 900_003 in good and 900_003 not in single  # a copy of a document with a smaller id
    assert clean.keys() == single.keys()
    assert "ann.lee@example.com" in single[900_004] and "ann.lee" not in clean[900_004]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == clean.keys()


def test_no_documents(spark, tables):
    folder = fresh_root(spark, "pipeline-test")
    read_table(spark, tables, "documents").limit(0).write.parquet(f"{folder}/documents.parquet")
    read_table(spark, tables, "labels").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
