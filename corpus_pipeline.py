"""From raw documents to packed training sequences.

The stages drop documents of low quality, keep one of each group of near duplicates,
redact personal data and pack what is left. Each one works on all that the stage before
it kept, read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.llm import packing, pii, quality, runs, simhash
from cleanstar.llm.batches import tokenizer_file
from cleanstar.sources.tables import fresh_root, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = quality.train_quality_model(docs, runs.train_labels(spark, sf_dir))
    return quality.score_quality(docs, weights, "__score").where(F.col("__score") >= runs.GOOD_SCORE).drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each_group(spark, docs, shingle_words=4, distance=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    clean = pii.redact(docs, pii.train_span_model(spark))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, with their ids."""
    return packing.pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), runs.WINDOW_TOKENS, end_id=1, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    folder = fresh_root(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
