"""The operators with production settings, as functions of a folder of tables.

Each function reads whole tables ``<folder>/<name>.parquet``: ``documents`` (``doc_id``,
``text``), ``labels``, ``pages``, ``embeddings`` and ``benchmark`` (``text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.llm import ann, best_fit, importance, packing, pieces, pii, quality, simhash, token_counts, topk, url_filter, warc
from cleanstar.llm.batches import tokenizer_file
from cleanstar.sources.tables import fresh_root, read_table

WINDOW_TOKENS = 2048
#: From this score on a document counts as good.
GOOD_SCORE = 0.3

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def train_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of four fifths of the documents; the others are held out for evaluation."""
    return _table(spark, folder, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), pii.train_span_model(spark))
    counts = [pii.count_kind("base_spans", kind).alias(f"n_{kind}") for kind in pii.KINDS]
    base = F.sha2(pii.spans_as_text("base_spans"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, pii.spans_as_text("all_spans").alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: four-word shingles, four bits."""
    return simhash.group_near_duplicates(spark, _table(spark, folder, "documents"), shingle_words=4, distance=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    archive = fresh_root(spark, "warc")
    index = warc.write_archives(spark, _table(spark, folder, "pages"), archive)
    back = warc.read_records(index, archive, keep_payload=False)
    return back.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return ann.search_neighbours(ann.build_shards(spark, vectors), vectors.where("vec_id % 100 = 0"), k=10)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return packing.pack_documents(spark, _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), WINDOW_TOKENS, end_id=1)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents and how much of each fits a window."""
    return token_counts.count_prefix_tokens(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), WINDOW_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document and whether its label was held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, train_labels(spark, folder)))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for the address of each page."""
    values = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in URL_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    return url_filter.judge_urls(spark, _table(spark, folder, "pages"), rules)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents, with a check that they decode to the text."""
    return pieces.encode_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest inner products for every twentieth vector, exactly."""
    return topk.search_top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into as few sequences as can be, cut only where one exceeds a sequence."""
    docs = _table(spark, folder, "documents")
    return best_fit.pack_whole_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), WINDOW_TOKENS, end_id=0)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    return importance.resample(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10)
