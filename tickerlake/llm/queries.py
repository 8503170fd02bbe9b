"""Named jobs of the text operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    line_duplicates, near_duplicates, packing, personal_data, quality_classifier, quality_rules, sentence_pieces, sharding,
    similar_embeddings, toxicity, web_archives, whitening,
)
from tickerlake.llm.tables import stored
from tickerlake.session import run_folder


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's toxicity with a model trained outside the held-out fold 2 of 4."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(fold("doc_id", 4) != 2)
    model = toxicity.fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), F.size("offending").alias("n_offending"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality with a model trained outside the held-out fold 1 of 3."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(fold("doc_id", 3) != 1)
    stats = stored(quality_classifier.document_statistics(docs), "quality-statistics")
    model = quality_classifier.fit_discriminant(
        stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    return quality_classifier.score_quality(stats, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, tables: str, fences: DataFrame | None = None) -> DataFrame:
    """Measure every document and keep those within their language's and source's fences.

    Quantile sketches are random, so fences are stored before they are applied: a task that runs again
    judges alike. Hand in the stored ``fences`` of an earlier run to judge by them.
    """
    measured = stored(quality_rules.measure(spark.read.parquet(f"{tables}/documents.parquet")), "quality-counts")
    if fences is None:
        fences = stored(quality_rules.adaptive_fences(measured), "quality-fences")
    return quality_rules.apply_rules(measured, fences).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def document_shards(spark: SparkSession, tables: str, max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Write every document to a shard of at most ``max_bytes`` of text, and list what was written."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    written = sharding.write_shards(docs, run_folder(spark, "shards"), max_bytes).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.substring(sharding.shard_column(docs), 2, sharding.BITS).alias("shard"))
    sizes = written.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return written.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Find personal data in every document: counts by kind, all spans, and a digest of the base kinds."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    base = personal_data.span_list(F.col("found"), personal_data.BASE_KINDS)
    return found.select(
        "doc_id", *(F.size(f"found.{kind}").cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(base, 256).alias("base_sha256"), personal_data.span_list(F.col("found")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 85% alike."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), percent=85)


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Group embeddings with a cosine of 0.9 or more."""
    return similar_embeddings.similar_embeddings(spark.read.parquet(f"{tables}/embeddings.parquet"))


def repeated_lines_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, exactly or nearly."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return line_duplicates.remove_repeated_lines(docs)


def sentence_piece_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the merge-piece model and decode it again.

    ``tokenizers`` is the folder of tokenizer files, by default that in TOKENIZER_DIR.
    """
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encoded = sentence_pieces.encode(spark.read.parquet(f"{tables}/documents.parquet"), model)
    return sentence_pieces.decode(encoded, model).select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack every document's tokens into as few sequences of ``capacity`` tokens as possible.

    ``tokenizers`` is the folder of tokenizer files, by default that in TOKENIZER_DIR.
    """
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizers, capacity)


def pack_documents(docs: DataFrame, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = stored(packing.token_pieces(docs, model, capacity, with_ids=False), "token-pieces")
    return packing.pack(pieces, capacity)


def whitened_embeddings(spark: SparkSession, tables: str, n_components: int = 4) -> DataFrame:
    """Project every usable embedding on the uncorrelated components of largest variance, one row for each."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").where(whitening.usable("embedding"))
    rows = rows.select("vec_id", whitening.grid("embedding").alias("vector"))
    found = whitening.whiten(rows, "vector", n_components)
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    component = F.posexplode("whitened").alias("place", "whitened")
    explained = F.array(*(F.lit(float(share)) for share in found.explained))
    return rows.join(found.rows, "vector").select("vec_id", "deviation", component).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(found.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", explained[F.col("place")].alias("explained"),
        F.lit(found.identity_error).alias("identity_error"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records read back from them."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    folder = run_folder(spark, "web-archives")
    web_archives.write_archives(pages, folder, "page_id", "url", "html")
    kind = pages.schema["page_id"].dataType
    return web_archives.resolved_records(web_archives.read_archives(spark, folder)).select(
        web_archives.source_id("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        web_archives.source_id("refers_to").cast(kind).alias("refers_to"))
