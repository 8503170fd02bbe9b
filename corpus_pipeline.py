"""From raw documents to packed training sequences.

Documents of low quality go, lines repeated across documents go, one document of each group
of near-duplicates stays, personal data is masked, and the rest is packed into sequences.
Each stage is written as Parquet and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import line_duplicates, near_duplicates, personal_data, quality_classifier, queries
from tickerlake.llm.tables import stored, unused_name


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on ``labels``, scores below 0.5. Null and empty texts are scored too."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    stats = stored(quality_classifier.document_statistics(docs), "quality-statistics")
    model = quality_classifier.fit_discriminant(stats.join(labels, "doc_id"))
    rejected = quality_classifier.score_quality(stats, model).where("score < 0.5")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep each line's first occurrence.

    A document of which less than a fifth is left goes as a whole: it was a copy of others, and
    the rest would pass for a document of its own. So does one without a word left.
    Documents without repeated lines stay as they are, null and empty ones too.
    """
    size, removed = unused_name(docs, "_size"), unused_name(docs, "_removed")
    cleaned = line_duplicates.remove_repeated_lines(docs.withColumn(size, F.octet_length("text")), removed_col=removed)
    enough = F.col("text").rlike(r"[^\x20\x09-\x0D]") & (5 * F.octet_length("text") >= F.col(size))
    return (cleaned.where((F.col(removed) == 0) | enough)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Texts without words are like no other and stay."""
    repeated = near_duplicates.near_duplicates(docs).where("not kept")
    return docs.join(repeated.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in texts by its kind. Null texts stay null."""
    spans = unused_name(docs, "_found")
    found = docs.withColumn(spans, personal_data.personal_data(F.col("text")))
    return (found.withColumn("text", personal_data.masked(F.col("text"), F.col(spans)))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
