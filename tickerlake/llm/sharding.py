"""Shards of bounded size by extendible hashing.

Rows fall into buckets by the leading bits of a hash. A directory starts with one bucket and
splits only those above the byte limit on one more bit, until every bucket fits. Row counts
and bytes are aggregated per hash prefix, so the directory is worked out on sums, and a
deeper pass reads only the rows of buckets that still don't fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import stored, unused_name

BITS = 62
KEY_BITS = 32


def _prefix(depth: Column | int) -> Column:
    """The leading ``depth`` bits of the row's hash ``code``."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.call_function("shiftright", F.col("code"), (F.lit(BITS) - depth).cast("int"))


def directory(rows: DataFrame, max_bytes: int, top: int, depth: int) -> DataFrame:
    """The bucket of each hash prefix of ``depth`` bits (``cell``) that has rows.

    ``top`` bits are already used by all buckets. ``bucket_depth`` is null where a cell is
    still too large and must be split on deeper bits; a bucket of one row never splits.
    """
    cells = rows.groupBy(_prefix(depth).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
    levels = cells.withColumn("level", F.explode(F.sequence(F.lit(top), F.lit(depth)))).withColumn(
        "bucket", F.call_function("shiftright", F.col("cell"), F.lit(depth) - F.col("level")))
    fitting = (levels.groupBy("level", "bucket").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
               .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1) | (F.col("level") == BITS)))
    found = levels.join(fitting, ["level", "bucket"]).groupBy("cell").agg(
        F.min(F.struct("level", "bucket", "shard_bytes")).alias("shard"))
    return cells.select("cell").join(found, "cell", "left")


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_bytes, shard, shard_bytes`` for every row of ``docs``.

    ``shard`` is the bucket's hash prefix as a string of bits (empty if all rows fit in one
    shard). Rows hash by id; rows that repeat an id part on the later bits, which come from
    the row itself. A null text has 0 bytes, a null id is an id like any other. Only a single
    text larger than ``max_bytes`` makes a larger shard, and it is alone there.
    """
    key = F.xxhash64(id_col).bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    own = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << (BITS - KEY_BITS)) - 1))
    # Whole rows are stored with their code, because a second reading could number them differently.
    rows = stored(docs.select(
        F.struct("*").alias("row"), F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        (key * F.lit(1 << (BITS - KEY_BITS)) + own).alias("code")), "shard-rows", compression="zstd")
    pending = rows.select("n_bytes", "code")
    total = pending.agg(F.sum("n_bytes")).first()[0] or 0
    top, depth, shards = 0, min(BITS, 4 + math.ceil(math.log2(max(1.0, total / max_bytes)))), []
    while True:
        buckets = stored(directory(pending, max_bytes, top, depth), "shard-directory")
        name = f"shard_{depth}"
        rows = rows.join(buckets.where("shard is not null").select(F.col("cell").alias(f"cell_{depth}"), F.col("shard").alias(name)),
                         _prefix(depth) == F.col(f"cell_{depth}"), "left")
        shards.append(name)
        if depth == BITS or not buckets.where("shard is null").head(1):
            break
        split = buckets.where("shard is null").select("cell")
        pending = stored(pending.withColumn("cell", _prefix(depth)).join(split, "cell").select("n_bytes", "code"), "shard-codes")
        top, depth = depth + 1, min(BITS, depth + 8)
    rows = rows.select("row", "n_bytes", F.coalesce(*shards).alias("shard"))
    bits = F.when(F.col("shard.level") == 0, "").otherwise(F.lpad(F.bin("shard.bucket"), F.col("shard.level"), F.lit("0")))
    return rows.select("row", "n_bytes", bits.alias("shard"), F.col("shard.shard_bytes").alias("shard_bytes"))


def shard_column(docs: DataFrame) -> str:
    """The name of the column in which :func:`write_shards` keeps the shard: ``_shard``, or with more underscores where that is taken."""
    return unused_name(docs, "_shard")


def write_shards(docs: DataFrame, path: str, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the rows of ``docs`` as Parquet, one folder for each shard, replacing nothing.

    Returns the written rows, with "s" and the bits of their shard in :func:`shard_column`.
    Rows spread over tasks by shard, so each shard is one file.
    """
    name = shard_column(docs)
    placed = assign_shards(docs, max_bytes, id_col, text_col).select("row.*", F.concat(F.lit("s"), "shard").alias(name))
    placed.repartition(name).write.partitionBy(name).parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
