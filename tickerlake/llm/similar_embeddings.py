"""Near-duplicate embeddings by random-hyperplane hashing.

In each of several tables, the signs of a vector's products with random hyperplanes are its
bucket. Vectors that share a bucket are compared by exact cosine, block by block, and a pair
counts in the first table where it meets. Components then join the linked vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import compare_blocks, connected_components, in_blocks, linked_positions, spanning_links
from tickerlake.llm.tables import stored
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

BUCKET_ROWS = 128
BLOCK_ROWS = 1024


def hash_plan(n_vectors: int, min_cosine: float, missed: float) -> tuple[int, int]:
    """Bits per bucket for about :data:`BUCKET_ROWS` unrelated vectors each, and the number of
    tables with which a pair at ``min_cosine`` is missed with probability ``missed``."""
    bits = min(30, max(2, round(math.log2(max(n_vectors, 1) / BUCKET_ROWS + 1))))
    together = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - together))


def similar_embeddings(vectors: DataFrame, min_cosine: float = 0.9, missed: float = 1e-4, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id`` and ``kept`` for every vector.

    Two vectors link at a cosine of ``min_cosine`` or more in double precision. ``n_links``
    counts a vector's direct links and ``component_id`` is the smallest id reachable. Null,
    zero and non-finite vectors, and those with null components, link with nothing, and
    vectors of different lengths never link. Ids must be unique and not null.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = rows.where(F.coalesce(finite, F.lit(False)))
    same = F.transform("vector", lambda x: x + 0.0)
    classes = stored(valid.withColumn("vector", same).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    bits, tables = hash_plan(classes.count(), min_cosine, missed)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy()
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(len(x)).standard_normal((len(x), tables * bits))
                signs = (x / np.abs(x).max() @ planes[len(x)] >= 0).reshape(tables, bits)
                codes.append((signs @ (1 << np.arange(bits))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.list_(pa.int32()))], ["id", "codes"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    coded = stored(classes.select("id", "vector").mapInArrow(hashed, f"id {kind}, codes array<int>").join(classes, "id"), "hashed-vectors")
    entries = coded.select("id", F.size("vector").alias("length"), F.posexplode("codes").alias("table", "code"))
    bucket = F.struct("length", "table", "code").alias("bucket")
    placed = in_blocks(entries.select("id", "table", bucket), "bucket", BLOCK_ROWS)

    def linked(frame: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
        x = np.stack(frame["vector"].to_numpy())
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        codes, table = np.stack(frame["codes"].to_numpy()), int(frame["table"][0])
        i, j = linked_positions(x[left] @ x[right].T >= min_cosine, left, right)
        met = np.zeros(len(i), bool)
        for earlier in range(table):
            met |= codes[i, earlier] == codes[j, earlier]
        i, j = i[~met], j[~met]
        copies, ids = frame["copies"].to_numpy(), frame["id"].to_numpy()
        counts = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        found = spanning_links(ids, i, j).assign(n=0)
        counted = pd.DataFrame({"a": ids, "b": ids, "n": counts.astype(np.int64)})
        return pd.concat([found, counted[counted["n"] > 0]], ignore_index=True)

    compared = stored(compare_blocks(placed.join(coded, "id"), "bucket", linked, f"a {kind}, b {kind}, n bigint"), "vector-links")
    merged = connected_components(compared.select("a", "b")).select(F.col("id").alias("_merged"), "component")
    counts = compared.groupBy(F.col("a").alias("_counted")).agg(F.sum("n").alias("n"))
    classes = (classes.join(merged, F.col("id") == F.col("_merged"), "left").join(counts, F.col("id") == F.col("_counted"), "left")
               .select(F.col("vector").alias("_vector"), F.coalesce("component", "id").alias("component"),
                       (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")))
    component = F.coalesce("component", "vec_id")
    return (rows.withColumn("vector", F.when(F.coalesce(finite, F.lit(False)), same)).join(classes, F.col("vector") == F.col("_vector"), "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
