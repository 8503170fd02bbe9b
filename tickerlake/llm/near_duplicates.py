"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

Documents are sets of word shingles. Equal sets collapse to one document first. The rest
meet where a band of their MinHash values agrees; inside each candidate cluster, parity
bitmaps of the samples (odd sketches) estimate similarity from the population count of
their exclusive-or, and pairs that look close enough are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import compare_blocks, connected_components, in_blocks, linked_positions, spanning_links
from tickerlake.llm.shingles import (
    band_keys, bands_needed, common_counts, minhash, mixed, odd_similarity, odd_sketch, word_shingles,
)
from tickerlake.llm.tables import id_and_text, stored, text_chunks
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

BAND_ROWS = 5
SKETCH_SAMPLES = 80
SKETCH_BITS = 256
# Standard deviation of the sketch's estimate near the threshold, with room for five of them.
SKETCH_MARGIN = 0.25
BLOCK_ROWS = 512
BUNDLE_ROWS = 48
CHUNK_BYTES = 2 * 1024 * 1024


def signatures(docs: DataFrame, width: int, n_bands: int) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit digest of the set (``low, high``) and its band keys."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, most=CHUNK_BYTES):
            sets = word_shingles(batch.column("text"), width)
            digest = lambda values: pa.array(np.array([v.sum() for v in values], np.uint64).view(np.int64))
            bands = [band_keys(minhash(s, n_bands * BAND_ROWS), n_bands) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), digest(sets),
                 digest([mixed(s) for s in sets]), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "low", "high", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(signed, f"doc_id {kind}, n_shingles bigint, low bigint, high bigint, bands array<bigint>")


def full_sets(texts: DataFrame, width: int) -> DataFrame:
    """The odd sketch and the full shingle set of each text, next to its block."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, most=CHUNK_BYTES):
            sets = word_shingles(batch.column("text"), width)
            sketches = [odd_sketch(minhash(s, SKETCH_SAMPLES), SKETCH_BITS) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "cluster", "blocks", "slot")), pa.array(sketches, pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["id", "cluster", "blocks", "slot", "sketch", "shingles"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "cluster", "blocks", "slot", "text").mapInArrow(
        listed, f"id {kind}, cluster bigint, blocks int, slot int, sketch binary, shingles binary")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` and ``kept`` for every document.

    Documents link when ``100 * intersection >= percent * union`` of their sets of
    ``width``-word shingles. ``component_id`` is the smallest id reachable over links, and
    the document with that id is kept. A text without words (or null) links with nothing.
    Ids must be unique and not null.
    """
    texts = id_and_text(docs, id_col, text_col)
    signed = stored(signatures(texts, width, bands_needed(percent, BAND_ROWS)), "signatures")
    equal = ["low", "high", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id"))

    entries = (signed.join(classes.select("first_id"), F.col("doc_id") == F.col("first_id"))
               .select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")))
    lowest = entries.groupBy("bucket").agg(F.min("id").alias("low_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = connected_components(
        entries.join(lowest, "bucket").select(F.col("id").alias("a"), F.col("low_id").alias("b")))
    placed = in_blocks(candidates.withColumnRenamed("component", "cluster"), "cluster", BLOCK_ROWS, BUNDLE_ROWS)

    def confirmed(frame: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
        sketches = np.frombuffer(b"".join(frame["sketch"]), np.uint64).reshape(len(frame), -1)
        close = odd_similarity(sketches[left], sketches[right], SKETCH_SAMPLES) >= percent / 100 - SKETCH_MARGIN
        i, j = linked_positions(close, left, right)
        left, right = np.unique(i), np.unique(j)
        if not len(i):
            return pd.DataFrame({"a": frame["id"][:0], "b": frame["id"][:0]})
        sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
        common = common_counts([sets[k] for k in left], [sets[k] for k in right])
        both = common[np.searchsorted(left, i), np.searchsorted(right, j)]
        sizes = np.array([len(s) for s in sets])
        linked = 100 * both >= percent * (sizes[i] + sizes[j] - both)
        return spanning_links(frame["id"].to_numpy(), i[linked], j[linked])

    kind = texts.schema["doc_id"].dataType.simpleString()
    # The candidates grow with the corpus, so they are never broadcast.
    sets = full_sets(texts.join(placed.hint("merge"), F.col("doc_id") == F.col("id")), width)
    links = compare_blocks(sets, "cluster", confirmed, f"a {kind}, b {kind}")
    merged = connected_components(links).select(F.col("id").alias("_id"), "component")

    component = F.coalesce("component", "first_id", "doc_id")
    return (signed.drop("bands").join(classes, equal, "left").join(merged, F.col("first_id") == F.col("_id"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
