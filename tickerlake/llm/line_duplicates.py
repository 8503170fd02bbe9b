"""Removal of lines that repeat, exactly or nearly, across a corpus.

Each line with a word is a set of character shingles. Lines meet where a band of their
MinHash values agrees, exact Jaccard similarity confirms them, and of each component of
linked lines only the first occurrence stays. Short shingles let many unlike lines share a
band, so 128 bits of each line's signature are compared first, and only lines that look
alike go on to the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import compare_blocks, connected_components, in_blocks, lowest_reachable, spanning_links
from tickerlake.llm.shingles import (
    agreeing_pairs, band_keys, bands_needed, bit_sketch, keyed_lines, least_agreement, line_minhash, line_shingles, mixed,
    similar_pairs,
)
from tickerlake.llm.tables import id_and_text, stored, text_chunks, unused_name
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

BAND_ROWS = 5
PART_ENTRIES = 500_000
BLOCK_ROWS = 512
SKETCH_BITS = 128
CHUNK_BYTES = 1024 * 1024
#: Text hashed at once, so that arrays of eight bytes a character stay small.
SLICE_BYTES = 128 * 1024


def line_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, line`` (from 0) and a 64-bit ``key`` of the line's text, for lines with a word."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, most=SLICE_BYTES):
            row, line, keys = keyed_lines(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(line), pa.array(keys)], ["doc_id", "line", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(keyed, f"doc_id {kind}, line int, key bigint")


def lines_that_meet(docs: DataFrame, width: int, n_bands: int, parts: int) -> DataFrame:
    """``id`` (a line's key), ``cluster`` and a sketch (``low, high``) of lines that share a band with others.

    Bands with the same lines are one cluster, and a line is in as many clusters as it has
    different company. Bands and sketches travel packed, in ``parts`` that each fit in memory.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, most=CHUNK_BYTES):
            signed = [signatures(part.column("text")) for part in text_chunks(iter([batch]), most=SLICE_BYTES)]
            keys, first = np.unique(np.concatenate([keys for keys, _ in signed]), return_index=True)
            if not len(keys):
                continue
            samples = np.concatenate([samples for _, samples in signed])[first]
            bands = band_keys(samples[:, :n_bands * BAND_ROWS], n_bands).ravel()
            yield by_part(np.stack([bands, np.repeat(keys, n_bands)], axis=1), "bands")
            yield by_part(np.column_stack([keys, bit_sketch(samples[:, :SKETCH_BITS])]), "sketches")

    def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        *_, keys, shingles, bounds = line_shingles(texts, width)
        return keys, line_minhash(shingles, bounds, max(n_bands * BAND_ROWS, SKETCH_BITS))

    def by_part(entries: np.ndarray, name: str) -> pa.RecordBatch:
        part = (entries[:, 0].view(np.uint64) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        rows = pa.array([e.tobytes() for e in np.split(entries[order], starts[1:])], pa.binary())
        none = pa.nulls(len(found), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(found), *((rows, none) if name == "bands" else (none, rows))], ["part", "bands", "sketches"])

    def unpacked(column: pa.ChunkedArray, width: int) -> np.ndarray:
        return np.frombuffer(b"".join(column.drop_null().to_pylist()), np.int64).reshape(-1, width).T

    def met(table: pa.Table) -> pa.Table:
        bands, keys = unpacked(table["bands"], 2)
        order = np.lexsort((keys, bands))
        bands, keys = bands[order], keys[order]
        new = np.append(True, (bands[1:] != bands[:-1]) | (keys[1:] != keys[:-1]))[:len(keys)]
        bands, keys = bands[new], keys[new]
        starts = np.flatnonzero(np.append(True, bands[1:] != bands[:-1])[:len(keys)])
        sizes = np.diff(np.append(starts, len(bands)))
        clusters = np.add.reduceat(mixed(keys.view(np.uint64)), starts).view(np.int64) if len(keys) else keys
        shared = np.repeat(sizes > 1, sizes)
        sketched, low, high = unpacked(table["sketches"], 3)
        sketched, first = np.unique(sketched, return_index=True)
        here, there = pa.nulls(int(shared.sum()), pa.int64()), pa.nulls(len(first), pa.int64())
        columns = ((keys[shared], sketched), (np.repeat(clusters, sizes)[shared], there), (here, low[first]), (here, high[first]))
        return pa.table([pa.chunked_array([pa.array(c) for c in column]) for column in columns], ["id", "cluster", "low", "high"])

    entries = docs.select("text").mapInArrow(packed, "part bigint, bands binary, sketches binary")
    found = stored(entries.groupBy("part").applyInArrow(met, "id bigint, cluster bigint, low bigint, high bigint"), "lines-that-meet")
    sketches = found.where("cluster is null").groupBy(F.col("id").alias("_id")).agg(F.first("low").alias("low"), F.first("high").alias("high"))
    return found.where("cluster is not null").select("id", "cluster").distinct().join(sketches, F.col("id") == F.col("_id")).drop("_id")


def lines_alike(candidates: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``cluster`` of the lines whose sketches look alike; ``cluster`` is now the smallest id among those alike.

    ``candidates`` have a sketch (``low, high``) next to their ``id`` and ``cluster``. Of
    pairs at ``percent`` or more, one in 100,000 is missed.
    """
    least = least_agreement(percent, SKETCH_BITS)

    def alike(frame: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
        sketches = frame[["low", "high"]].to_numpy(np.int64).view(np.uint64)
        i, j = agreeing_pairs(sketches, left, right, least)
        found = np.unique(np.append(i, j))
        root = lowest_reachable(len(frame), i, j)[found]
        return frame.loc[found, ["id", "low", "high"]].assign(cluster=frame["id"].to_numpy()[root])

    placed = in_blocks(candidates, "cluster", BLOCK_ROWS, BLOCK_ROWS)
    return compare_blocks(placed, "cluster", alike, "id bigint, low bigint, high bigint, cluster bigint").distinct()


def line_texts(texts: DataFrame) -> DataFrame:
    """The chosen ``lines`` (``id, line`` and their block) of each text, one row each."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [(*(c[name] for name in names), parts[c["line"]])
                     for text, chosen in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist(), strict=True)
                     for parts in (text.split("\n"),) for c in chosen]
            kinds = (*[pa.int64()] * 4, pa.int32(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], [*names, "text"])

    names = ["id", "cluster", "low", "high", "blocks", "slot"]
    return texts.select("text", "lines").mapInArrow(listed, "id bigint, cluster bigint, low bigint, high bigint, blocks int, slot int, text string")


def repeated_lines(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``repeats``, the numbers (from 0) of the lines to remove, for documents that have any.

    Lines link at a Jaccard similarity of ``percent`` / 100 or more of their sets of
    ``width``-character shingles, ASCII case aside; a shorter line is one shingle. The first
    occurrence by document id and line number stays. Blank lines are never repeats. Document
    ids must be unique.
    """
    texts = id_and_text(docs, id_col, text_col)
    lines = stored(line_keys(texts), "line-keys")
    first = stored(lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first")), "distinct-lines")
    n_bands = bands_needed(percent, BAND_ROWS)
    met = stored(lines_that_meet(texts, width, n_bands, lines.count() * n_bands // PART_ENTRIES + 1), "line-candidates")
    placed = in_blocks(stored(lines_alike(met, percent), "lines-alike"), "cluster", BLOCK_ROWS, BLOCK_ROWS)
    chosen = (placed.join(first.select("key", "first"), F.col("id") == F.col("key"))
              .groupBy(F.col("first.doc_id").alias("_id"))
              .agg(F.collect_list(F.struct("id", F.col("first.line").alias("line"), "cluster", "low", "high", "blocks", "slot")).alias("lines")))
    least = least_agreement(percent, SKETCH_BITS)

    def confirmed(frame: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
        sketches = frame[["low", "high"]].to_numpy(np.int64).view(np.uint64)
        i, j = agreeing_pairs(sketches, left, right, least)
        *_, shingles, bounds = line_shingles(pa.array(frame["text"], pa.string()), width)
        similar = similar_pairs(shingles, bounds, i, j, percent)
        return spanning_links(frame["id"].to_numpy(), i[similar], j[similar])

    # The candidates grow with the corpus, so they are never broadcast.
    chosen = line_texts(texts.join(chosen.hint("merge"), F.col("doc_id") == F.col("_id")))
    links = compare_blocks(chosen, "cluster", confirmed, "a bigint, b bigint")
    merged = connected_components(links).select(F.col("id").alias("_key"), "component")
    groups = first.join(merged, F.col("key") == F.col("_key"), "left").select("key", "first", F.coalesce("component", "key").alias("component"))
    keepers = groups.groupBy("component").agg(F.min("first").alias("keeper"))
    kept = groups.join(keepers, "component").select(F.col("key").alias("_key"), "keeper")
    return (lines.join(kept, F.col("key") == F.col("_key")).where(F.struct("doc_id", "line") != F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_list("line").alias("repeats")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str = "n_removed",
                          **options: int) -> DataFrame:
    """``docs`` without repeated lines in ``text_col``, and the number removed in ``removed_col``.

    Options are those of :func:`repeated_lines`. Texts without repeats, null ones included,
    stay as they are; a text may become empty. A column named like ``removed_col`` is replaced.
    """
    id_name, lines_name = unused_name(docs, "_id"), unused_name(docs, "_repeats")
    repeats = repeated_lines(docs, id_col=id_col, text_col=text_col, **options).select(
        F.col("doc_id").alias(id_name), F.col("repeats").alias(lines_name))
    left = F.filter(F.split(text_col, "\n", -1), lambda line, i: ~F.array_contains(lines_name, i))
    return (docs.join(repeats, F.col(id_col) == F.col(id_name), "left")
            .withColumn(text_col, F.when(F.col(lines_name).isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")))
            .withColumn(removed_col, F.coalesce(F.size(lines_name), F.lit(0))).drop(id_name, lines_name))
