"""Helpers shared by the text operators: stored intermediate tables and bounded text chunks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import run_folder, ship_with_tasks

ship_with_tasks(__name__)

CHUNK_BYTES = 8 * 1024 * 1024
T = TypeVar("T")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then read a fixed table: nothing is recomputed when an executor is lost,
    and scans prune its columns. ``options`` are those of the Parquet writer.
    """
    path = run_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` has it (in any case)."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def id_and_text(docs: DataFrame, id_col: str, text_col: str, **labels: str) -> DataFrame:
    """The columns an operator reads, under fixed names, whatever else ``docs`` holds.

    ``labels`` maps further names to the columns they come from, read as strings.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       *(F.col(column).cast("string").alias(name) for name, column in labels.items()))


def raw_texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text, empty for a null."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches with at most ``most`` bytes of text, or a single row above that."""
    for batch in batches:
        sizes = [s or 0 for s in pa.compute.binary_length(batch.column(column)).to_pylist()]
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)


def kept_by_worker(name: str, run: str, make: Callable[[], T]) -> T:
    """What ``make`` returned to an earlier task of the same ``run`` in this Python worker, or now returns.

    For lookup tables of bounded size that only save time: a new worker starts without them,
    and a new run replaces them. They hang on a module, because what is shipped with a task
    goes when the task ends.
    """
    kept = vars(sys.modules.setdefault(f"{__name__}.kept", ModuleType("kept")))
    if kept.get(name, ("", None))[0] != run:
        kept[name] = run, make()
    return kept[name][1]
