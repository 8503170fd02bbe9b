"""Quality rules whose cut-offs follow the data.

Each text is measured (words, symbols, repeated lines and phrases). For every language and
source, mergeable quantile sketches of the measures give fences: quartiles widened by a
multiple of the interquartile range. A document outside its group's fences is dropped.
Groups with few documents take the fences of their language, or of all documents, from the
same sketches merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import id_and_text, raw_texts, text_chunks
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

# Measures of a document, and the least distance from the median at which a fence stands,
# so that groups without any spread don't drop a document for one odd character.
MEASURES = {
    "symbol_share": (lambda: F.col("n_symbols") / F.col("word_chars"), 0.05),
    "word_length": (lambda: F.col("word_chars") / F.col("n_words"), 2.5),
    "dup_lines": (lambda: F.col("n_dup_lines") / F.col("n_words"), 0.05),
    "repeat_share": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.3),
}


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[where] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts of one text, in the order of :data:`COUNTS`."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, WHITE_SPACE).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
            source_col: str = "source") -> DataFrame:
    """``doc_id, lang, source``, the counts of each whole text and the measures drawn from them.

    A null text counts as empty; without words the measures are null.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = np.array([text_counts(t) for t in raw_texts(batch.column("text"))], np.int64).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")), *map(pa.array, found)],
                ["doc_id", "lang", "source", *COUNTS])

    frame = id_and_text(docs, id_col, text_col, lang=lang_col, source=source_col)
    kind = frame.schema["doc_id"].dataType.simpleString()
    counts = frame.mapInArrow(counted, f"doc_id {kind}, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS))
    return counts.withColumns({name: F.when(F.col("n_words") > 0, value()) for name, (value, _) in MEASURES.items()})


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _fences(n: Column, spread: float) -> Column:
    """Per measure, the lowest and highest value that passes; null where ``n`` documents are too few."""
    def fence(name: str, least: float) -> Column:
        at = lambda rank: F.expr(f"kll_sketch_get_quantile_double({name}, {rank}D)")
        reach = spread * (at(0.75) - at(0.25))
        return F.struct(F.least(at(0.25) - reach, at(0.5) - least).alias("low"),
                        F.greatest(at(0.75) + reach, at(0.5) + least).alias("high"))
    return F.when(n, F.struct(*(fence(name, least).alias(name) for name, (_, least) in MEASURES.items())))


def adaptive_fences(measured: DataFrame, min_documents: int = 200, spread: float = 4.0) -> DataFrame:
    """``lang, source, fences``: the range of each measure that passes in each group.

    Sketches are built from documents that pass the base rules. Fences lie ``spread``
    interquartile ranges outside the quartiles.
    """
    names = list(MEASURES)
    groups = measured.where(~base_failed()).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.expr(f"kll_sketch_agg_double({name})").alias(name) for name in names))
    merged = [F.sum("n").alias("n"), *(F.expr(f"kll_merge_agg_double({name})").alias(name) for name in names)]
    enough = F.col("n") >= min_documents
    by_lang = groups.groupBy("lang").agg(*merged).select(F.col("lang").alias("_lang"), _fences(enough, spread).alias("of_lang"))
    overall = groups.agg(*merged).where("n > 0").select(_fences(F.lit(True), spread).alias("of_all"))
    own = groups.select("lang", "source", _fences(enough, spread).alias("own"))
    return (own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left").join(overall, how="left")
            .select("lang", "source", F.coalesce("own", "of_lang", "of_all").alias("fences")))


def apply_rules(measured: DataFrame, fences: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    groups = fences.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "fences")
    inside = F.lit(True)
    for name in MEASURES:
        inside &= F.col(name).between(F.col(f"fences.{name}.low"), F.col(f"fences.{name}.high"))
    return (measured.join(groups, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .drop("_lang", "_source", "fences"))
