"""Document quality by regularised quadratic discriminant analysis.

Every text is reduced to a dozen statistics (length, vocabulary, symbols, repetition, ...),
transformed towards a normal shape. Each class gets a mean and a covariance that is shrunk
towards the pooled covariance and a sphere; a document's score is the posterior from the
difference of the two Mahalanobis log-densities, computed with the classes' Cholesky factors.

The class moments are sums over all labelled training rows, aggregated by Spark; the driver
only sees one row of sums per class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import id_and_text, raw_texts, text_chunks
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    w.encode() for w in (
        "the of and to in a is that it for was on are as with by this be from "
        "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
        "le la les de des et un une du en est que dans qui pour au par sur pas avec "
        "el los las y que del se por con su para una como al es lo más"
    ).split())

FEATURES = ("n_words", "word_length", "vocabulary", "function_words", "symbols", "exclamations", "upper_case",
            "digits", "adjacent_repeats", "repeated_lines", "sentence_ends", "separators")

SYMBOLS = b"#*$%&|<>@^~_=+{}[]\\"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"


def _rate(count: int, total: int, usual: float = 0.0, weight: int = 20) -> float:
    """A share on a square-root scale, which evens out the spread of small shares.

    ``weight`` pseudo-observations at the ``usual`` share keep a text of one or two words
    from looking extreme.
    """
    return math.sqrt((count + usual * weight) / (total + weight))


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one text, in the order of :data:`FEATURES`."""
    words = text.split()
    n, size = len(words), len(text)
    lower = [w.strip(b".,;:!?") for w in text.lower().split()]
    lines = [line for line in text.split(b"\n") if line.strip()]
    drop = lambda chars: size - len(text.translate(None, chars))
    return [
        math.log(max(n, 50)),
        math.log((sum(map(len, words)) + 6 * 20) / (n + 20)),
        math.log(len(set(lower)) + 20) / math.log(n + 20),
        _rate(sum(map(FUNCTION_WORDS.__contains__, lower)), n, 0.3),
        _rate(drop(SYMBOLS), size),
        _rate(drop(b"!"), size),
        _rate(drop(UPPER), size, 0.03, 100),
        _rate(drop(DIGITS), size),
        _rate(sum(map(eq, lower, lower[1:])), n),
        _rate(len(lines) - len(set(lines)), len(lines)),
        _rate(drop(b".?"), n, 0.1),
        _rate(words.count(b"|") + words.count(b"-"), n),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the array ``stats`` of transformed statistics of each whole text."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            stats = [statistics(t) for t in raw_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    frame = id_and_text(docs, id_col, text_col)
    return frame.mapInArrow(measured, f"doc_id {frame.schema['doc_id'].dataType.simpleString()}, stats array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Two classes' means, Cholesky factors of their precision, and log prior less half log-determinant."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Posterior of class 1 for rows of statistics."""
        logs = [offset - 0.5 * (((stats - mean) @ white) ** 2).sum(axis=1)
                for mean, white, offset in zip(self.means, self.whiteners, self.offsets, strict=True)]
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_discriminant(labelled: DataFrame, to_pooled: float = 0.1, to_sphere: float = 0.01) -> Discriminant:
    """Fit from rows of ``stats`` and ``label`` (0 or 1; others are ignored).

    ``to_pooled`` and ``to_sphere`` are the shares of the pooled covariance and of a diagonal
    with its mean variance in each class covariance. Unless both classes have rows, the
    model scores every document 0.5.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col("stats")[i] for i in range(d)]
    rows = {r["label"]: r for r in labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*(F.sum(c) for c in x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")).collect()}
    if len(rows) < 2:
        return Discriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    counts, means, scatters = [], [], []
    for label in (0, 1):
        n, mean = rows[label]["n"], np.array(rows[label]["sums"]) / rows[label]["n"]
        products = np.zeros((d, d))
        for (i, j), total in zip(pairs, rows[label]["products"], strict=True):
            products[i, j] = products[j, i] = total
        counts.append(n)
        means.append(mean)
        scatters.append(products - n * np.outer(mean, mean))
    pooled = sum(scatters) / sum(counts)
    sphere = np.eye(d) * max(np.trace(pooled) / d, 1e-6)
    whiteners, offsets = [], []
    for n, scatter in zip(counts, scatters, strict=True):
        cov = (1 - to_pooled - to_sphere) * scatter / n + to_pooled * pooled + to_sphere * sphere
        lower = np.linalg.cholesky(cov)
        whiteners.append(np.linalg.inv(lower).T)
        offsets.append(math.log(n / sum(counts)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(whiteners), np.array(offsets))


def score_quality(stats: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better quality) from document statistics."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))],
                                             ["doc_id", "score"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    return stats.select("doc_id", "stats").mapInArrow(scored, f"doc_id {kind}, score double")
