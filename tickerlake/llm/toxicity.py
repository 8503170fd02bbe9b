"""Toxicity by multiple-instance learning.

Only documents are labelled, yet offence sits in single sentences. Each sentence gets a
probability from the words it holds and their beginnings, a document's probability is their noisy-or
(one offending sentence is enough), and the word weights are trained from document labels
through that combination. The sentence probabilities then locate the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import id_and_text, stored, text_chunks
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

# Runs of letters, and the characters that end a sentence.
TOKENS = re.compile(r"[^\W\d_]+|[.!?\n]")
SENTENCES = re.compile(r"[^.!?\n]+")
ENDS = frozenset(".!?\n")


STEMS = (4, 5)
MAX_REMEMBERED = 200_000


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which catch inflected forms never seen in training."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of the features of each distinct word."""

    bias: float = -20.0
    weights: dict[str, float] = field(default_factory=dict)
    seen: dict[str, float] = field(default_factory=dict, compare=False)

    def word(self, word: str) -> float:
        """Summed weights of one word, remembered for a bounded number of words."""
        if (weight := self.seen.get(word)) is None:
            if len(self.seen) >= MAX_REMEMBERED:
                self.seen.clear()
            weight = self.seen[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return weight

    def sentence(self, text: str) -> float:
        """Probability that one sentence offends."""
        return float(1.0 / (1.0 + np.exp(-self.bias - sum(map(self.word, set(TOKENS.findall(text.lower())))))))

    def document(self, text: str) -> float:
        """Noisy-or over the distinct sentences; 0 for a text without words."""
        sentences, words = set(), set()
        for token in [*TOKENS.findall(text.lower()), "."]:
            if token not in ENDS:
                words.add(token)
            elif words:
                sentences.add(frozenset(words))
                words = set()
        odds = np.array([sum(map(self.word, s)) for s in sentences])
        return float(-np.expm1(-np.logaddexp(0.0, self.bias + odds).sum()))


def sentence_words(docs: DataFrame) -> DataFrame:
    """Each document's ``features`` (distinct) and its distinct ``sentences`` as arrays of lower-case words."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [[sorted(s) for s in {frozenset(TOKENS.findall(part)) for part in SENTENCES.findall((t or "").lower())} if s]
                     for t in batch.column("text").to_pylist()]
            features = [sorted({f for s in sentences for w in s for f in word_features(w)}) for sentences in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(features, pa.list_(pa.string())),
                 pa.array(found, pa.list_(pa.list_(pa.string())))],
                ["doc_id", "label", "features", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "label", "text").mapInArrow(
        split, f"doc_id {kind}, label int, features array<string>, sentences array<array<string>>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_documents: int = 20_000, max_words: int = 4_000, min_documents: int = 3,
                 penalty: float = 1e-5, steps: int = 250) -> ToxicityModel:
    """Train on a hash sample of about ``max_documents`` labelled documents.

    ``labels`` holds ``doc_id`` and ``label``. The ``max_words`` words and word
    beginnings whose document frequency differs most between the classes, each in
    ``min_documents`` toxic documents or more, become features. Without toxic documents the model scores every text near 0.
    """
    labels = labels.select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, max_documents / max(1, labels.count()))
    sampled = labels.where(F.pmod(F.xxhash64(F.col("_id"), F.lit("toxicity")), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = id_and_text(docs, id_col, text_col)
    sample = stored(sentence_words(texts.join(sampled, F.col("doc_id") == F.col("_id"))), "toxicity-sample")

    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not totals.get(1) or not totals.get(0):
        return ToxicityModel()
    words = sample.select("label", F.explode("features").alias("word"))
    seen = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    rate_1, rate_0 = (F.col("toxic") + 0.5) / (totals[1] + 1), (F.col("n") - F.col("toxic") + 0.5) / (totals[0] + 1)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("n") - F.col("toxic") + 0.5))
    chosen = (seen.where(F.col("toxic") >= min_documents).withColumn("odds", F.log(rate_1 / rate_0))
              .orderBy(F.desc(F.abs(F.col("odds") / error)), "word").limit(max_words).select("word", "odds").collect())
    vocabulary = {r["word"]: i for i, r in enumerate(chosen)}

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, bounds, plain = [], [], []
            for sentences in batch.column("sentences").to_pylist():
                known = [ids for s in sentences 
                         if (ids := [vocabulary[f] for w in s for f in word_features(w) if f in vocabulary])]
                held.append([i for ids in known for i in ids])
                bounds.append([len(ids) for ids in known])
                plain.append(len(sentences) - len(known))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(held, kind), pa.array(bounds, kind), pa.array(plain, pa.int32())],
                ["label", "words", "lengths", "plain"])

    rows = sample.mapInArrow(indexed, "label int, words array<int>, lengths array<int>, plain int").toArrow()
    weights, bias = _train(rows, np.array([r["odds"] for r in chosen]), penalty, steps)
    return ToxicityModel(bias, {w: float(weights[i]) for w, i in vocabulary.items()})


def _train(rows: pa.Table, odds: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Minimise the noisy-or log-loss over word weights and bias with Adam."""
    toxic = rows["label"].to_numpy() == 1
    words = rows["words"].combine_chunks().flatten().to_numpy()
    lengths = rows["lengths"].combine_chunks()
    per_doc = lengths.value_lengths().to_numpy()
    sizes = lengths.flatten().to_numpy()
    doc_of = np.repeat(np.arange(len(toxic)), per_doc)
    sentence_of = np.repeat(np.arange(len(sizes)), sizes)
    plain = rows["plain"].to_numpy().astype(float)
    theta = np.append(np.clip(odds, -1, 4), -6.0)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence_of, theta[words], minlength=len(sizes))
        hazard = np.bincount(doc_of, np.logaddexp(0, z), minlength=len(toxic)) + plain * np.logaddexp(0, theta[-1])
        pull = np.where(toxic, -1.0 / np.expm1(np.clip(hazard, 1e-9, 40)), 1.0) / len(toxic)
        by_sentence = pull[doc_of] * sigmoid(z)
        grad = np.append(np.bincount(words, by_sentence[sentence_of], minlength=len(odds)),
                         by_sentence.sum() + (pull * plain).sum() * sigmoid(theta[-1]))
        grad[:-1] += penalty * theta[:-1]
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return theta[:-1], float(theta[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``offending``: the sentences more likely offensive than not.

    Each offending sentence has its code-point ``start``, ``end`` (exclusive) and ``score``.
    A null or empty text scores 0 and has none.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in text_chunks(batches):
            scores, spans = [], []
            for text in batch.column("text").to_pylist():
                scores.append(score := model.document(text or ""))
                spans.append([] if score < 0.3 else [
                    {"start": m.start(), "end": m.end(), "score": float(p)}
                    for m in SENTENCES.finditer(text) if (p := model.sentence(m[0])) >= 0.5])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                             ["doc_id", "score", "offending"])

    frame = id_and_text(docs, id_col, text_col)
    id_type = frame.schema["doc_id"].dataType.simpleString()
    return frame.mapInArrow(
        scored, f"doc_id {id_type}, score double, offending array<struct<start: bigint, end: bigint, score: double>>")
