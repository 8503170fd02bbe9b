"""Packing tokenised documents into training sequences, with a bound on what is possible.

Documents are cut into pieces of at most one sequence. Spark deals the pieces to groups that
each pack best-fit decreasing. A lower bound from dual feasible functions tells how many
sequences any packing needs. While more are in use, the sequences with gaps give back their
pieces, which meet those of other groups and are packed again.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import id_and_text, kept_by_worker, stored, text_chunks
from tickerlake.session import ship_with_tasks

if TYPE_CHECKING:
    from tokenizers import Tokenizer

ship_with_tasks(__name__)

MAX_REMEMBERED = 1_000_000
GROUP_PIECES = 2_000
# Characters whose lower case may depend on normalising; letters that normalising leaves alone; and a
# full stop or comma between a letter or digit and a blank.
BEYOND_LATIN = re.compile("[^\\x00-ÿ]")
LETTERS = re.compile("[a-zß-öø-ÿ]+")
WORD_END = re.compile(r"[.,](?<=[^\W_].)(?= )")


class WordTokenizer:
    """Token ids of texts, remembering those of words between blanks.

    For byte-level tokenizers that drop white space and case and part letters from
    punctuation, so that a text's ids are those of its lower-case words and of the full
    stops and commas behind them.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {"": b""}

    def learn(self, words: list[str], tokenizer: Tokenizer) -> None:
        """Tokenise new words in few calls and tell their ids apart by word."""
        for at in range(0, len(words), 1_000):
            part = words[at:at + 1_000]
            encoding = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4").tobytes()
            bounds = (4 * np.searchsorted(np.array(encoding.word_ids), np.arange(len(part) + 1))).tolist()
            self.known.update((word, ids[begin:end]) for word, begin, end in zip(part, bounds[:-1], bounds[1:], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        texts = [t if BEYOND_LATIN.search(t) else t.lower() for t in texts]
        words = [WORD_END.sub(r" \g<0>", t.replace("\n", " ")).split(" ") for t in texts]
        distinct = set().union(*words)
        new = distinct - self.known.keys()
        if len(self.known) + len(new) > MAX_REMEMBERED:
            self.known = {"": b""}
            new = distinct - {""}
        plain = list(filter(LETTERS.fullmatch, new))
        self.learn(plain, self.letters)
        self.learn(list(new.difference(plain)), self.tokenizer)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Each document's ids, ended by id 0 and cut into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, ``with_ids``, the piece's ``ids``.
    A null or empty text is the end token alone.
    """
    run = uuid.uuid4().hex

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept_by_worker(tokenizer_file, run, lambda: WordTokenizer(tokenizer_file))
        width = 4 * capacity
        for batch in text_chunks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows, pieces = [], []
            for row, ids in enumerate(tokenizer.encode(texts)):
                ids += bytes(4)
                for start in range(0, len(ids), width):
                    rows.append((row, start // width, start // 4))
                    pieces.append(ids[start:start + width])
            row, piece, start = np.array(rows, np.int64).T
            lengths = np.array([len(p) // 4 for p in pieces])
            found = {"doc_id": batch.column("doc_id").take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)),
                     "start": pa.array(start), "length": pa.array(lengths),
                     "ids_crc32": pa.array(np.array([zlib.crc32(p) for p in pieces], np.int64))}
            if with_ids:
                bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                found["ids"] = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(pieces), np.int32))
            yield pa.RecordBatch.from_pydict(found)

    frame = id_and_text(docs, id_col, text_col)
    kind = frame.schema["doc_id"].dataType.simpleString()
    return frame.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
                            + ", ids array<int>" * with_ids)


def least_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``counts`` pieces of each of the ``lengths`` can beat.

    For each threshold, a dual feasible function counts pieces that leave less than the
    threshold free as whole sequences and drops those below it.
    """
    order = np.argsort(lengths)
    lengths, counts = lengths[order], counts[order]
    pieces = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    best = 0
    steps = np.unique(np.concatenate([[0], lengths, capacity + 1 - lengths]))
    for threshold in steps[steps <= capacity // 2].tolist():
        small, large = np.searchsorted(lengths, [threshold, capacity - threshold + 1])
        filled = (pieces[-1] - pieces[large]) * capacity + tokens[large] - tokens[small]
        best = max(best, -(-int(filled) // capacity))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of each piece, and each sequence's fill."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[tuple[int, int]] = []
    fill: list[int] = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        at = bisect_left(free, (length, -1))
        if at < len(free):
            room, chosen = free.pop(at)
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        sequence[piece], offset[piece] = chosen, fill[chosen]
        fill[chosen] += length
        if room > length:
            insort(free, (room - length, chosen))
    return sequence, offset, np.array(fill, np.int64)


def pack(pieces: DataFrame, capacity: int, rounds: int = 4, gap: float = 0.01) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id, piece, length`` and others).

    Pieces are packed in groups, and a lower bound certifies how few sequences each could do with.
    Groups exchange the pieces of sequences with a free share over ``gap`` and are packed again. Where the
    number meets the bound and all gaps together are less than a sequence, only the emptiest goes on. This ends when
    the number in use meets the bound over all pieces, or after ``rounds`` rounds; :func:`sequences_used`
    tells how far the result is from the bound. Pieces of equal length are packed in the order
    in which they come. Without pieces there are no sequences.
    """
    columns = pieces.columns
    pending = pieces.where(F.col("length") < capacity)
    full = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    sizes = pending.groupBy("length").agg(F.count("*").alias("n")).toPandas()
    bound = least_sequences(sizes["length"].to_numpy(), sizes["n"].to_numpy(), capacity) if len(sizes) else 0
    waiting, settled, done = int(sizes["n"].sum()), 0, [full]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].to_numpy()
        sequence, offset, fill = best_fit(lengths, capacity)
        open_still = fill < capacity * (1 - gap)
        if len(fill) == least_sequences(*np.unique(lengths, return_counts=True), capacity) == -(-lengths.sum() // capacity):
            open_still &= np.arange(len(fill)) == fill.argmin()
        number = -1 - ((frame["_group"].to_numpy() * (GROUP_PIECES << 8) + sequence) * 16 + frame["_turn"].to_numpy())
        return frame.drop(columns=["_group", "_turn"]).assign(sequence_id=number, offset=offset, open=open_still[sequence])

    for turn in range(rounds):
        if not waiting:
            break
        groups = math.ceil(waiting / GROUP_PIECES)

        dealt = pending.withColumns({"_turn": F.lit(turn), "_group": F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups))})
        placed = stored(dealt.groupBy("_group").applyInPandas(packed, f"{kinds}, sequence_id bigint, offset bigint, open boolean"), "packed")
        heads = placed.where("offset = 0").agg(F.count("*"), F.count_if(~F.col("open"))).first()
        if turn == rounds - 1 or groups == 1 or settled + heads[0] <= bound:
            done.append(placed.drop("open"))
            break
        done.append(placed.where("not open").drop("open"))
        settled += heads[1]
        pending = placed.where("open").select(*columns)
        waiting = pending.count()
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def sequences_used(packed: DataFrame, capacity: int) -> tuple[int, int]:
    """The number of sequences of packed pieces, and the least that any packing of them needs."""
    sizes = packed.groupBy("length").agg(F.count("*").alias("n"), F.count_if(F.col("offset") == 0).alias("heads")).toPandas()
    if not len(sizes):
        return 0, 0
    return int(sizes["heads"].sum()), least_sequences(sizes["length"].to_numpy(), sizes["n"].to_numpy(), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence (``sequence_id, ids``), from packed pieces that hold their ``ids``."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
