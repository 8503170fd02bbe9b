"""SentencePiece encoding and decoding of whole texts, with work shared between words.

Distinct marked words of a batch are sorted, which walks their trie depth first: a word
takes over the forward states of the prefix it shares with the word before it. The forward
state of a prefix is the last piece of its best segmentation. Models of merge pieces allow
only one segmentation in which every two neighbours stay apart, so a Viterbi step looks for
the piece that may follow the best segmentation of what precedes it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.llm.tables import id_and_text, text_chunks
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
MAX_REMEMBERED = 800_000


@dataclass
class MergePieces:
    """A merge model: the id of each piece, and how merging builds it."""

    ids: dict[str, int]
    byte_ids: list[int]
    ranks: dict[str, int]
    halves: dict[str, tuple[str, str]]
    texts: list[bytes]
    longest: int
    known: dict[tuple[str, str], bool] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> MergePieces:
        """Read a SentencePiece model file of merge pieces with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids, byte_ids, texts = {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"")
            else:
                ids[piece] = i
                texts.append(piece.replace(MARK, " ").encode())
        merged = sorted((p for p in ids if len(p) > 1 and p.strip(MARK)), key=lambda p: -model.get_score(ids[p]))
        ranks = {piece: rank for rank, piece in enumerate(merged)}
        found = cls(ids, byte_ids, ranks, {}, texts, max(map(len, ids)))
        for piece in merged:
            found.halves[piece] = found._last_merge(piece)
        return found

    def _last_merge(self, piece: str) -> tuple[str, str]:
        """The two parts that remain before merging completes ``piece``."""
        parts = list(piece)
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        Undoes the merges next to their border from the latest on; they would have merged if
        parts at the border join earlier than the merge just undone (of equal merges, the
        left one comes first).
        """
        if (known := self.known.get((left, right))) is not None:
            return known
        key, ranks, limit = (left, right), self.ranks, len(self.ranks)
        while (across := ranks.get(left + right, limit)) >= limit:
            a, b = ranks.get(left, -1), ranks.get(right, -1)
            if a > b:
                limit, left = a, self.halves[left][1]
            elif b >= 0:
                limit, right = b + 1, self.halves[right][0]
            else:
                break
        if len(self.known) >= MAX_REMEMBERED:
            self.known.clear()
        self.known[key] = across >= limit
        return across >= limit

    def piece_ids(self, piece: str) -> list[int]:
        """The piece's id, or the ids of its bytes."""
        found = self.ids.get(piece)
        return [found] if found is not None else [self.byte_ids[b] for b in piece.encode()]

    def blanks(self, n: int) -> list[int]:
        """Ids of a run of ``n`` marks, as long pieces as there are from the left."""
        return [self.ids[MARK * self.longest]] * (n // self.longest) + ([self.ids[MARK * (n % self.longest)]] if n % self.longest else [])

    def segment(self, words: list[str]) -> Iterator[list[str]]:
        """The pieces of each of the sorted ``words``, which start with at most one mark."""
        ranks, known, longest = self.ranks, self.known, self.longest
        before, last = "", [0]  # last[end]: where the last piece of the first `end` characters starts
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end - 1):
                    piece = word[start:end]
                    if piece in ranks:
                        if not start:
                            break
                        left = word[last[start]:start]
                        apart = known.get((left, piece))
                        if self.stay_apart(left, piece) if apart is None else apart:
                            break
                else:
                    start = end - 1
                last.append(start)
            cut, end = [], len(word)
            while end:
                cut.append(word[last[end]:end])
                end = last[end]
            cut.reverse()
            before = word
            yield cut

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids (32-bit, little-endian) of each marked word."""
        found, ids = {}, self.ids
        plain = sorted(w for w in words if w[-1] != MARK and w[1:2] != MARK)
        for word, cut in zip(plain, self.segment(plain), strict=True):
            try:
                found[word] = array("i", [ids[piece] for piece in cut]).tobytes()
            except KeyError:
                found[word] = array("i", [i for piece in cut for i in self.piece_ids(piece)]).tobytes()
        spaced = sorted(words - found.keys())
        for word, cut in zip(spaced, self.segment([MARK + w.lstrip(MARK) for w in spaced]), strict=True):
            marks = len(word) - len(word.lstrip(MARK)) - (cut[0] != MARK)
            pieces = [i for piece in cut[cut[0] == MARK:] for i in self.piece_ids(piece)]
            found[word] = array("i", [*self.blanks(marks), *pieces]).tobytes()
        return found


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of each whole text (none for a null or empty text)."""
    model = MergePieces.load(model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[str, bytes] = {}
        for batch in text_chunks(batches):
            words = [WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in batch.column("text").to_pylist()]
            distinct = set().union(*words)
            new = distinct - table.keys()
            if len(table) + len(new) > MAX_REMEMBERED:
                table.clear()
                new = distinct
            table.update(model.encode_words(new))
            ids = [b"".join(map(table.__getitem__, w)) for w in words]
            bounds = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(ids), np.int32))], ["doc_id", "ids"])

    frame = id_and_text(docs, id_col, text_col)
    return frame.mapInArrow(encoded, f"doc_id {frame.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text`` to rows of ``doc_id`` and ``ids``; null ids give an empty text."""
    texts = MergePieces.load(model_file).texts

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            found = [b"".join(map(texts.__getitem__, row.values.to_numpy().tolist() if row.is_valid else ())) for row in column]
            found = [t.removeprefix(b" ").decode(errors="replace") for t in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, pa.array(found, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, ids array<int>, text string")
