"""Repair of conversations whose turns were lost, repeated, cut off or given the wrong role.

A repaired conversation alternates between user and assistant and may start with a system
turn. Each turn becomes one symbol of its role and fault. What any run of symbols can cost
is a small matrix over the states of that alternation, with the cheapest edits of each
entry. Runs that many conversations share are rules of one grammar (Re-Pair), so each is
worked out once, and conversations with equal symbols are one row to begin with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import stored, text_chunks
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

WORDED = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
#: Symbols "A" to "L": the role's initial (s, u, a or another) by what is wrong with the turn.
ROLES, FAULTS = "sua", ("fine", "truncated", "dropped")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States of the repaired conversation: nothing yet, after the system turn, after a user's, after an assistant's.
#: Each maps a role's initial to the next state.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FINAL = (0, 3)
MOST_SYMBOLS = 256
CHUNK_BYTES = 256 * 1024
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class Rope(NamedTuple):
    """A string of edits, joined from parts that others share; its hash tells equal parts apart from others."""

    length: int
    hash: int
    parts: tuple[Rope, Rope] | str


def leaf(edit: str) -> Rope:
    return Rope(len(edit), ord(edit) if edit else 0, edit)


def joined(left: Rope, right: Rope) -> Rope:
    if not left.length or not right.length:
        return left if left.length else right
    return Rope(left.length + right.length, (left.hash * pow(HASH_BASE, right.length, HASH_PRIME) + right.hash) % HASH_PRIME, (left, right))


def comes_first(left: Rope, right: Rope) -> bool:
    """Whether ``left`` is less than ``right`` in ASCII order, found without writing either out."""
    one, two = [left], [right]
    while one and two:
        a, b = one.pop(), two.pop()
        if (a.length, a.hash) == (b.length, b.hash):
            continue
        if a.length == b.length == 1:
            return a.parts < b.parts
        if a.length >= b.length:
            one += a.parts[::-1]
            two.append(b)
        else:
            two += b.parts[::-1]
            one.append(a)
    return not one and bool(two)


def written(rope: Rope) -> str:
    found, left = [], [rope]
    while left:
        part = left.pop().parts
        if isinstance(part, str):
            found.append(part)
        else:
            left += part[::-1]
    return "".join(found)


#: Cheapest edits between two states: {(from, to): (cost, edits)}.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def cheapest(options: Iterator[tuple[tuple[int, int], int, Rope]]) -> Matrix:
    best: Matrix = {}
    for states, cost, edits in options:
        held = best.get(states)
        if held is None or cost < held[0] or (cost == held[0] and comes_first(edits, held[1])):
            best[states] = cost, edits
    return best


def product(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest edits of two runs in a row.

    Of equally cheap edits the ASCII-least stay. That holds for longer runs too: edits of
    one run that cost the same never begin with one another.
    """
    return cheapest(((i, j), a[0] + b[0], joined(a[1], b[1]))
                    for (i, k), a in left.items() for (m, j), b in right.items() if k == m)


def insertions() -> Matrix:
    none = {(state, state): (0, leaf("")) for state in range(4)}
    one = {(i, j): (INSERT, leaf("I")) for i in range(4) for role, j in STEPS[i].items() if role != "s"}
    step = cheapest((states, *option) for table in (none, one) for states, option in table.items())
    return product(step, product(step, step))


def turn_matrix(symbol: int) -> Matrix:
    """Edits of one turn and of what is inserted before it."""
    role, fault = (ROLES + "-")[symbol // 3], FAULTS[symbol % 3]
    options = [((i, i), DELETE, leaf("D")) for i in range(4)]
    if fault != "dropped":
        extra = TRUNCATED if fault == "truncated" else 0
        options += [((i, j), extra, leaf("K")) for i in range(4) for r, j in STEPS[i].items() if r == role]
        options += [((i, j), extra + REROLE, leaf("R")) for i in range(4) for r, j in STEPS[i].items() if r != "s"]
    return product(insertions(), cheapest(iter(options)))


def grammar(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: the most frequent pair of neighbours becomes a new symbol, again and again.

    Negative symbols part the sequences and are never paired. Returns the shortened sequences and
    the pair behind each symbol from 12 on; the number of symbols is bounded, not the text.
    """
    rules: list[tuple[int, int]] = []
    while 12 + len(rules) < MOST_SYMBOLS and len(symbols) > 1:
        paired = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        codes = np.where(paired, symbols[:-1] * MOST_SYMBOLS + symbols[1:], -1)
        times = np.bincount(codes[paired], minlength=1)
        code = int(times.argmax())
        if times[code] < 3:
            break
        at = np.flatnonzero(codes == code)
        if code // MOST_SYMBOLS == code % MOST_SYMBOLS:
            run = np.cumsum(np.append(True, np.diff(at) > 1)) - 1
            starts = np.flatnonzero(np.append(True, np.diff(at) > 1))
            at = at[(np.arange(len(at)) - starts[run]) % 2 == 0]
        symbols[at] = 12 + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append(divmod(code, MOST_SYMBOLS))
    return symbols, rules


def repaired_roles(symbols: bytes, edits: str) -> list[dict]:
    """The turns that ``edits`` leave: number of the source turn (none if inserted) and new role (none if kept)."""
    turns, source, state = [], 0, 0
    for edit in edits:
        if edit in "KR" or edit == "I":
            kept_system = edit == "K" and symbols[source] - 65 < 3
            role = "s" if kept_system else "a" if state == 2 else "u"
            state = STEPS[state][role]
            turns.append({"source": None if edit == "I" else source,
                          "role": None if edit == "K" else {"u": "user", "a": "assistant"}[role]})
        source += edit != "I"
    return turns


def cheapest_repairs(patterns: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of each sequence of symbols."""
    flat = np.frombuffer(b"@".join(patterns), np.uint8).astype(np.int64) - 65
    short, rules = grammar(flat)
    matrices = [turn_matrix(symbol) for symbol in range(12)]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    after = insertions()
    found = []
    for part in np.split(short, np.flatnonzero(short < 0)) if patterns else []:
        row = [matrices[symbol] for symbol in part if symbol >= 0]
        while len(row) > 8:
            row = [reduce(product, row[k:k + 2]) for k in range(0, len(row), 2)]
        start: Matrix = {(0, 0): (0, leaf(""))}
        ends = reduce(product, [*row, after], start)
        best = cheapest(((0, 0), *ends[0, state]) for state in FINAL if (0, state) in ends)
        found.append((best[0, 0][0], written(best[0, 0][1])))
    return found


def repaired_patterns(patterns: DataFrame) -> DataFrame:
    """``cost``, ``audit`` and the repaired ``turns`` of each distinct ``pattern`` of symbols."""
    turns = pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())]))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "pattern", CHUNK_BYTES):
            symbols = [p.encode() for p in batch.column("pattern").to_pylist()]
            repairs = cheapest_repairs(symbols)
            yield pa.RecordBatch.from_arrays(
                [batch.column("pattern"), pa.array([cost for cost, _ in repairs], pa.int64()), pa.array([edits for _, edits in repairs]),
                 pa.array([repaired_roles(s, edits) for s, (_, edits) in zip(symbols, repairs, strict=True)], turns)],
                ["pattern", "cost", "audit", "turns"])

    return patterns.mapInArrow(solved, "pattern string, cost bigint, audit string, turns array<struct<source int, role string>>")


def _symbol(role: Column, fault: Column) -> Column:
    initial = F.instr(F.lit(ROLES), F.substring(role, 1, 1))
    return F.char(65 + F.when((initial == 0) | (role == ""), 9).otherwise(3 * (initial - 1)) + fault)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns of the repaired conversations.

    Turns are ordered by ``turn_col`` (nulls first), then by role and text. A turn is blank
    without a character other than white space, else a duplicate if its role and text came
    before in the conversation, else truncated unless it ends with ``.``, ``!`` or ``?``.
    Keeping a turn is free, giving it the role of user or assistant costs 1, deleting it 2, inserting
    an empty one 5, and leaving a truncated one 5; blank turns and duplicates must go.

    The report has ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours that don't alternate), ``cost`` and ``audit``: the
    initials of the cheapest edits (Keep, Rerole, Delete, Insert), the ASCII-least if several
    cost the same. The repaired turns have ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    Null roles and texts count as one blank, null conversation ids as one conversation. An empty table
    gives empty results. Equal turns are counted before they are shuffled and turns are sorted by range,
    so texts of a long conversation spread over tasks; only its symbols and edits, a few
    bytes for each turn, meet in one row.
    """
    order = ["conv_id", "turn", "role", "text"]
    said = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    said = stored(said.groupBy(*order).agg(F.count("*").cast("int").alias("copies")).repartitionByRange("conv_id", "turn", "role")
                  .sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")

    first = said.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("_first")).select("_first")
    blank = ~F.col("text").rlike(WORDED)
    marked = said.select("conv_id", "turn", "place", "copies", "role", blank.alias("blank"), (~F.col("text").rlike(ENDED)).alias("open"))
    marked = marked.join(first, F.col("place") == F.col("_first"), "left").withColumn("first", ~F.col("blank") & F.col("_first").isNotNull())
    symbols = F.concat(_symbol(F.col("role"), F.when(~F.col("first"), 2).otherwise(F.col("open").cast("int"))),
                       F.repeat(_symbol(F.col("role"), F.lit(2)), F.col("copies") - 1))
    listed = F.sort_array(F.collect_list(F.struct("place", "copies", symbols.alias("symbols"))))
    report = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - F.col("first").cast("int"))).alias("duplicate"),
        F.sum((F.col("first") & F.col("open")).cast("int")).alias("truncated"), listed.alias("listed"))
    report = stored(report.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", F.array_join("listed.symbols", "").alias("pattern"),
        F.flatten(F.transform("listed", lambda t: F.array_repeat(t["place"], t["copies"]))).alias("places")), "conversation-faults")
    repairs = stored(repaired_patterns(report.select("pattern").distinct()), "conversation-repairs")
    report = report.join(repairs, "pattern")

    # Initials of all turns, and of neighbours in a row those that may follow each other (overlaps included).
    initials = F.translate("pattern", "ABCDEFGHIJKL", "sssuuuaaa---")
    legal = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    kept = (report.select("conv_id", "places", F.posexplode("turns").alias("position", "edit"))
            .select("conv_id", "position", F.col("edit.role").alias("_role"), F.get("places", F.col("edit.source")).alias("_place")))
    repaired = kept.join(said.select("place", "role", "text"), F.col("_place") == F.col("place"), "left").select(
        "conv_id", "position", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated",
                         (F.length("pattern") - 1 - legal).cast("long").alias("illegal"), "cost", "audit"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines in order of ``position``.

    Turns stream through the digest one by one, so a long conversation needs no more memory than a short one.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = digest = None
        for batch in batches:
            kind, done = batch.column("conv_id").type, []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if digest and conv == held:
                    digest.update(b"\n" + line.encode())
                    continue
                if digest:
                    done.append((held, digest.hexdigest()))
                held, digest = conv, hashlib.sha256(line.encode())
            yield listed(done, kind)
        if digest:
            yield listed([(held, digest.hexdigest())], kind)

    def listed(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(digested, f"conv_id {kind}, sha256 string"))
