"""Conversation repair against a plain search over all edits. The chat turns are made up for the test."""

import hashlib
import random
import re

import pytest

from tickerlake.llm.conversations import cheapest_repairs, conversation_digests, repair_conversations

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows) -> list:
    """Role, text and first fault of ordered turns."""
    seen, found = set(), []
    for role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def plain_repair(rows) -> tuple:
    """Cost, edits and repaired turns, by trying every edit at every turn and keeping the least whole string."""
    best = {(0, 0): (0, "", ())}
    for i in range(len(rows) + 1):
        for _ in range(3):
            for state in range(4):
                if (i, state) in best:
                    cost, edits, said = best[i, state]
                    for role, state_after in NEXT[state].items():
                        if role != "s":
                            option = (cost + 5, edits + "I", (*said, f"{NAMES[role]}:"))
                            best[i, state_after] = min(best.get((i, state_after), option), option)
        if i == len(rows):
            break
        role, text, fault = rows[i]
        for state in range(4):
            if (i, state) not in best:
                continue
            cost, edits, said = best[i, state]
            options = [(state, (cost + 2, edits + "D", said))]
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                options += [(after, (cost, edits + "K", (*said, f"{role}:{text}"))) for r, after in NEXT[state].items() if r == role[:1]]
                options += [(after, (cost + 1, edits + "R", (*said, f"{NAMES[r]}:{text}"))) for r, after in NEXT[state].items() if r != "s"]
            for after, option in options:
                best[i + 1, after] = min(best.get((i + 1, after), option), option)
    return min(best[len(rows), state] for state in (0, 3) if (len(rows), state) in best)


@pytest.fixture(scope="module")
def turns() -> list:
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Cut off", "", " \n", "Why?", None, "Long. " * 20_000]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(texts), "x")
            for conv in range(60) for _ in range(rng.randrange(1, 9))]
    return [*rows, *rows[:40], *[(99, 5, "user", "Again.", "x")] * 50, (None, 1, "user", "Hello.", "x"), (None, 2, "assistant", "Hi.", "x")]


def test_repair(spark, turns):
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, place string")
    report, repaired = repair_conversations(table)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    got = {r["conv_id"]: r for r in report.collect()}
    assert set(got) == {t[0] for t in turns}
    for conv, row in got.items():
        own = [(t[1] is not None, t[1] or 0, *(" " if v is None else v for v in t[2:4])) for t in turns if t[0] == conv]
        rows = faults([t[2:] for t in sorted(own)])
        cost, edits, said = plain_repair(rows)
        numbers = [t[1] for t in own if t[0]]
        assert (row["cost"], row["audit"]) == (cost, edits)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
        assert digests.get(conv) == (hashlib.sha256("\n".join(said).encode()).hexdigest() if said else None)


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0


def test_rules_shared_by_long_sequences():
    symbols = {"user": "D", "assistant": "G"}
    long = "".join(symbols[r] for r in ("user", "assistant") * 30_000).encode()
    flawed = long[:10_001] + long[10_002:]
    (cost, edits), (flawed_cost, flawed_edits) = cheapest_repairs([long, flawed])
    assert (cost, edits) == (0, "K" * 60_000)
    assert flawed_cost == 2 and len(flawed_edits) == 59_999
