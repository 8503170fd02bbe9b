"""Connected components of links, and blocks in which all pairs of a group meet.

Both keep every task small when one group holds a large part of all rows: components are
found by rewiring links towards the smallest id with joins and partial minima, and large
groups are cut into blocks that are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import stored
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a, b``).

    Alternates two star operations: each node's larger neighbours move to its smallest
    neighbour, then its smaller neighbours do. A link table that no longer changes is a set
    of stars around the smallest ids. Each step is stored, so a lost executor costs one step.
    Rows with a null or with equal ends are ignored.
    """
    def change(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = change(links)
    while before[0]:
        lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        larger = links.join(lowest, F.col("b") == F.col("node"), "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
        lowest = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        moved = larger.join(lowest, F.col("a") == F.col("node"))
        smaller = moved.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct(), "links")
        after = change(links)
        if after == before:
            break
        before = after
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("id"), "component").distinct())


def in_blocks(members: DataFrame, group: str, size: int, bundle: int | None = None) -> DataFrame:
    """Add ``blocks`` and ``slot`` to members (``id`` and ``group``): the number of blocks of
    about ``size`` rows that the group needs, and the block of this row. Groups of one are left out.

    With ``bundle``, groups of one block share a number in ``group`` with others, about
    ``bundle`` rows together, so that small groups don't cost a call each.
    """
    counts = members.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    placed = (members.join(counts, F.col(group) == F.col("_group")).withColumn("blocks", blocks)
              .withColumn("slot", F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")).cast("int")).drop("_group", "_n"))
    if bundle is None:
        return placed
    number = F.xxhash64(group)
    bundles = max(1, members.count() // bundle)
    return placed.withColumn(group, F.when(F.col("blocks") == 1, F.pmod(number, F.lit(bundles))).otherwise(number))


def compare_blocks(rows: DataFrame, group: str, compare: Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Call ``compare`` on each pair of blocks of each group, so that every pair of rows meets once.

    ``rows`` come from :func:`in_blocks`. ``compare`` gets the rows of both blocks in order of
    id, and the positions of the left and right rows (the same positions within one block).
    """
    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id", ignore_index=True)
        slot = frame["slot"].to_numpy()
        return compare(frame, np.flatnonzero(slot == frame["left"][0]), np.flatnonzero(slot == frame["right"][0]))

    paired = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"left": F.least("slot", "_other"), "right": F.greatest("slot", "_other")}).drop("_other", "blocks")
    return paired.groupBy(group, "left", "right").applyInPandas(compared, schema)


def linked_positions(similar: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs in a matrix of left by right rows, each pair once."""
    if left is right or np.array_equal(left, right):
        similar = np.triu(similar, 1)
    i, j = np.nonzero(similar)
    return left[i], right[j]


def lowest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest that links between ``i`` and ``j`` reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def spanning_links(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
    """At most one link per row that joins the same rows as the links between positions ``i`` and ``j``."""
    root = lowest_reachable(len(ids), i, j)
    moved = root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})
