"""Consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into a fixed number of cells. Every shard owns the cells that follow its
virtual nodes. A key takes its own shard while that has room; keys beyond the shard's
capacity continue clockwise to the next shard with room. Capacities add up to the row
count exactly, so row counts differ by one at most, and only overflowing keys move away
from their ring position. Only the row count of each cell reaches the driver.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.work import materialise

CELL_BITS = 14
CELLS = 1 << CELL_BITS
#: Rows that one key may add to a shard in one generated array.
COPIES_AT_ONCE = 100_000


def ring_owners(shards: int, virtual_nodes: int) -> list[int]:
    """The shard that owns each ring cell: that of the last virtual node at or before it."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            at.setdefault(xxhash.xxh64_intdigest(f"{shard}/{node}") >> (64 - CELL_BITS), shard)
    owner = at[max(at)]
    return [owner := at.get(cell, owner) for cell in range(CELLS)]


def deal_cells(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Ranges ``(cell, first rank, end rank, shard, first slot)`` that place each cell's rows.

    ``counts`` has the rows of each cell. Shards first serve their own cells in ring order;
    what is left goes clockwise to the next shard with room.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    placed, left = [], []

    def take(cell: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, room[shard] - used[shard])
        if n:
            placed.append((cell, first, first + n, shard, used[shard]))
            used[shard] += n
        return first + n

    for cell in sorted(counts):
        if (first := take(cell, 0, counts[cell], owners[cell])) < counts[cell]:
            left.append((cell, first))
    for cell, first in left:
        step = cell
        while first < counts[cell]:
            step = (step + 1) % CELLS
            first = take(cell, first, counts[cell], owners[step])
    return placed


def shard_rows(rows: DataFrame, key: str, shards: int, virtual_nodes: int = 128) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Pass narrow rows: all their columns are shuffled. Equal rows are counted before the
    shuffle, so a key on a third of all rows is one row there and may fill several shards.
    A null key has a place on the ring like any other. An empty table gives an empty result.
    Columns of ``rows`` must not be named ``shard`` or ``slot``.
    """
    spark, columns = rows.sparkSession, rows.columns
    mine = [F.col(f"v.`{c}`").alias(c) for c in columns]
    packed = rows.select(F.shiftrightunsigned(F.xxhash64(key), 64 - CELL_BITS).cast("int").alias("cell"),
                         F.xxhash64(key).alias("at"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("v"))
    packed = materialise(packed.groupBy("cell", "at", "v").agg(F.count("*").alias("copies")), "ring")
    counts = {r[0]: r[1] for r in packed.groupBy("cell").agg(F.sum("copies")).collect()}
    dealt = spark.createDataFrame(deal_cells(counts, ring_owners(shards, virtual_nodes), shards),
                                  "cell int, first long, end long, shard int, slot0 long")
    order = Window.partitionBy("cell").orderBy("at", "v")
    ranked = packed.withColumn("upto", F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    met = ranked.join(F.broadcast(dealt), "cell").where("upto > first and upto - copies < end").select(
        "v", "shard", (F.greatest(F.expr("upto - copies"), "first") - F.col("first") + F.col("slot0")).alias("s0"),
        (F.least("upto", "end") - F.col("first") + F.col("slot0")).alias("s1"))
    chunks = met.select("*", F.explode(F.expr(f"sequence(s0, s1 - 1, {COPIES_AT_ONCE}L)")).alias("c0"))
    return chunks.select(*mine, "shard", F.explode(
        F.expr(f"sequence(c0, least(s1, c0 + {COPIES_AT_ONCE}) - 1)")).alias("slot"))
