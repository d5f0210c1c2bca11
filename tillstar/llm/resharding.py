"""Move a table's documents into shards of near equal bytes, moving as few bytes as possible.

Old shard sizes and new capacities form a small transport problem, which a
minimum-cost flow solves exactly. Documents move in blocks, so the plan's size
is set by parameters and not by the data; only blocks that change shards make
their files be rewritten.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.scratch import scratch_folder

#: Blocks that each old shard is cut into; the plan holds this many times the old shards.
BLOCKS = 4096


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost: Sequence[Sequence[int]]) -> list[list[int]]:
    """How much each source sends to each sink at the least total cost.

    Sends everything if the capacities allow, along shortest paths of the
    remaining network until none is left.
    """
    n, m = len(supply), len(capacity)
    flow = [[0] * m for _ in range(n)]
    left, free = list(supply), list(capacity)
    while True:
        # Distances to sinks; a sink leads back to sources that already send to it.
        far = float("inf")
        source = [0 if left[i] else far for i in range(n)]
        sink, came, back = [far] * m, [-1] * m, [-1] * n
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if source[i] + cost[i][j] < sink[j]:
                        sink[j], came[j], changed = source[i] + cost[i][j], i, True
                    if flow[i][j] and sink[j] - cost[i][j] < source[i]:
                        source[i], back[i], changed = sink[j] - cost[i][j], j, True
        ends = [j for j in range(m) if free[j] and sink[j] < far]
        if not ends:
            return flow
        path, j = [], min(ends, key=lambda j: sink[j])
        amount, last = free[j], j
        while True:
            i = came[j]
            path.append((i, j, 1))
            if back[i] < 0:
                break
            j = back[i]
            path.append((i, j, -1))
            amount = min(amount, flow[i][j])
        amount = min(amount, left[i])
        for a, b, sign in path:
            flow[a][b] += sign * amount
        left[i] -= amount
        free[last] -= amount


@dataclass
class Plan:
    """Where blocks go: (old shard, block, new shard) rows, and the new shards whose content changes."""

    moves: list[tuple[int, int, int]]
    changed: list[int]


def plan_moves(sizes: Sequence[tuple[int, int, int]], shards: int) -> Plan:
    """Plan from the bytes of each (old shard, block).

    Every new shard may hold an equal part. Moving a byte costs 1, keeping it
    in the shard of its own number nothing. The largest blocks are dealt first,
    each to the target that still expects the most of its old shard.
    """
    old = sorted({row[0] for row in sizes})
    supply = [sum(size for shard, _, size in sizes if shard == o) for o in old]
    part, rest = divmod(sum(supply), shards)
    capacity = [part + (j < rest) for j in range(shards)]
    flow = cheapest_flow(supply, capacity, [[int(o != j) for j in range(shards)] for o in old])
    free = capacity.copy()
    moves = []
    small = []
    for o, row in zip(old, flow, strict=True):
        heap = [(-amount, j != o, j) for j, amount in enumerate(row) if amount]
        heapq.heapify(heap)
        for _, block, size in sorted((r for r in sizes if r[0] == o), key=lambda r: (-r[2], r[1])):
            amount, moved, j = heap[0]
            if size > -amount:  # what no target has room for is dealt last
                small.append((size, o, block))
                continue
            heapq.heapreplace(heap, (amount + size, moved, j))
            free[j] -= size
            moves.append((o, block, j))
    room = [(-amount, j) for j, amount in enumerate(free)]
    heapq.heapify(room)
    for size, o, block in sorted(small, reverse=True):
        amount, j = room[0]
        heapq.heapreplace(room, (amount + size, j))
        moves.append((o, block, j))
    return Plan(moves, sorted({j for o, _, j in moves if o != j} | {o for o, _, j in moves if o != j and 0 <= o < shards}))


def reshard(documents: DataFrame, old_shard: Column, path: str, shards: int = 16, blocks: int = BLOCKS) -> DataFrame:
    """Place documents in ``shards`` shards of near equal bytes and rewrite the shards that change.

    A document's size is its text's UTF-8 bytes plus 1, a null text has size 1.
    Rows with a null id are placed like any others. ``old_shard`` is an integer
    of few values, such as the current shard's number; documents that it gives
    no shard count as in shard -1. Changed shards are written to ``path``, one
    folder each.

    Returns:
        ``doc_id``, ``text`` and ``shard`` as they lie after the move.
    """
    spark = documents.sparkSession
    sized = documents.select("doc_id", "text", F.coalesce(old_shard.cast("int"), F.lit(-1)).alias("old"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sizes = [tuple(row) for row in sized.groupBy("old", "block").agg(F.sum(size)).collect()]
    plan = plan_moves(sizes, shards)
    moves = spark.createDataFrame(plan.moves, "old int, block int, shard int")
    # At most old shards times blocks rows.
    placed = sized.join(F.broadcast(moves), ["old", "block"]).select("doc_id", "text", "shard")
    changes = F.col("shard").isin(plan.changed)
    placed.where(changes).write.partitionBy("shard").parquet(path)
    moved = spark.read.schema(placed.schema).parquet(path)
    return moved if len(plan.changed) == shards else moved.unionByName(placed.where(~changes))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put the documents into 16 shards of near equal bytes, starting from the shard that each source file belongs to."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    file = F.element_at(F.split(F.input_file_name(), "/"), -1)
    placed = reshard(documents, F.pmod(F.crc32(file), F.lit(16)), f"{scratch_folder(spark)}/shards")
    rows = placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int").alias("bin"),
    )
    # Slots number the bins of a shard one after another, and the rows inside each bin: no window holds a whole shard.
    counts = rows.groupBy("shard", "bin").count()
    firsts = counts.select("shard", "bin", (F.sum("count").over(Window.partitionBy("shard").orderBy("bin")) - F.col("count")).alias("first"))
    own = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("doc_id"))
    return (
        rows.withColumn("own", own)
        .join(F.broadcast(firsts), ["shard", "bin"])
        .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("first") + F.col("own") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    )
