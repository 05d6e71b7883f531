"""Moves a sharded document table to another number of shards of near equal size.

Which shard sends how many bytes to which is solved as a minimum-cost flow from the old shards'
sizes to the new capacities, where staying is free, so the fewest bytes move. The flow is carried
out in blocks: documents of a shard are hashed by their text into blocks, more and smaller ones where
the data is large, and whole blocks are dealt out. So equal texts stay together; only copies of one
text that outgrow a shard are divided, by document. The driver sees sizes of blocks, whose number
doesn't grow with the data.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.plans.workspace import new_workspace

BLOCKS = 2048  # of each old shard
FINEST = 500  # blocks are made smaller than this part of a new shard
ROW_BYTES = 16
FILE_BYTES = 64 << 20


def cheapest_flow(supply: list[int], capacity: list[int], cost: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """Units sent from each source to each sink at least total cost; capacities must suffice.

    Each round sends as much as fits along the cheapest path through sources, sinks and flows that
    can be taken back. ``cost`` holds the allowed pairs.
    """
    left, room, flow = list(supply), list(capacity), defaultdict(int)
    arcs: dict[tuple[str, int], list] = defaultdict(list)
    for (source, sink), price in cost.items():
        arcs["from", source].append((("to", sink), price, (source, sink), 1))
        arcs["to", sink].append((("from", source), -price, (source, sink), -1))
    height: dict[tuple[str, int], int] = defaultdict(int)
    while any(left):
        best = {("from", k): 0 - height["from", k] for k, units in enumerate(left) if units}
        came, queue, done = {}, [(d, node) for node, d in best.items()], set()
        heapq.heapify(queue)
        while queue:
            distance, node = heapq.heappop(queue)
            if node in done:
                continue
            done.add(node)
            for to, price, pair, way in arcs[node]:
                further = distance + price + height[node] - height[to]
                if (way > 0 or flow[pair]) and further < best.get(to, float("inf")):
                    best[to], came[to] = further, (node, pair, way)
                    heapq.heappush(queue, (further, to))
        ends = [("to", k) for k, units in enumerate(room) if units and ("to", k) in done]
        if not ends:
            raise ValueError("the capacities are too small")
        end = min(ends, key=lambda node: best[node] + height[node])
        path, node = [], end
        while node in came:
            node, pair, way = came[node]
            path.append((pair, way))
        units = min([left[node[1]], room[end[1]], *(flow[pair] for pair, way in path if way < 0)])
        for pair, way in path:
            flow[pair] += way * units
        left[node[1]] -= units
        room[end[1]] -= units
        furthest = max(best[n] for n in done)
        for n in {*arcs}:
            height[n] += min(best.get(n, furthest), furthest)
    return {pair: units for pair, units in flow.items() if units}


def deal_blocks(sizes: dict[tuple, int], shards: int) -> dict[tuple, int]:
    """The new shard of each block; a block's first part is its old shard."""
    old = max((block[0] for block in sizes), default=-1) + 1
    supply = [0] * old
    for block, size in sizes.items():
        supply[block[0]] += size
    total = sum(supply)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    flow = cheapest_flow(supply, room, {(a, b): int(a != b) for a in range(old) for b in range(shards)})
    targets = defaultdict(dict)
    for (a, b), units in flow.items():
        targets[a][b] = units
    found = {}
    for block in sorted(sizes, key=lambda b: (-sizes[b], b)):
        # Large blocks first: each goes where most is still to be sent, the small ones even it out.
        open_ = targets[block[0]]
        found[block] = max(open_, key=lambda b: (min(open_[b], room[b]), -b)) if open_ else block[0] % shards
        if open_:
            open_[found[block]] -= sizes[block]
        room[found[block]] -= sizes[block]
    return found


def size_of(text: str = "text") -> Column:
    """A document's bytes: its text in UTF-8, null having none, and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def reshard(docs: DataFrame, old_shard: Column, old_shards: int, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``_old``, ``_shard`` and ``_slot``, its gapless place in the new shard from 0.

    ``old_shard`` gives each row's present shard, from 0 to ``old_shards`` - 1. Equal texts of one
    old shard stay together unless they don't fit into a new shard. Null texts count as
    empty, repeated rows each have a slot, and an empty table gives no rows.
    """
    value = F.coalesce(text, F.lit(""))
    rows = docs.withColumns({
        "_old": old_shard.cast("int"), "_size": size_of(text), "_text": F.xxhash64(value, F.lit(2)),
        "_block": F.pmod(F.xxhash64(value, F.lit(1)), F.lit(BLOCKS)).cast("int"),
    })
    whole = rows.groupBy("_old", "_block").agg(F.sum("_size").alias("size")).collect()
    room = sum(r["size"] for r in whole) // shards
    most = max(1, room // FINEST)
    blocks = docs.sparkSession.createDataFrame(
        [(r._old, r._block, -(-r["size"] // most), r["size"] > room) for r in whole], "_old int, _block int, _parts long, _large boolean"
    )
    rows = rows.join(F.broadcast(blocks), ["_old", "_block"])
    part = F.pmod("_text", "_parts")
    if any(r["size"] > room for r in whole):
        # Only a large block can hold a text whose copies outgrow a shard, and there are few of these.
        outgrown = rows.where("_large").groupBy("_old", "_text").agg(F.sum("_size").alias("size")).where(F.col("size") > room).collect()
        divided = docs.sparkSession.createDataFrame([(r._old, r._text, -(-r["size"] // most)) for r in outgrown], "_old int, _text long, _pieces long")
        rows = rows.join(F.broadcast(divided), ["_old", "_text"], "left")
        part = F.when(F.col("_pieces").isNull(), part).otherwise(F.col("_parts") + F.pmod(F.xxhash64(key, "_text"), "_pieces"))
    rows = rows.withColumn("_part", part).drop("_parts", "_large", "_pieces", "_text")
    unit = ["_old", "_block", "_part"]
    counted = rows.groupBy(*unit).agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    counts = {tuple(r[c] for c in unit): r.n for r in counted}
    sizes = {tuple(r[c] for c in unit): r["size"] for r in counted}
    rows_in, bytes_in = defaultdict(int), defaultdict(int)
    plan = []
    for at, shard in sorted(deal_blocks(sizes, shards).items()):
        plan.append((*at, shard, rows_in[shard], bytes_in[shard] // FILE_BYTES))
        rows_in[shard] += counts[at]
        bytes_in[shard] += sizes[at]
    moves = docs.sparkSession.createDataFrame(plan, "_old int, _block int, _part long, _shard int, _from long, _file long")
    # Rows travel once, to the file that their block starts in, and are numbered there by block.
    file = ["_shard", "_file"]
    rows = rows.join(F.broadcast(moves), unit).repartition(*file)
    slot = F.row_number().over(Window.partitionBy(*file, *unit).orderBy(key)) - 1 + F.col("_from")
    return rows.withColumn("_slot", slot.cast("long")).select(*docs.columns, "_old", "_shard", "_slot")


def rewrite_changed(placed: DataFrame, folder: str) -> DataFrame:
    """Write every new shard that gains or loses rows into ``folder``; the rows after that, re-read.

    Files lie in ``_shard=N`` and hold about ``FILE_BYTES`` of text. Shards that stay as they are
    aren't written, and their rows are returned as they came.
    """
    pairs = placed.select("_old", "_shard").distinct().collect()  # at most old times new shards
    changed = {k for r in pairs if r._old != r._shard for k in r}
    if not changed:
        return placed
    placed.where(F.col("_shard").isin(changed)).write.partitionBy("_shard").parquet(folder)
    written = placed.sparkSession.read.schema(placed.schema).parquet(folder)
    if changed >= {r._shard for r in pairs}:
        return written.select(*placed.columns)
    return written.unionByName(placed.where(~F.col("_shard").isin(changed)))


def grown_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents, which lie in 32 shards by the hash of their text, over 40 of equal size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    old = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(32))
    placed = rewrite_changed(reshard(docs, old, 32, 40), new_workspace(spark, "shards"))
    return placed.select(
        "doc_id",
        size_of().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
