"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many points of a ring; a row belongs to the next point clockwise from the
hash of its text. A shard takes no more than its share of rows: what overflows goes on
clockwise to the next shard with room. Rows near home stay there, so shards are equal in
rows and most rows keep their shard when data is added.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.steps import in_files, ranked

#: Points of each shard on the ring.
POINTS = 64
_CELL_BITS = 10


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(place, shard) of all points in clockwise order; places are 63-bit numbers."""
    return sorted((int.from_bytes(hashlib.blake2b(f"{s}/{p}".encode(), digest_size=8).digest(), "big") >> 1, s)
                  for s in range(shards) for p in range(points))


def settle(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go: (arc, first rank, past last, shard, first slot).

    Each shard has room for an equal share, one row more for the first shards if the rows do
    not divide. A shard fills up with its own arcs' rows before it takes any that overflow.
    """
    rows = sum(counts)
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    size, out = list(room), []

    def offer(shard: int, queue: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Fill a shard from the queue; what is left of the queue."""
        left = []
        for home, first, past in queue:
            taken = min(room[shard], past - first)
            if taken:
                out.append((home, first, first + taken, shard, size[shard] - room[shard]))
                room[shard] -= taken
            if first + taken < past:
                left.append((home, first + taken, past))
        return left

    overflow = [offer(shard, [(arc, 0, counts[arc])]) for arc, shard in enumerate(owners)]
    carried: list[tuple[int, int, int]] = []
    # What overflows starts at its own arc; the second lap takes on what passes the ring's end.
    for starting in (overflow, [[]] * len(owners)):
        for shard, own in zip(owners, starting):
            carried = offer(shard, carried + own)
    return out


def place_on_ring(rows: DataFrame, key: Column, order: Column, shards: int) -> DataFrame:
    """All rows and columns with `shard`, and `slot`, the place within the shard from 0.

    Args:
        rows: any rows. Columns named shard or slot are replaced.
        key: 64-bit hash that gives a row's place on the ring; equal keys stay together as far
            as shards have room.
        order: 64-bit hash that orders rows on an arc; rows with equal values must be alike.
        shards: number of shards. Their row counts differ by one at most.
    """
    rows = rows.select(F.struct(*(c for c in rows.columns if c not in ("shard", "slot"))).alias("row"),
                       F.shiftrightunsigned(key, 1).alias("place"), order.alias("order"))
    points = ring(shards)
    cells: dict[int, list[int]] = {c: [] for c in range(1 << _CELL_BITS)}
    for place, _ in points:
        cells[place >> (63 - _CELL_BITS)].append(place)
    before = accumulate(map(len, cells.values()), initial=0)
    spark = rows.sparkSession
    index = spark.createDataFrame([(c, b, p) for (c, p), b in zip(cells.items(), before)],
                                  "cell long, before int, points array<long>")
    arc = (F.col("before") + F.size(F.filter("points", lambda p: p < F.col("place")))) % len(points)
    on_ring = (rows.withColumn("cell", F.shiftright("place", 63 - _CELL_BITS)).join(F.broadcast(index), "cell")
               .select("row", "order", arc.alias("key")))
    found = {r["key"]: r["count"] for r in on_ring.groupBy("key").count().collect()}
    plan = spark.createDataFrame(
        settle([found.get(a, 0) for a in range(len(points))], [s for _, s in points], shards),
        "arc int, first long, past long, shard int, start long")
    return (ranked(on_ring, found)
            .join(F.broadcast(plan), (F.col("key") == F.col("arc"))
                  & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")))
            .select("row.*", "shard", (F.col("start") + F.col("rank") - F.col("first")).alias("slot")))


def shards_in_order(docs: DataFrame, shards: int) -> DataFrame:
    """Documents with their shard, and with slots that follow the order in which they are stored.

    Args:
        docs: rows with text, among any columns. Columns named shard or slot are replaced. If they do
            not come straight from files, they are written to the shared checkpoint folder first.
        shards: number of shards. Their row counts differ by one at most.

    Texts are shuffled once; all placing is done with each row's file and number there.
    """
    stored = in_files(docs)
    narrow = stored.select("file", "at", F.xxhash64("row.text").alias("key"))
    placed = place_on_ring(narrow, F.col("key"), F.xxhash64("file", "at"), shards).select("file", "at", "shard")
    part = ["shard", "file"]
    starts = placed.groupBy(*part).agg(F.count("*").alias("size")).select(
        *part, F.expr("sum(size) over (partition by shard order by file) - size").alias("start"))
    slots = (placed.withColumn("nth", F.expr("row_number() over (partition by shard, file order by at) - 1"))
             .join(starts, part).select("file", "at", "shard", (F.col("start") + F.col("nth")).alias("slot")))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return stored.join(slots, ["file", "at"]).select(*kept, "shard", "slot")


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document. A null text has size 1 and the checksum of no bytes.

    The law is `rows`: shards differ by one row at most, so there is no plan for growth and
    grown_shard is null.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("key"))
    return place_on_ring(rows, F.col("key"), F.xxhash64("doc_id", "key"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
