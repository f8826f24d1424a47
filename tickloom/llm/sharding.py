"""Split documents into shards of equal size that keep linked documents together.

Balanced label propagation: documents start in shards drawn from their id. In each
round, every group of linked documents asks for the shard that holds most of its
members, among those with room for it, and each shard admits as many as its quota
allows. Groups that are refused ask again, elsewhere if need be. Documents without
links fill the places left, so that counts come out even.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import checkpoint_root

LOTS = 1024
ROWS_PER_BUCKET = 1_000_000
PARTS_SCHEMA = "_group long, _from long, _to long, shard int"


def _ranked(rows: DataFrame, parts: list[str], name: str) -> DataFrame:
    """``rows`` with a gapless place from 0 within ``parts``, by ``_bucket``, then by group.

    Buckets are numbered from a small table of their counts, so no task holds a whole part.
    """
    counts = rows.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*parts, "_bucket").orderBy("_group", "_tie")
    return (rows.join(F.broadcast(offsets), [*parts, "_bucket"])  # a row for each part and bucket
            .withColumn(name, F.col("_offset") + F.row_number().over(within) - 1).drop("_offset"))


def _place_large(groups: dict[int, int], free: list[int]) -> list[tuple[int, int, int, int]]:
    """(group, from, to, shard) for groups by size: whole where one fits best, else over the emptiest shards."""
    placed = []
    for group, size in sorted(groups.items(), key=lambda g: (-g[1], g[0])):
        done = 0
        while done < size:
            fits = [k for k, room in enumerate(free) if room >= size - done]
            shard = min(fits, key=free.__getitem__) if fits else free.index(max(free))
            part = min(size - done, free[shard])
            placed.append((group, done, done + part, shard))
            free[shard] -= part
            done += part
    return placed


def _propagate(groups: DataFrame, free: list[int], rounds: int) -> DataFrame:
    """``groups`` (``_group``, ``n``, ``votes``) with the shard that took each in, or null; ``free`` is updated."""
    spark = groups.sparkSession
    groups = groups.withColumn("home", F.lit(None).cast("int")).checkpoint()
    for turn in range(rounds):
        options = F.array(*[F.when(F.col("n") <= room, F.struct(
            F.get("votes", F.lit(k)), F.xxhash64("_group", F.lit(k)), F.lit(k).alias("shard"))) for k, room in enumerate(free)])
        asking = (groups.withColumn("_wish", F.when(F.col("home").isNull(), F.array_max(options)["shard"]))
                  .withColumn("_lot", F.pmod(F.xxhash64("_group", F.lit(turn)), F.lit(LOTS)).cast("int")))
        asked = defaultdict(list)
        for r in asking.where("_wish is not null").groupBy("_wish", "_lot").agg(F.sum("n").alias("n")).collect():
            asked[r["_wish"]].append((r["_lot"], r["n"]))  # at most LOTS for each shard
        admitted = []
        for shard, lots in asked.items():
            for lot, n in sorted(lots):
                if n <= free[shard]:
                    free[shard] -= n
                    admitted.append((shard, lot))
        if not admitted:
            break
        taken = F.broadcast(spark.createDataFrame(admitted, "_wish int, _lot int").withColumn("_taken", F.lit(True)))
        groups = (asking.join(taken, ["_wish", "_lot"], "left")
                  .withColumn("home", F.coalesce("home", F.when(F.col("_taken"), F.col("_wish"))))
                  .select("_group", "n", "votes", "home").checkpoint())
    return groups


def balanced_shards(rows: DataFrame, shards: int = 8, rounds: int = 8) -> DataFrame:
    """``rows`` (``id``, ``link``, and others) with ``shard`` and ``slot``, its place in the shard from 0.

    Rows with an equal ``link`` are linked; a null ``link`` stands for none. Row counts of
    shards differ by one at most. A group larger than a shard fills whole shards and a part of one
    more; others stay whole wherever a shard has room for them. Rows that repeat an id are placed each,
    null ids too. An empty table gives an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    tie = F.xxhash64("id", F.monotonically_increasing_id())  # only to tell repeated rows apart
    rows = (rows.select(F.struct(*kept).alias("_row"), "link", tie.alias("_tie"))
            .select("_row", "_tie", F.when(F.col("link").isNull(), F.col("_tie")).otherwise(F.xxhash64("link")).alias("_group"))
            .checkpoint())
    total = rows.count()
    free = [total // shards + (k < total % shards) for k in range(shards)]
    buckets = F.lit(LOTS + total // ROWS_PER_BUCKET)

    start = F.pmod(F.xxhash64("_tie"), F.lit(shards))
    groups = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("n"), F.array(
        *[F.count_if(start == k) for k in range(shards)]).alias("votes")).where("n > 1").checkpoint()
    is_large = F.col("n") * 4 * shards > total
    large = {r["_group"]: r["n"] for r in groups.where(is_large).collect()}  # fewer than 4 for each shard
    parts = spark.createDataFrame(_place_large(large, free), PARTS_SCHEMA)
    homes = _propagate(groups.where(~is_large), free, rounds).select("_group", F.col("home").alias("shard"), F.lit(True).alias("_linked"))

    by_tie = F.pmod(F.xxhash64("_tie"), buckets)
    of_large = F.col("_group").isin(list(large))
    hot = _ranked(rows.where(of_large).withColumn("_bucket", by_tie), ["_group"], "_rank").join(F.broadcast(parts), "_group").where(
        "_rank >= _from and _rank < _to")
    rest = rows.where(~of_large).join(homes, "_group", "left").checkpoint()
    # Groups that no shard could take come first and in a row, so only those at the end of a shard are split.
    filling = rest.where("shard is null").withColumn("_part", F.lit(0)).withColumn(
        "_bucket", F.when(F.col("_linked"), F.pmod(F.xxhash64("_group"), buckets)).otherwise(buckets + by_tie))
    ends, shard = [sum(free[:k + 1]) for k in range(shards)], F.lit(shards - 1)
    for k in reversed(range(shards)):
        shard = F.when(F.col("_rank") < ends[k], k).otherwise(shard)
    filling = _ranked(filling, ["_part"], "_rank").withColumn("shard", shard)

    columns = ["_row", "_tie", "_group", "shard"]
    placed = hot.select(columns).union(rest.where("shard is not null").select(columns)).union(filling.select(columns))
    return _ranked(placed.withColumn("_bucket", by_tie).checkpoint(), ["shard"], "slot").select("_row.*", "shard", "slot")
