"""Group documents whose sets of word shingles are nearly equal.

MinHash samples of each set serve twice. In bands they name the buckets where
similar documents meet. Folded into a parity bitmap (an odd sketch) they tell, by
the number of bits in which two bitmaps differ, how similar two documents are. Only
pairs that pass this are compared on their full sets.

Inside a bucket, documents are compared with a few chosen ones (hubs) instead of with each
other. Where that leaves a bucket in several components, the documents outside its main
component are compared with all of the rest, in blocks, so no link is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.operators.joins import join_small
from tickloom.session import checkpoint_root, ship_package

BANDS, BAND_ROWS = 32, 5  # a pair at a similarity of 0.8 shares no bucket once in 300,000 times
SAMPLES = BANDS * BAND_ROWS
SKETCH_LONGS = 8
SKETCH_BITS = 64 * SKETCH_LONGS
HUBS = 8
BLOCK_ROWS = 1024

_FACTORS = np.random.default_rng(20).integers(1, 2 ** 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words; shorter texts are one run.

    A-Z count as a-z; words end at ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        runs = runs * _WORD_FACTOR + hashes[k:len(words) - width + 1 + k]
    return np.unique(_mix(runs))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``SAMPLES`` hash functions over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (_FACTORS[:, None] * short[None, at:at + 4096]).min(axis=1), out=least)
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """A bitmap for each row of samples; a bit is set if an odd number of samples fall on it."""
    numbered = _mix(samples.astype(np.uint64) << np.uint64(16) | np.arange(SAMPLES, dtype=np.uint64))
    bits = np.zeros((len(samples), SKETCH_BITS), dtype=np.uint8)
    np.bitwise_xor.at(bits, (np.arange(len(samples))[:, None], numbered % np.uint64(SKETCH_BITS)), 1)
    return np.packbits(bits, axis=1, bitorder="little").view("<i8")


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS)).copy()
    for k in range(BAND_ROWS):
        keys = _mix(keys * _WORD_FACTOR + samples[:, k::BAND_ROWS].astype(np.uint64))
    return keys.view(np.int64)


def most_odd_bits(percent: int) -> int:
    """Bits in which the sketches of a pair at ``percent`` similarity differ at most, but once in a million pairs."""
    share = percent / 100
    unlike = SAMPLES * (1 - share) + 5 * math.sqrt(SAMPLES * share * (1 - share))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * unlike / SKETCH_BITS)) + math.sqrt(SKETCH_BITS) / 2)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``n_shingles``, ``same`` (digest of the set), ``sketch`` and ``bands`` of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes, digests, samples = [], [], []
                for text in part.column(1):
                    shingles = shingle_set(text.as_py(), width)
                    sizes.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if sizes[-1] else None)
                    samples.append(minhashes(shingles))
                samples = np.array(samples, dtype=np.uint32).reshape(len(sizes), SAMPLES)
                lists = lambda a: pa.FixedSizeListArray.from_arrays(pa.array(a.ravel()), a.shape[1]).cast(
                    pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     lists(odd_sketches(samples)), lists(band_keys(samples))],
                    names=["id", "n_shingles", "same", "sketch", "bands"])

    return docs.mapInArrow(sign, "id long, n_shingles long, same binary, sketch array<long>, bands array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["id", "shingles"])

    return docs.mapInArrow(add, "id long, shingles array<long>")


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two arrays of distinct values share ``percent`` of their union."""
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _hub_links(meeting: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links between documents and the hubs of their buckets, as ``a`` and ``b``."""
    sketch = signed.select("id", "sketch")
    odd = sum(F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(SKETCH_LONGS))
    near = (meeting.join(sketch.alias("x"), F.col("a") == F.col("x.id"))
            .join(sketch.alias("y"), F.col("b") == F.col("y.id"))
            .where(odd <= most_odd_bits(percent)).select("a", "b"))
    return (near.join(sets.alias("s"), F.col("a") == F.col("s.id")).join(sets.alias("t"), F.col("b") == F.col("t.id"))
            .where(_alike(F.col("s.shingles"), F.col("t.shingles"), percent)).select("a", "b"))


def _left_links(crowded: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components that share a bucket, where hubs have not joined them.

    In each such bucket, the component with most documents is the main one. All
    documents outside it are compared with its whole component and with each other,
    on full sets, in blocks of at most ``BLOCK_ROWS`` by ``BLOCK_ROWS`` documents.
    """
    placed = crowded.join(components, "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    counts = placed.groupBy("key", "component").count()
    mains = counts.groupBy("key").agg(F.max(F.struct("count", "component"))["component"].alias("main"),
                                      F.count("component").alias("parts")).where("parts > 1")
    outside = (placed.join(mains, "key").where("component <> main").select("main", "id", "component")
               .distinct().checkpoint())
    mains = outside.select("main").distinct()
    inside = (components.union(outside.select(F.col("main").alias("id"), F.col("main").alias("component"))).distinct()
              .join(mains, F.col("component") == F.col("main")).select("main", "id", "component"))
    block = lambda n: F.pmod(F.xxhash64("id"), F.ceil(F.col(n) / F.lit(BLOCK_ROWS)))
    sizes = outside.groupBy("main").agg(F.count("id").alias("n_outside")).join(
        inside.union(outside).groupBy("main").agg(F.count("id").alias("n_all")), "main")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.ceil(F.col(n) / F.lit(BLOCK_ROWS)) - 1))
    seekers = (outside.join(sizes, "main").withColumn("row", block("n_outside")).withColumn("col", spread("n_all"))
               .withColumn("seeks", F.lit(True)))
    others = (inside.union(outside).join(sizes, "main").withColumn("col", block("n_all"))
              .withColumn("row", spread("n_outside")).withColumn("seeks", F.lit(False)))
    columns = ["main", F.col("row").cast("long"), F.col("col").cast("long"), "seeks", "id", "component"]
    blocks = seekers.select(*columns).union(others.select(*columns)).join(sets, "id")

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks().sort_by("id")
        seeks = block.column("seeks").to_numpy()
        component = block.column("component").to_numpy()
        shingles = [np.asarray(s.values) for s in block.column("shingles")]
        rest = np.flatnonzero(~seeks)
        sizes = np.array([len(shingles[k]) for k in rest])
        values, starts = np.concatenate([shingles[k] for k in rest]), np.r_[0, np.cumsum(sizes)[:-1]]
        found = set()
        for k in np.flatnonzero(seeks):
            own = np.sort(shingles[k])
            hit = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            shared = np.add.reduceat(hit.astype(np.int64), starts)
            linked = 100 * shared >= percent * (len(own) + sizes - shared)
            found |= {(int(component[k]), int(c)) for c in np.unique(component[rest[linked]]) if c != component[k]}
        a, b = zip(*sorted(found)) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return blocks.groupBy("main", "row", "col").applyInArrow(compare, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` of their union. ``component_id`` is the smallest id that links reach, so
    ``kept`` marks one document of each group. Null texts and texts without words have
    no shingles and no links. Rows that repeat an id get one result each and stay or go together;
    a row without an id has no component and is kept unless another row has its set.
    Ids are integers. Other columns are left out, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = _signatures(docs, width).checkpoint()
    first = signed.where("n_shingles > 0").groupBy("same").agg(F.min("id").alias("first"))
    # From here on, documents with equal sets are one.
    own = signed.join(first, "same").where("id = first").select("id", "sketch", "bands").dropDuplicates(["id"]).checkpoint()
    banded = own.select("id", F.explode("bands").alias("key"))
    hub = F.min(F.struct(F.xxhash64("id", F.pmod("key", F.lit(HUBS))), "id"))["id"].alias("hub")
    buckets = banded.groupBy("key").agg(hub, F.count("id").alias("n")).where("n > 1")
    meeting = banded.join(buckets, "key").select("key", "id", "hub", "n").checkpoint()
    pairs = meeting.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    crowded = meeting.where("n > 2").select("key", "id")
    wanted = meeting.select("id").distinct()
    sets = _sets(join_small(docs, wanted, "id").select("id", "text"), width).dropDuplicates(["id"]).checkpoint()
    components = connected_components(_hub_links(pairs, own, sets, percent)).checkpoint()
    merged = connected_components(_left_links(crowded, components, sets, percent)).select(
        F.col("id").alias("component"), F.col("component").alias("merged"))
    components = components.join(merged, "component", "left").select(
        F.col("id").alias("first"), F.coalesce("merged", "component").alias("component")).union(
        merged.join(components, "component", "left_anti").select("component", "merged"))
    found = (signed.select("id", "n_shingles", "same").join(first, "same", "left").join(components, "first", "left")
             .withColumn("component_id", F.coalesce("component", "first", "id")))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
