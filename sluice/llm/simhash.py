"""Near-duplicate texts by SimHash.

A text's fingerprint has a bit set where over half of its word shingles' 64-bit
hashes have it set. Texts whose fingerprints differ in few bits are linked, and
linked texts form groups.

All distinct fingerprints are compared exactly, tile against tile. Fingerprints
that differ in at most ``radius`` bits differ by at most ``radius`` in their
number of set bits, so tiles of other bit counts never meet, and within two
tiles the same holds for the counts of each 16-bit part. A pair of tiles reports
a spanning forest of its links, not the links, so that a large group of copies
gives as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.sentencepiece_codec import bounded
from sluice.operators.components import connected_components
from sluice.session import ensure_checkpoint_dir
from sluice.sources.tables import read_table

SHINGLE = 4
RADIUS = 4
TILE = 32_768
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z to a-z, other bytes as they are


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: words between white space, A-Z lower-cased, hashed by XXH64 with seed 42.

    A text with fewer words than ``shingle`` is one shingle; one without words has 0.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    set_bits, n = np.zeros(64, dtype=np.int64), len(words) - width + 1
    for k in range(0, n, 65_536):
        stop = min(n, k + 65_536)
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in
                              zip(starts[k:stop].tolist(), ends[k + width - 1 : stop + width - 1].tolist())),
                             dtype="<u8", count=stop - k)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long; a null text counts as empty."""
    kept = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded(whole, kept.index(text)):
                values = [fingerprint(t or "", shingle) for t in batch.column(kept.index(text)).to_pylist()]
                column = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*kept, name])

    fields = [*(docs.schema[c] for c in kept), T.StructField(name, T.LongType())]
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, T.StructType(fields))


def join_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``group`` (the smallest member of each element's group) after linking ``left`` to ``right``."""
    while True:
        a, b = group[left], group[right]
        apart = a != b
        if not apart.any():
            return group
        left, right = left[apart], right[apart]
        np.minimum.at(group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (group != group[group]).any():
            group = group[group]


def near(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """A spanning forest of the links between two sorted tiles of unsigned fingerprints, as pairs of them."""
    both = np.union1d(a, b)
    group = np.arange(len(both))

    def by_part(tile):
        counts = np.bitwise_count(tile.view(np.uint16).reshape(-1, 4)).astype(np.int8)
        order = np.lexsort(counts.T)
        heads = np.flatnonzero(np.append(True, (np.diff(counts[order], axis=0) != 0).any(axis=1)))
        return tile[order], np.searchsorted(both, tile[order]), counts[order][heads], np.append(heads, len(tile))

    a, at_a, parts_a, cuts_a = by_part(a)
    b, at_b, parts_b, cuts_b = by_part(b)
    sizes_b = np.diff(cuts_b)
    for part, low, high in zip(parts_a, cuts_a, cuts_a[1:]):
        close = np.abs(parts_b - part).sum(axis=1) <= radius
        others = np.flatnonzero(np.repeat(close, sizes_b))
        if not len(others):
            continue
        rows = max(1, 2_000_000 // len(others))
        for k in range(low, high, rows):
            block = slice(k, min(k + rows, high))
            linked = np.bitwise_count(a[block, None] ^ b[others]) <= radius
            if linked.any():
                x, y = np.nonzero(linked)
                group = join_groups(group, at_a[block][x], at_b[others][y])
    moved = np.flatnonzero(group != np.arange(len(both)))
    return np.stack([both[moved], both[group[moved]]])


def links(codes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints within ``radius`` bits of each other.

    ``codes`` has one long column of distinct fingerprints. They are dealt into
    tiles of about ``tile`` fingerprints with equal bit counts; every two tiles
    whose bit counts lie within the radius are compared in one task.
    """
    codes = codes.toDF("code").withColumn("bits", F.bit_count("code"))
    sizes = {r["bits"]: -(-r["count"] // tile) for r in codes.groupBy("bits").count().collect()}  # 65 rows at most
    if not sizes:
        return codes.select(F.col("code").alias("a"), F.col("code").alias("b"))
    parts = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))
    tiles = (codes.withColumn("part", F.pmod(F.xxhash64("code"), parts[F.col("bits")]))
             .groupBy("bits", "part").agg(F.collect_list("code").alias("codes")))
    meets = F.flatten(F.transform(
        F.sequence(F.greatest(F.lit(0), F.col("bits") - radius), F.least(F.lit(64), F.col("bits") + radius)),
        lambda other: F.when(parts[other].isNull(), F.array().cast("array<struct<bits:int,part:bigint>>")).otherwise(
            F.transform(F.sequence(F.lit(0).cast("bigint"), parts[other].cast("bigint") - 1),
                        lambda part: F.struct(other.alias("bits"), part.alias("part"))))))
    own = F.struct(F.col("bits"), F.col("part"))
    pairs = (tiles.select("codes", own.alias("own"), F.explode(meets).alias("other"))
             .select("codes", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        sides = [np.sort(np.asarray(c, dtype=np.int64).view(np.uint64)) for c in pair["codes"]]
        a, b = near(sides[0], sides[-1], radius).view(np.int64)
        return pd.DataFrame({"a": a, "b": b})

    return pairs.groupBy("low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    radius: int = RADIUS) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the row's own
    included. Null and empty texts have fingerprint 0 and link like others.
    Repeated rows stay; an empty table gives an empty result. The fingerprints
    are checkpointed, for three later steps read them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    coded = fingerprints(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")),
                         shingle=shingle).drop("text").checkpoint()
    first = coded.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    group = connected_components(links(first.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    grouped = first.join(group, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return (coded.join(ids, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and group of near copies of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
