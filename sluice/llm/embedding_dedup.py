"""Near-duplicate embeddings by cosine, through binary codes.

Every vector is normalised, turned by random rotations, and stored as the signs
of its components (256 bits) with a correction factor: its cosine with the
direction its code stands for. Pairs are found in two rounds.

1. Only codes travel. The share of bits in which two codes differ estimates the
   angle of their vectors without bias. Pairs are left out when so many bits
   differ that a linked pair would do so with a chance below ``MISS``.
2. Vectors travel to where they have a possible partner. There the cosine of one
   vector with the other's code, and the correction factor, bound the cosine of
   the pair for certain; what may reach the threshold is computed anew in double
   precision, so no link is false.

Equal vectors are compared as one. The others lie in tiles, and each two tiles
meet in one task, so the work grows with the square of the number of different
vectors. A task reports link counts and a spanning forest, not the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.simhash import join_groups
from sluice.operators.components import connected_components
from sluice.session import ensure_checkpoint_dir
from sluice.sources.tables import read_table

COSINE = 0.95
BITS = 256
MISS = 1e-12  # chance that the codes hide a link exactly at the threshold
TILE = 8192
ROWS = 512  # vectors of one tile compared with the whole other one at a time
SEED = 7
SLACK = 1e-5  # for the single precision of the estimates


def directions(size: int) -> np.ndarray:
    """``BITS`` random directions as columns, at right angles within each ``size`` of them."""
    rng = np.random.default_rng(SEED)
    turns = [np.linalg.qr(rng.normal(size=(size, size))) for _ in range(-(-BITS // size))]
    return np.hstack([q * np.sign(np.diag(r)) for q, r in turns])[:, :BITS].astype(np.float32)


def signs(codes: np.ndarray) -> np.ndarray:
    """Packed codes as rows of 1 and -1."""
    return np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1


def pointers(codes: np.ndarray, size: int) -> np.ndarray:
    """The unit vectors that codes stand for."""
    sums = signs(codes) @ directions(size).T
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), np.float32(1e-30))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of unit vectors, and each one's cosine with what its code stands for."""
    single = vectors.astype(np.float32)
    codes = np.packbits(single @ directions(vectors.shape[1]) > 0, axis=1)
    return codes, (single * pointers(codes, vectors.shape[1])).sum(axis=1)


def most_differing_bits(cosine: float) -> int:
    """How many bits may differ between vectors with this cosine, but for a chance of ``MISS`` (Chernoff's bound)."""
    share = np.clip(np.arccos(np.clip(cosine, -1, 1)) / np.pi, 1e-9, 1 - 1e-9)
    seen = np.arange(1, BITS) / BITS
    rarity = BITS * (seen * np.log(seen / share) + (1 - seen) * np.log((1 - seen) / (1 - share)))
    rare = np.flatnonzero((seen > share) & (rarity >= -np.log(MISS)))
    return int(rare[0]) + 1 if len(rare) else BITS


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1; scaled to their largest component first, so that no square overflows."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _coded(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            codes, factors = [b""] * batch.num_rows, np.zeros(batch.num_rows)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                own = batch.column("vector").take(pa.array(at)).flatten().to_numpy().reshape(-1, size)
                bits, factors[at] = encode(unit(own))
                for k, code in zip(at, bits):
                    codes[k] = code.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(factors)],
                                             names=[*batch.schema.names, "code", "factor"])

    return rows.mapInArrow(run, "id long, n long, size int, vector array<double>, code binary, factor double")


def _meet(a: dict, b: dict, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, number of linked vectors, and smallest id linked within these two tiles, for ids with links."""
    ids = np.union1d(a["id"], b["id"])
    at_a, at_b = np.searchsorted(ids, a["id"]), np.searchsorted(ids, b["id"])
    group, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
    guides = pointers(a["code"], a["vector"].shape[1])
    others = b["vector"].astype(np.float32).T
    widest = np.arccos(np.minimum(a["factor"], 1)) + np.arccos(cosine)
    least = (np.cos(np.minimum(widest, np.pi)) - SLACK).astype(np.float32)
    for k in range(0, len(guides), ROWS):
        possible = guides[k : k + ROWS] @ others >= least[k : k + ROWS, None]
        rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        exact = a["vector"][k + rows] @ b["vector"][columns].T
        x, y = np.nonzero((exact >= cosine) & possible[np.ix_(rows, columns)])
        x, y = k + rows[x], columns[y]
        other = a["id"][x] != b["id"][y]
        x, y = x[other], y[other]
        links += np.bincount(at_a[x], b["n"][y], minlength=len(ids)).astype(np.int64)
        if not same:
            links += np.bincount(at_b[y], a["n"][x], minlength=len(ids)).astype(np.int64)
        group = join_groups(group, at_a[x], at_b[y])
    linked = np.flatnonzero(links)
    return ids[linked], links[linked], ids[group[linked]]


def _codes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)


def _with_partners(a: np.ndarray, b: np.ndarray, most: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions in either tile whose code differs from one in the other tile in at most ``most`` bits."""
    rows, columns = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    others = signs(b).T
    for k in range(0, len(a), ROWS):
        near = signs(a[k : k + ROWS]) @ others >= BITS - 2 * most
        if same:
            near[np.arange(len(near)), k + np.arange(len(near))] = False
        rows[k : k + ROWS] = near.any(axis=1)
        columns |= near.any(axis=0)
    return np.flatnonzero(rows), np.flatnonzero(columns)


def _tile(rows: pa.Table) -> dict:
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    return {"id": rows["id"].to_numpy(), "n": rows["n"].to_numpy(), "vector": unit(vectors),
            "code": _codes(rows["code"]), "factor": rows["factor"].to_numpy()}


def links(vectors: DataFrame, cosine: float = COSINE, tile: int = TILE) -> DataFrame:
    """``id``, ``n_links`` and ``other`` for different vectors: ``id``, ``n`` (its copies), ``size``, ``vector``.

    An id has a row for each two tiles in which it has links; their ``n_links``
    add up, and ``other`` connects it to its group.
    """
    counts = {r["size"]: -(-r["count"] // tile) for r in vectors.groupBy("size").count().collect()}
    parts = F.create_map(*(F.lit(x) for pair in (counts or {0: 1}).items() for x in pair))[F.col("size")]
    coded = (_coded(vectors).withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))))
    tiles = coded.groupBy("size", "parts", "part").agg(F.collect_list(F.struct("id", "code")).alias("members"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    pairs = (tiles.select("size", "part", "members", others.alias("other"))
             .select("size", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "members"))
    most = most_differing_bits(cosine)

    def choose(pair: pa.Table) -> pa.Table:
        sides = [m.values for m in pair["members"]]
        found = _with_partners(_codes(sides[0].field("code")), _codes(sides[-1].field("code")), most, len(sides) == 1)
        ids = np.unique(np.concatenate([side.field("id").to_numpy()[at] for side, at in zip((sides[0], sides[-1]), found)]))
        place = {name: pa.array(np.full(len(ids), pair[name][0].as_py())) for name in ("size", "low", "high")}
        return pa.table(place | {"id": ids}).cast(pa.schema({"size": pa.int32(), "low": pa.int64(), "high": pa.int64(),
                                                             "id": pa.int64()}))

    def compare(pair: pa.Table) -> pa.Table:
        part, low, high = (pair[c].to_numpy() for c in ("part", "low", "high"))
        found = _meet(_tile(pair.filter(pa.array(part == low))), _tile(pair.filter(pa.array(part == high))),
                      cosine, low[0] == high[0])
        return pa.table(dict(zip(("id", "n_links", "other"), found)))

    possible = pairs.groupBy("size", "low", "high").applyInArrow(choose, "size int, low long, high long, id long")
    return (possible.join(coded.drop("parts"), ["size", "id"]).groupBy("size", "low", "high")
            .applyInArrow(compare, "id long, n_links long, other long"))


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``n_links`` counts the other rows with a cosine of ``cosine`` or more,
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    row that has it. Vectors that are null, empty or zero, or that hold a
    component that is null or not finite, link with nothing; nor do vectors of
    different length. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"),
                          F.col(f"`{embedding}`").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = (rows.where("vector is not null").groupBy("vector")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).checkpoint())
    found = links(distinct.select("id", "n", F.size("vector").alias("size"), "vector"), cosine).checkpoint()
    group = connected_components(found.select("id", "other")).withColumnRenamed("node", "id")
    totals = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    known = (distinct.join(totals, "id", "left").join(group, "id", "left")
             .select("vector", (F.col("n") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near copies among all embeddings."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
