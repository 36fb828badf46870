"""Exact top-k search by integer inner product, with ball trees and shared bounds.

Vectors that lie close together share shards, each with a ball tree.  No product
with a vector in a ball exceeds ``query . centre + |query| * radius``, so a query
skips every ball of a shard whose bound lies below its k-th best score.  Every
query starts in its own shard; with the k-th score found there it goes only to
those regions, and to those of their shards, whose outer balls can still hold a
better one.

The regions are fitted on a bounded sample.  They decide how much can be skipped,
never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.storage import materialize

SHARD, LEAF = 20_000, 200
REGIONS, SAMPLE = 1024, 32  # most regions, and sampled vectors for each
SHARD_FIELDS = ("shard bigint, region int, width int, ids binary, vectors binary, asks binary, "
                "centre binary, radius double, spread double")
QUERY_FIELDS = "home bigint, query_width int, query_ids binary, queries binary, least binary"
FOUND = "array<struct<query_id:bigint,vec_id:bigint,score:bigint>>"
FOUND_TYPE = pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))


def build_balls(vectors: np.ndarray, leaf: int) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, float, int]]]:
    """An order of the rows, and the tree's balls: start, stop, centre, radius, place of the left child.

    The right child follows the left one; leaves have child 0.
    """
    order, balls, at = np.arange(len(vectors)), [(0, len(vectors))], 0
    tree = []
    while at < len(balls):
        start, stop = balls[at]
        own = vectors[order[start:stop]]
        centre = own.mean(0)
        far = np.sqrt(((own - centre) ** 2).sum(1))
        child = 0
        if stop - start > leaf and far.max() > 0:
            one = own[far.argmax()]
            other = own[((own - one) ** 2).sum(1).argmax()]
            half = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(own @ (other - one), half)]
            child = len(balls)
            balls += [(start, start + half), (start + half, stop)]
        tree.append((start, stop, centre, float(far.max()), child))
        at += 1
    return order, tree


def highest(queries: np.ndarray, norms: np.ndarray, centre: np.ndarray, radius: float) -> np.ndarray:
    """No vector within ``radius`` of ``centre`` has a higher product with the queries; shorter ones end in zeros."""
    both = min(queries.shape[1], len(centre))
    # Rounding must not hide a score.
    slack = 1e-12 * (np.sqrt((centre ** 2).sum()) + radius)
    return queries[:, :both] @ centre[:both] + norms * (radius + slack) + 1e-6


class Shard:
    """Vectors of one shard with their ball tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        # Doubles are exact for products below 2**53; larger ones need integers.
        self.exact = np.int64 if len(vectors) and np.abs(vectors).max(initial=0).astype(float) ** 2 * max(
            1, vectors.shape[1]) >= 2.0 ** 52 else np.float64
        order, self.tree = build_balls(vectors.astype(np.float64), leaf)
        self.ids, self.vectors = ids[order], vectors[order].astype(self.exact)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        """Each query's best vectors here that score at least ``least``: query row, vector id, score."""
        low = np.iinfo(np.int64).min
        best = np.full((len(queries), k), low)
        whose = np.full((len(queries), k), np.iinfo(np.int64).max)
        exact, rough = queries.astype(self.exact), queries.astype(np.float64)
        norms, least = np.sqrt((rough ** 2).sum(1)), least.copy()

        # Branch: open the balls that some query may still need; leaves remain.
        leaves, bounds, open_ = [], [], [self.tree[0]]
        while open_:
            ball = open_.pop()
            top = highest(rough, norms, ball[2], ball[3])
            if not (top >= least).any():
                continue
            if ball[4]:
                open_ += self.tree[ball[4]:ball[4] + 2]
            else:
                leaves.append(ball)
                bounds.append(top)
        if not leaves:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        # All queries that may need a leaf meet it at once; the most promising leaves come first and raise ``least``.
        for leaf in np.argsort([-top.max() for top in bounds]):
            start, stop = leaves[leaf][:2]
            rows = np.flatnonzero(bounds[leaf] >= least)
            scores = (exact[rows] @ self.vectors[start:stop].T).astype(np.int64)
            scores[self.ids[start:stop] == query_ids[rows, None]] = low
            useful = (scores >= least[rows, None]).any(1)
            rows, scores = rows[useful], scores[useful]
            both = np.concatenate([best[rows], scores], 1)
            names = np.concatenate([whose[rows], np.broadcast_to(self.ids[start:stop], scores.shape)], 1)
            first = np.lexsort((names, -both.astype(np.float64) if self.exact is np.float64 else ~both), axis=1)[:, :k]
            best[rows] = np.take_along_axis(both, first, 1)
            whose[rows] = np.take_along_axis(names, first, 1)
            least[rows] = np.maximum(least[rows], best[rows, -1])
        row, place = np.nonzero((best > low) & (best >= least[:, None]))
        return row, whose[row, place], best[row, place]


def _unpack(width: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    return names, np.frombuffer(vectors, np.int64).reshape(len(names), width)


def fit_regions(vectors: DataFrame, size: int, most: int = REGIONS) -> np.ndarray:
    """Centres of regions with about ``size`` vectors each, from at most ``SAMPLE`` vectors for a region."""
    n = vectors.count()
    wanted = min(most, -(-n // size))
    if wanted < 2:
        return np.zeros((1, 0))
    sample = vectors.select("vector").sample(min(1.0, SAMPLE * wanted / n), seed=1).limit(SAMPLE * wanted).collect()
    block = np.zeros((len(sample), max((len(r.vector) for r in sample), default=0)))
    for i, r in enumerate(sample):
        block[i, :len(r.vector)] = r.vector
    tree = build_balls(block, SAMPLE)[1] if len(block) else []
    return np.array([ball[2] for ball in tree if not ball[4]]) if tree else np.zeros((1, 0))


def _block(vectors: pa.ListArray) -> np.ndarray:
    """One row for each vector, shorter ones filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    block = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    block[np.arange(block.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return block


def _placed(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's region: that of the nearest centre."""
    if len(centres) == 1:
        return vectors.withColumn("region", F.lit(0))
    lengths, width = (centres ** 2).sum(1) / 2, centres.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _block(batch.column("vector"))[:, :width].astype(np.float64)
            region = (block @ centres[:, :block.shape[1]].T - lengths).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region, pa.int32())],
                                             names=[*batch.schema.names, "region"])

    return vectors.mapInArrow(place, "id bigint, vector array<bigint>, asks boolean, region int")


def make_shards(vectors: DataFrame, centres: np.ndarray, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors of one region, shorter vectors filled up with zeros.

    A region of any size spreads over many partitions and shards.  ``centre`` and
    ``radius`` are the shard's outer ball, ``spread`` is how far it reaches from its region's centre.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, count, region = TaskContext.get().partitionId(), 0, [], 0, None

        def row() -> pa.RecordBatch:
            width = max(block.shape[1] for _, block, _ in held)
            block = np.concatenate([np.pad(b, ((0, 0), (0, width - b.shape[1]))) for _, b, _ in held])
            own, middle = block.astype(np.float64), centres[region]
            centre = own.mean(0)
            about = np.zeros(max(width, len(middle)))
            about[:len(middle)] = middle
            beyond = (about[width:] ** 2).sum()
            return pa.RecordBatch.from_pydict({
                "shard": [(part << 32) + number], "region": pa.array([region], pa.int32()),
                "width": pa.array([width], pa.int32()), "ids": [np.concatenate([i for i, _, _ in held]).tobytes()],
                "vectors": [block.tobytes()], "asks": [np.concatenate([a for _, _, a in held]).tobytes()],
                "centre": [centre.tobytes()], "radius": [float(np.sqrt(((own - centre) ** 2).sum(1).max()))],
                "spread": [float(np.sqrt(((own - about[:width]) ** 2).sum(1).max() + beyond))]})

        for batch in batches:
            ids, vectors, asks, regions = batch.columns
            ids, asks, regions = (c.to_numpy(zero_copy_only=False) for c in (ids, asks, regions))
            block, start = _block(vectors), 0
            while start < len(ids):
                if held and (regions[start] != region or count == size):
                    yield row()
                    number, held, count = number + 1, [], 0
                region = int(regions[start])
                stop = min(start + size - count, int(np.searchsorted(regions, region, "right")))
                held.append((ids[start:stop], block[start:stop], asks[start:stop]))
                start, count = stop, count + stop - start
        if held:
            yield row()

    placed = _placed(vectors, centres)
    return (placed.repartitionByRange("region", F.xxhash64("id")).sortWithinPartitions("region")
                  .mapInArrow(pack, SHARD_FIELDS))


def _some(row: dict, wanted: np.ndarray, names: tuple[str, ...]) -> dict:
    """The wanted queries of a block."""
    cut = lambda name, width: np.frombuffer(row[name], np.int64).reshape(-1, width)[wanted].tobytes()
    return {n: [row[n]] for n in names} | {
        "query_width": pa.array([row["query_width"]], pa.int32()), "query_ids": [cut("query_ids", 1)],
        "queries": [cut("queries", row["query_width"])], "least": [cut("least", 1)]}


def needed_visits(homes: DataFrame, shards: DataFrame, centres: np.ndarray) -> DataFrame:
    """For each block of queries, the other shards that may hold a better score, with the queries to ask there."""
    # At most one row for each region.
    reach = {r.region: r.far for r in shards.groupBy("region").agg(F.max("spread").alias("far")).collect()}

    def hopeful(row: dict, balls: list[tuple[np.ndarray, float]]) -> Iterator[np.ndarray]:
        queries = _unpack(row["query_width"], row["query_ids"], row["queries"])[1].astype(np.float64)
        norms, least = np.sqrt((queries ** 2).sum(1)), np.frombuffer(row["least"], np.int64)
        for centre, radius in balls:
            yield np.flatnonzero(highest(queries, norms, centre, radius) >= least)

    def to_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                balls = [(centres[region], far) for region, far in reach.items()]
                for region, wanted in zip(reach, hopeful(r, balls), strict=True):
                    if len(wanted):
                        yield pa.RecordBatch.from_pydict(
                            {"region": pa.array([region], pa.int32())} | _some(r, wanted, ("home",)))

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                wanted = next(hopeful(r, [(np.frombuffer(r["centre"], np.float64), r["radius"])]))
                if len(wanted):
                    yield pa.RecordBatch.from_pydict(_some(r, wanted, ("shard", "home")))

    near = (homes.where(F.length("query_ids") > 0).drop("found")
                 .mapInArrow(to_regions, "region int, " + QUERY_FIELDS))
    # One row for each shard.  The queries, which are far more, must never be the side that is broadcast.
    balls = F.broadcast(shards.select("region", "shard", "centre", "radius"))
    return (near.join(balls, "region").where("shard != home")
                .mapInArrow(to_shards, "shard bigint, " + QUERY_FIELDS))


def _rows_of(query_ids: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[dict]:
    row, vec_ids, scores = found
    return [dict(zip(("query_id", "vec_id", "score"), r, strict=True)) for r in
            zip(query_ids[row].tolist(), vec_ids.tolist(), scores.tolist(), strict=True)]


def search_at_home(shards: DataFrame, k: int) -> DataFrame:
    """Each shard's queries with their best vectors there and, once there are ``k``, the k-th score."""
    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, block = _unpack(r["width"], r["ids"], r["vectors"])
                rows = np.flatnonzero(np.frombuffer(r["asks"], bool))
                least = np.full(len(rows), np.iinfo(np.int64).min + 1)
                found = Shard(ids, block).search(ids[rows], block[rows], least, k)
                worst = np.full(len(rows), np.iinfo(np.int64).max)
                np.minimum.at(worst, found[0], found[2])
                least = np.where(np.bincount(found[0], minlength=len(rows)) >= k, worst, least)
                yield pa.RecordBatch.from_pydict({
                    "home": [r["shard"]], "query_width": pa.array([r["width"]], pa.int32()),
                    "query_ids": [ids[rows].tobytes()], "queries": [block[rows].tobytes()],
                    "least": [least.tobytes()], "found": pa.array([_rows_of(ids[rows], found)], FOUND_TYPE)})

    return shards.select("shard", "width", "ids", "vectors", "asks").mapInArrow(at_home, f"{QUERY_FIELDS}, found {FOUND}")


def top_products(vectors: DataFrame, is_query: Column, *, k: int = 20, shard: int = SHARD,
                 id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    ``vector_col`` holds arrays of bigint; ``is_query`` tells the rows to search
    for.  Ties go to the smaller id.  Rows with a null id, a null vector or a
    null component take no part; a shorter vector counts as ending in zeros;
    rows with the query's own id are never its results.

    Columns: query_id, rank (from 1), vec_id, score.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()
                           & ~F.exists(vector_col, lambda x: x.isNull()))
    kept = usable.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
                         F.coalesce(is_query, F.lit(False)).alias("asks"))
    centres = fit_regions(kept, shard)
    shards = materialize(make_shards(kept, centres, shard), "shards")
    homes = materialize(search_at_home(shards, k), "query-blocks")

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, here = 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                if r["home"] is None:
                    width, here = r["width"], Shard(*_unpack(r["width"], r["ids"], r["vectors"]))
                    continue
                ids, queries = _unpack(r["query_width"], r["query_ids"], r["queries"])
                same = np.zeros((len(ids), width), np.int64)
                both = min(width, r["query_width"])
                same[:, :both] = queries[:, :both]
                found = here.search(ids, same, np.frombuffer(r["least"], np.int64), k)
                yield pa.RecordBatch.from_pydict({"found": pa.array([_rows_of(ids, found)], FOUND_TYPE)})

    visits = needed_visits(homes, shards, centres)
    # Every shard travels once, ahead of the queries that visit it.
    meetings = shards.select("shard", "width", "ids", "vectors").unionByName(visits, allowMissingColumns=True)
    away = (meetings.repartition("shard").sortWithinPartitions("shard", F.col("home").asc_nulls_first())
                    .mapInArrow(elsewhere, f"found {FOUND}"))
    found = homes.select("found").unionAll(away).select(F.explode("found").alias("f")).select("f.*")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
