"""Exact search for the vectors with the largest inner products.

All vectors are keyed by their nearest pivot and their distance to it, so the vectors
between two distances from a pivot form a ring. The distances of a query to the pivots
bound its distance to every ring, by the triangle inequality, and with the lengths of
the vectors also its inner products with them.

Queries are searched in blocks of neighbours. A first look at close queries tells how
good a result must be, and vectors that are surely worse for the whole block are not
sent to it. The others arrive ring by ring, nearest first, while the bound tightens,
until the remaining rings are out of reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.llm.vectors import exact_products, integer_matrix, is_whole, vector_size
from tessera.sources.files import read_table

SCALE = 64
NEAREST = 20
QUERY_STEP = 20
PIVOTS = 128
# Every block of queries meets all vectors within reach: few large blocks move less data.
BLOCKS = 8
BLOCK_QUERIES = 1 << 17
SLICE_VECTORS = 1 << 22
LEAST_SLICES = 4
FIRST_LOOK = 1024
CHUNK_QUERIES = 512
HELD_RESULTS = 1 << 20

NOTHING = np.iinfo(np.int64).min


def _squares(m: np.ndarray) -> np.ndarray:
    return (m * m).sum(axis=1)


def packed(vectors: np.ndarray) -> pa.Array:
    """Each row in the fewest bytes that hold its numbers, so equal rows are equal."""
    most = np.abs(vectors).max(axis=1, initial=0)
    kinds = np.searchsorted([1 << 7, 1 << 15], most, side="right")
    rows = np.empty(len(vectors), dtype=object)
    for kind, name in enumerate(("i1", "<i2", "<i4")):
        own = np.flatnonzero(kinds == kind)
        rows[own] = [row.tobytes() for row in vectors[own].astype(name)]
    return pa.array(rows, pa.binary())


def unpacked(column: pa.Array, size: int) -> np.ndarray:
    """The matrix whose rows ``packed`` gave."""
    rows = column.to_pylist()
    kind = {size: "i1", 2 * size: "<i2", 4 * size: "<i4"}
    widths = {len(row) for row in rows}
    if len(widths) == 1:
        return np.frombuffer(b"".join(rows), dtype=kind[widths.pop()]).reshape(-1, size).astype(np.int64)
    numbers = [np.frombuffer(row, dtype=kind[len(row)]).astype(np.int64) for row in rows]
    return np.array(numbers, dtype=np.int64).reshape(-1, size)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two integer matrices."""
    return np.sqrt((_squares(a)[:, None] + _squares(b) - 2 * exact_products(a, b).astype(np.int64)).astype(np.float64))


def keyed_vectors(vectors: DataFrame, pivots: np.ndarray, scale: int) -> DataFrame:
    """(id, query, vector) with the vector as integers, its nearest ``pivot``, the distance ``away`` and the squared ``length``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = integer_matrix(batch.column(2), pivots.shape[1], scale)
            far = distances(values, pivots)
            pivot = far.argmin(axis=1)
            columns = [batch.column(0), batch.column(1), packed(values), pa.array(pivot)]
            columns += [pa.array(far[np.arange(len(far)), pivot]), pa.array(_squares(values))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "query", "vector", "pivot", "away", "length"])

    picked = vectors.select("id", "query", "vector")
    return picked.mapInArrow(run, "id long, query boolean, vector binary, pivot long, away double, length long")


class BestSoFar:
    """The best candidates of each query of a block, and the score that a further one must reach."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, count: int):
        self.ids, self.queries, self.count = ids, queries, count
        self.least = np.full(len(ids), NOTHING)
        self.found = np.zeros((3, 0), dtype=np.int64)  # query, candidate, score
        self.held: list[np.ndarray] = []

    def reach(self) -> float:
        """The largest value of |query|^2 - 2 * least, which with |candidate|^2 bounds the squared distance."""
        if (self.least == NOTHING).any():
            return float("inf")
        return float((_squares(self.queries) - 2 * self.least).max())

    def meet(self, ids: np.ndarray, vectors: np.ndarray, rows: slice = slice(None)) -> None:
        """Considers some candidates for the queries in ``rows``."""
        first, last, _ = rows.indices(len(self.ids))
        for start in range(first, last, CHUNK_QUERIES):
            own = slice(start, min(last, start + CHUNK_QUERIES))
            scores = exact_products(self.queries[own], vectors)
            least = self.least[own].copy()
            if len(ids) > 4 * self.count:  # without a bound yet, one comes from these candidates
                new = least == NOTHING
                if new.any():
                    best = np.partition(scores[new], -self.count - 1, axis=1)[:, -self.count - 1]
                    least[new] = best.astype(np.int64)
            query, place = np.nonzero(scores >= least[:, None])
            score = scores[query, place].astype(np.int64)
            other = ids[place] != self.ids[own][query]
            self.held.append(np.stack([query[other] + start, ids[place[other]], score[other]]))
            if sum(h.shape[1] for h in self.held) > HELD_RESULTS:
                self.settle()

    def settle(self) -> np.ndarray:
        """Keeps the best results of each query, of equal ones those with smaller ids."""
        query, ids, score = np.concatenate([self.found, *self.held], axis=1)
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        again = np.zeros(len(query), dtype=bool)
        again[1:] = (query[1:] == query[:-1]) & (ids[1:] == ids[:-1]) & (score[1:] == score[:-1])
        query, ids, score = query[~again], ids[~again], score[~again]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.count
        self.found, self.held = np.stack([query[kept], ids[kept], score[kept]]), []
        last = rank == self.count - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        return self.found


def _first_look(pivots: np.ndarray, count: int):
    """For a block of queries: how far its members are from each pivot, and its reach."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pivot", "ascending"), ("away", "ascending"), ("id", "ascending")])
        vectors = unpacked(table["vector"], pivots.shape[1])
        best = BestSoFar(table["id"].to_numpy(), vectors, count)
        near, far = np.full(len(pivots), np.inf), np.zeros(len(pivots))
        for start in range(0, len(vectors), FIRST_LOOK):
            rows = slice(max(0, min(start, len(vectors) - FIRST_LOOK)), start + FIRST_LOOK)
            best.meet(best.ids[rows], vectors[rows], slice(start, start + FIRST_LOOK))
            away = distances(vectors[start : start + FIRST_LOOK], pivots)
            near, far = np.minimum(near, away.min(axis=0)), np.maximum(far, away.max(axis=0))
        best.settle()
        same = lambda value, kind: pa.array([value] * len(pivots), kind)
        return pa.table({
            "block": same(table["block"][0].as_py(), pa.int64()), "pivot": np.arange(len(pivots)),
            "near": near, "far": far, "reach": same(best.reach(), pa.float64()),
        })

    return run


def _search(size: int, count: int):
    """Streams blocks of queries, each followed by its candidates from near to far."""

    def results(best: BestSoFar | None) -> Iterator[pa.RecordBatch]:
        if best is not None:
            query, ids, score = best.settle()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.ids[query], ids, score)], ["query_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, best, queries = None, None, []
        for batch in batches:
            key = batch["block"].to_numpy() << 32 | batch["slice"].to_numpy()
            is_query = batch["gap"].to_numpy() < 0
            cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(is_query.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(key)]):
                rows = batch.slice(a, b - a)
                if key[a] != task:
                    yield from results(best)
                    task, best, queries = key[a], None, []
                if is_query[a]:
                    queries.append((rows["id"].to_numpy(), unpacked(rows["vector"], size)))
                    continue
                if best is None:
                    best = BestSoFar(*(np.concatenate(c) for c in zip(*queries)), count)
                near = rows["gap"].to_numpy() ** 2 <= best.reach() + rows["length"].to_numpy() + 1
                if near.any():
                    rows = rows.filter(pa.array(near))
                    best.meet(rows["id"].to_numpy(), unpacked(rows["vector"], size))
                    best.settle()
        yield from results(best)

    return run


def largest_products(
    vectors: DataFrame,
    is_query: Column,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    count: int = NEAREST,
    scale: int = SCALE,
) -> DataFrame:
    """For each query, the ``count`` other vectors with the largest inner product.

    Queries are the rows for which ``is_query`` holds. Returns query_id, rank (from 1), id
    and score; equal scores go to the smaller id, and a query with fewer others gets them
    all. Components count as floor(``scale`` * x). Rows without an id, and vectors that are
    null, empty or hold null or non-finite components, take no part; the others must share
    one size. Repeated rows count once, and no row is a result of its own id.
    """
    spark = vectors.sparkSession
    usable = is_whole(F.col(f"`{vector_col}`")) & F.col(f"`{id_col}`").isNotNull()
    vectors = vectors.filter(usable).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    )
    size = vector_size(vectors, "vector")
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    sample = vectors.select("vector").orderBy(F.xxhash64("id"), "vector").limit(PIVOTS).toArrow()
    pivots = np.unique(integer_matrix(sample.column(0), size, scale), axis=0)

    keyed = written(keyed_vectors(vectors, pivots, scale), "keyed-vectors")
    queries = keyed.filter("query").drop("query").dropDuplicates(["id", "vector"])
    # Of equal vectors, those with the smallest ids win every tie, so no query needs the others.
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    keyed = written(keyed.drop("query").withColumn("copy", copies).filter(F.col("copy") <= count + 1), "distinct-vectors")

    total = queries.count()
    blocks = max(1, min(BLOCKS, total // FIRST_LOOK), -(-total // BLOCK_QUERIES))
    slices = max(LEAST_SLICES, -(-keyed.count() // SLICE_VECTORS))
    queries = queries.repartitionByRange(blocks, "pivot", "away", "id").withColumn("dealt", F.spark_partition_id())
    queries = written(queries, "query-blocks")
    ranges = (queries.agg(F.max("dealt")).first()[0] or 0) + 1  # a session may make more of them than asked for
    queries = queries.withColumn("block", F.floor(F.col("dealt") * blocks / ranges).cast("long"))
    rings = "block long, pivot long, near double, far double, reach double"
    rings = written(queries.groupBy("block").applyInArrow(_first_look(pivots, count), rings), "query-rings")

    gap = F.greatest(F.lit(0.0), F.col("near") - F.col("away"), F.col("away") - F.col("far"))
    sent = keyed.join(rings, "pivot").withColumn("gap", gap).filter(F.col("gap") ** 2 <= F.col("reach") + F.col("length") + 1)
    columns = ["block", "slice", "gap", "id", "vector", "length"]
    sent = sent.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices))).select(columns)
    asked = queries.withColumn("gap", F.lit(-1.0)).withColumn("slice", F.explode(F.expr(f"sequence(0L, {slices - 1}L)")))
    stream = asked.select(columns).unionByName(sent).repartition("block", "slice").sortWithinPartitions("block", "slice", "gap")
    found = stream.mapInArrow(_search(size, count), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found = largest_products(vectors, F.pmod("vec_id", F.lit(QUERY_STEP)) == 0)
    return found.withColumnRenamed("id", "vec_id")
