"""Compression of vectors to short codes, one byte for each part of a vector.

A vector is cut into equal parts, and each part is replaced by the nearest entry of a
codebook for its position. Codebooks are learned by Lloyd's rounds over all vectors:
assign every part to its nearest entry, then move each entry to the mean of its parts.

Each part remembers its entry and exact distance. If that entry has not moved, only
entries that have can be nearer now, so the part is compared with those alone. Other
parts are compared with the whole codebook. Components are integers, so both ways give
the same entry, also among equally near ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.llm.vectors import exact_products, integer_matrix, is_whole, vector_size
from tessera.operators.joins import checked_broadcast
from tessera.sources.files import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
SLICE_ROWS = 4096

_STATE = ["values", "codes", "distances"]


def distances_to(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of integer rows to integer rows."""
    square = lambda m: (m * m).sum(axis=1)
    return square(parts)[:, None] + square(entries) - 2 * exact_products(parts, entries).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lower one among equals, and its distance."""
    found = distances_to(parts, entries)
    best = found.argmin(axis=1)
    return best, found[np.arange(len(parts)), best]


def nearest_again(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` after the entries marked in ``moved`` changed, given its earlier result."""
    codes, distances = codes.copy(), distances.copy()
    lost = moved[codes]
    codes[lost], distances[lost] = nearest(parts[lost], entries)
    active = np.flatnonzero(moved)
    if len(active) and not lost.all():
        best, found = nearest(parts[~lost], entries[active])
        best = active[best]
        nearer = (found < distances[~lost]) | ((found == distances[~lost]) & (best < codes[~lost]))
        at = np.flatnonzero(~lost)[nearer]
        codes[at], distances[at] = best[nearer], found[nearer]
    return codes, distances


def _first_codes(vectors: DataFrame, column: str, books: np.ndarray, scale: int) -> DataFrame:
    """Every vector as integers, with the codes of its parts and their distances."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                values = integer_matrix(rows.column(1), parts * width, scale)
                found = [nearest(values[:, p * width : (p + 1) * width], books[p]) for p in range(parts)]
                yield _state(rows.column(0), values, found)

    doc = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != column]).alias("doc")
    picked = vectors.select(doc, F.col(f"`{column}`"))
    return picked.mapInArrow(run, _schema(picked))


def _schema(df: DataFrame) -> str:
    return f"doc {df.schema['doc'].dataType.simpleString()}, values binary, codes binary, distances binary"


def _bytes(matrix: np.ndarray, kind: str) -> pa.Array:
    data = np.ascontiguousarray(matrix.astype(kind))
    width = data.shape[1] * data.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(data), [None, pa.py_buffer(data)]).cast(pa.binary())


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1).astype(np.int64)


def _state(docs: pa.Array, values: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    codes, distances = (np.stack(column, axis=1) for column in zip(*found))
    columns = [docs, _bytes(values, "<i4"), _bytes(codes, "u1"), _bytes(distances, "<i8")]
    return pa.RecordBatch.from_arrays(columns, ["doc", *_STATE])


def _next_codes(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The state after the entries marked in ``moved`` took their place in ``books``."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                values, codes, distances = (_matrix(rows[c], k) for c, k in zip(_STATE, ("<i4", "u1", "<i8")))
                own = lambda p: values[:, p * width : (p + 1) * width]
                found = [nearest_again(own(p), books[p], moved[p], codes[:, p], distances[:, p]) for p in range(parts)]
                yield _state(rows.column(0), values, found)

    return state.select("doc", *_STATE).mapInArrow(run, _schema(state))


def _moved_entries(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down.

    Every task sums up its parts first, so the driver gets one small table of sums.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            values, codes = _matrix(batch["values"], "<i4"), _matrix(batch["codes"], "u1")
            place = (codes + np.arange(parts) * entries).ravel()
            numbers = np.concatenate([values.reshape(-1, width), np.ones((len(place), 1), np.int64)], axis=1)
            order = np.argsort(place, kind="stable")
            used, first = np.unique(place[order], return_index=True)
            sums[used] += np.add.reduceat(numbers[order], first) if len(used) else 0
        place, position = np.nonzero(sums)
        columns = [pa.array(place), pa.array(position), pa.array(sums[place, position])]
        yield pa.RecordBatch.from_arrays(columns, ["place", "position", "total"])

    totals = state.select("values", "codes").mapInArrow(run, "place long, position long, total long")
    totals = totals.groupBy("place", "position").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros((parts * entries, width + 1), dtype=np.int64)
    sums[totals["place"].to_numpy(np.int64), totals["position"].to_numpy(np.int64)] = totals["total"].to_numpy(np.int64)
    counts = sums[:, -1:]
    means = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), books.reshape(-1, width))
    return means.reshape(books.shape)


def compress_vectors(
    vectors: DataFrame,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors, and the codebooks (parts x entries x width) that decode them.

    Returns a row per vector: ``doc`` (a struct of its other columns), ``codes`` (one byte
    per part) and ``error``, its squared distance to the decoded vector. Components count
    as floor(``scale`` * x). Codebooks start from the vectors with the smallest ids; null
    ids come last, repeated ones in the order of their vectors. Vectors that are null,
    empty or hold null or non-finite components are left out, so an empty table gives no
    rows and empty codebooks. Others must share one size, a multiple of ``parts``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte needs 1 to 256 entries")
    vectors = vectors.filter(is_whole(F.col(f"`{vector_col}`")))
    size = vector_size(vectors, vector_col)
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    first = vectors.select(vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).toArrow()
    books = integer_matrix(first.column(0), size, scale) if size else np.zeros((0, parts), np.int64)
    books = books.reshape(len(books), parts, size // parts).transpose(1, 0, 2)
    state = written(_first_codes(vectors, vector_col, books, scale), "vector-codes")
    for _ in range(rounds):
        last, books = books, _moved_entries(state, books) if size else books
        state = written(_next_codes(state, books, (books != last).any(axis=2)), "vector-codes")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            error = _matrix(batch["distances"], "<i8").sum(axis=1) if batch.num_rows else []
            yield batch.select(["doc", "codes"]).append_column("error", pa.array(error, pa.int64()))

    doc = state.schema["doc"].dataType.simpleString()
    return state.select("doc", "codes", "distances").mapInArrow(total, f"doc {doc}, codes binary, error long"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The codes of all embeddings, with the errors that they and their labels add up to."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, books = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    label = F.col("doc.label")
    totals = coded.groupBy(label.alias("_label")).agg(F.sum("error").alias("label_error"))
    # Beyond the bound, adaptive execution splits a common label over several tasks.
    return coded.join(checked_broadcast(totals), label.eqNullSafe(F.col("_label"))).select(
        "doc.vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
