"""User functions: predicates, one-to-many generators and whole-partition functions.

Built-in column expressions are the fast path; these wrappers are for logic a
user writes in Python. Each runs Arrow-batched in the Python workers, after
the input has been narrowed to the columns it needs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udtf, udtf

# Tasks carry this module's helpers with them, so executors need not have the
# package installed to run the predicates and generators defined here.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Contains:
    """A predicate carrying its own query: true when a text holds it literally."""

    def __init__(self, query: str):
        self.query = query

    def __call__(self, text: str | None) -> bool:
        return text is not None and self.query in text

    def on_series(self, texts: pd.Series) -> pd.Series:
        """The predicate over a whole batch of texts; null texts are false."""
        return texts.str.contains(self.query, regex=False).fillna(False).astype(bool)


def filter_with(df: DataFrame, predicate: Callable, col: str = "value") -> DataFrame:
    """Rows whose ``col`` satisfies a user predicate, evaluated on Arrow batches.

    A predicate with an ``on_series`` method is applied to whole batches;
    otherwise it is called once per value inside the batch.
    """
    vectorized = getattr(predicate, "on_series", None)

    @F.pandas_udf(T.BooleanType())
    def keep(texts: pd.Series) -> pd.Series:
        if vectorized is not None:
            return vectorized(texts)
        return texts.map(lambda v: bool(predicate(v)))

    return df.where(keep(F.col(col)))


def single_space_tokens(text: str | None) -> Iterator[tuple[int, str]]:
    """(position, token) pairs of a line split at single spaces.

    An empty line gives one empty token; trailing spaces are dropped and a
    line of only spaces gives none; leading and doubled spaces give empty tokens.
    """
    if text is None:
        return
    if text == "":
        yield 0, ""
        return
    trimmed = text.rstrip(" ")
    if trimmed == "":
        return
    yield from enumerate(trimmed.split(" "))


def generate_with(df: DataFrame, generator: Callable[[str | None], Iterable[tuple]], schema: str, col: str = "value") -> DataFrame:
    """One output row per item a user generator yields for each input value.

    The generator becomes a Python table function applied with a lateral join,
    Arrow-batched between the JVM and Python.
    """

    @udtf(returnType=schema, useArrow=True)
    class Generate:
        def eval(self, value: str | None):
            yield from generator(value)

    source = df.select(F.col(col).alias("value"))
    return source.lateralJoin(Generate(F.col("value").outer())).drop("value")


def arrow_single_space_tokens(values: pa.Array) -> pa.Table:
    """(pos, token) rows for a whole Arrow batch of lines, by the single-space rule.

    Vectorized with Arrow compute: trailing spaces are trimmed, lines split,
    and lines that held only spaces give no rows; a null line gives none.
    """
    trimmed = pc.utf8_rtrim(values, characters=" ")
    spaces_only = pc.and_(pc.equal(trimmed, ""), pc.not_equal(values, ""))
    split = pc.split_pattern(trimmed, pattern=" ")
    tokens = pc.list_flatten(split)
    parents = pc.list_parent_indices(split)
    starts = pc.cast(pc.take(split.offsets, parents), pa.int64())
    pos = pc.subtract(pa.array(np.arange(len(tokens), dtype=np.int64)), starts)
    keep = pc.invert(pc.fill_null(pc.take(spaces_only, parents), False))
    return pa.table({"pos": pc.cast(pc.filter(pos, keep), pa.int32()), "token": pc.filter(tokens, keep)})


def generate_batches_with(
    df: DataFrame, generator: Callable[[pa.Array], pa.Table], schema: str, col: str = "value"
) -> DataFrame:
    """Rows a user generator makes from whole Arrow batches of one column.

    The generator receives the column of a batch as an Arrow array and returns
    an Arrow table of output rows, so the work is vectorized rather than per row.
    """

    @arrow_udtf(returnType=schema)
    class GenerateBatches:
        def eval(self, batch: pa.RecordBatch):
            yield generator(batch.column(0))

    return GenerateBatches(df.select(col).asTable())


def names_with_tag_in_partition(tag: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A partition function keeping the names whose gender equals ``tag`` exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = pc.fill_null(pc.equal(batch.column("gender"), pa.scalar(tag, pa.string())), False)
            yield pa.RecordBatch.from_arrays([batch.column("name").filter(hit)], names=["name"])

    return run


def deliver_in_batches(df: DataFrame, send: Callable[[list[tuple]], None], batch_size: int) -> None:
    """Hand every row to ``send`` in requests of at most ``batch_size`` rows.

    Each partition streams its rows and calls ``send`` once per full batch and
    once for the remainder, so a store without a Spark connector receives
    bounded requests rather than one per row. A retried task sends its
    partition again, so ``send`` must be idempotent (for example an upsert).
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")

    def run(rows) -> None:
        batch: list[tuple] = []
        for row in rows:
            batch.append(tuple(row))
            if len(batch) == batch_size:
                send(batch)
                batch = []
        if batch:
            send(batch)

    df.foreachPartition(run)
