"""Aggregates of one's own, callable by name in SQL and mergeable from partial results."""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Aggregate(ABC):
    """A value computed from any number of inputs through small partial results.

    A partial result is any picklable value. ``merge`` must lead to the same result
    however the inputs were split. Nulls never reach an aggregate.
    """

    result_type: str

    @abstractmethod
    def reduce(self, values: pd.Series) -> Any:
        """The partial result of some values."""

    @abstractmethod
    def merge(self, a: Any, b: Any) -> Any:
        """The partial result of two parts together."""

    @abstractmethod
    def finish(self, state: Any) -> Any:
        """The result, of the SQL type ``result_type``."""


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate) -> str:
    """Makes ``aggregate`` callable as ``name(column)`` in the session's SQL; null for no values.

    Spark hands the function a whole group at once, so a query should first group down to
    counts where groups can be very large, or use ``aggregate_by``. SQL allows no built-in
    aggregates beside it in the same GROUP BY.
    """

    def run(values: pd.Series) -> float:
        values = values.dropna()
        return aggregate.finish(aggregate.reduce(values)) if len(values) else None

    run.__annotations__ = {"values": pd.Series, "return": float}
    spark.udf.register(name, F.pandas_udf(run, aggregate.result_type))
    return name


def aggregate_by(df: DataFrame, keys: list[str], value: str, aggregate: Aggregate, name: str) -> DataFrame:
    """``aggregate`` over ``value`` for each group of ``keys`` that has values.

    Each batch of rows is reduced where it is read, so the shuffle carries one partial
    result for each group and batch, even if one group holds most rows.
    """
    fields = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)

    def reduce_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            groups = frame.dropna(subset=[value]).groupby(keys, dropna=False, sort=False)[value]
            rows = [(*key, pickle.dumps(aggregate.reduce(values))) for key, values in groups]
            found = pd.DataFrame(rows, columns=[*keys, "_state"]).astype(object)
            yield found.where(found.notna(), None)

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        state = reduce(aggregate.merge, map(pickle.loads, frame["_state"]))
        return frame[keys].head(1).assign(**{name: [aggregate.finish(state)]})

    partial = df.select(*keys, value).mapInPandas(reduce_rows, f"{fields}, _state binary")
    return partial.groupBy(*keys).applyInPandas(merge, f"{fields}, `{name}` {aggregate.result_type}")


class Concentration(Aggregate):
    """The sum of squared shares of counts: 1 if one count holds all, 1/n for n equal ones.

    Partial results are whole numbers of any size, so every split gives the same value.
    """

    result_type = "double"

    def reduce(self, values: pd.Series) -> tuple[int, int]:
        counts = [int(v) for v in values]
        return sum(counts), sum(c * c for c in counts)

    def merge(self, a: tuple[int, int], b: tuple[int, int]) -> tuple[int, int]:
        return a[0] + b[0], a[1] + b[1]

    def finish(self, state: tuple[int, int]) -> float | None:
        total, squares = state
        return squares / total**2 if total else None
