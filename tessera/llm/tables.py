"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

SPARING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
SPLITS = "spark.sql.files.minPartitionNum"


@contextmanager
def sparing(spark: SparkSession) -> Iterator[None]:
    """Settings for the queries of a long job that run inside this block.

    Spark deletes a query's shuffle files when it ends; otherwise they stay until the
    garbage collector of Spark's driver finds them unused, and pile up on the executors'
    disks. Whole texts reach Python in small batches, which keeps the workers small. All
    scans of a table in one query split it alike, even if cores come or go meanwhile, so
    row numbers made in each of them agree.
    """
    settings = SPARING | {SPLITS: spark.conf.get(SPLITS, None) or str(spark.sparkContext.defaultParallelism)}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_watching: list[list[str]] = []  # the tables stored inside each open call of finished()


def finished(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``build``, stored, without the tables that it needed on the way.

    Only tables that ``written`` made during this call are deleted.
    """
    made: list[str] = []
    _watching.append(made)
    try:
        df = build()
    finally:
        _watching.pop()
    result = written(df, name)
    context = result.sparkSession.sparkContext
    for path in made:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage at files that all executors share, so lost executors
    cost no recomputation and row ids made before the write stay fixed.
    """
    path = work_dir(df.sparkSession, name)
    if _watching:
        _watching[-1].append(path)
    with sparing(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(df: DataFrame) -> DataFrame:
    """Every row of ``df`` as the struct ``doc``, stored with a number ``row`` of its own.

    Row numbers depend on how a scan is split, which changes with the cores at hand.
    Passes that must agree on them all read this one table.
    """
    return written(df.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-rows")
