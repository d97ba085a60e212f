"""Wide-column cells: resolving current values, scans and pivots.

A cell is (row_key, family, qualifier). Its current value comes from the write
with the highest version; among writes sharing that version the greatest value
(binary order) wins, so replays and reordering never change the answer. Row
keys compare as unsigned UTF-8 bytes, which is Spark's string order too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.neighbours import with_neighbour
from tessera.operators.ranking import with_total_before

CELL_KEY = ("row_key", "family", "qualifier")


def _newest() -> Column:
    # max over (version, value) compares version first, then value in binary order.
    return F.max(F.struct("version", "value"))


def current_cells(writes: DataFrame) -> DataFrame:
    """One row per cell with its winning write: row_key, family, qualifier, value, version.

    The newest write is picked inside each task before the shuffle, so a
    replayed or hot cell moves as one row per task.
    """
    return writes.groupBy(*CELL_KEY).agg(_newest().alias("w")).select(
        *CELL_KEY, F.col("w.value").alias("value"), F.col("w.version").alias("version")
    )


def merge_cells(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Current cells after applying ``updates`` (writes) to ``base`` (current cells)."""
    cols = ["row_key", "family", "qualifier", "value", "version"]
    return current_cells(base.select(*cols).unionByName(updates.select(*cols)))


def cell_value(family: str, qualifier: str) -> Column:
    """Aggregate: the current value of ``family:qualifier`` in a row, null if never written."""
    hit = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
    return F.max(F.when(hit, F.struct("version", "value"))).getField("value")


def cells_to_columns(writes: DataFrame, wanted: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row key with at least one cell, a column per wanted cell.

    ``wanted`` maps output column to (family, qualifier). Every write makes a
    cell, so rows come straight from the writes: a single aggregation by row
    key resolves each wanted cell at once.
    """
    return writes.groupBy("row_key").agg(*[cell_value(f, q).alias(name) for name, (f, q) in wanted.items()])


def in_key_range(start: str, stop: str) -> Column:
    """Half-open key range ``start <= row_key < stop``; both bounds reach the Parquet reader."""
    return (F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop))


def with_key_prefix(prefix: str) -> Column:
    """Keys whose bytes begin with ``prefix``; pushed down as a starts-with filter."""
    return F.col("row_key").startswith(prefix)


def scan_column(writes: DataFrame, keys: Column, family: str, qualifier: str, name: str) -> DataFrame:
    """Rows matching ``keys`` that hold a cell of ``family``, with ``family:qualifier`` as ``name``.

    Key and family filters go before resolution, which is safe because they
    select whole cells; they are pushed to the scan.
    """
    scoped = writes.where(keys & (F.col("family") == F.lit(family)))
    return scoped.groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == F.lit(qualifier), F.struct("version", "value")))
        .getField("value")
        .alias(name)
    )


def family_cells(writes: DataFrame, family: str) -> DataFrame:
    """Current cells of one family: row_key, qualifier, value, version."""
    scoped = writes.where(F.col("family") == F.lit(family))
    return current_cells(scoped).select("row_key", "qualifier", "value", "version")


def records_to_cells(
    records: DataFrame, key_col: str, key_prefix: str, fields: list[str], family: str = "info"
) -> DataFrame:
    """Records as cells: row key is ``key_prefix`` + key, one cell per non-null field.

    Values are the fields as text. Repeated records give the same cells once.
    """
    keyed = records.select(
        F.concat(F.lit(key_prefix), F.col(key_col).cast("string")).alias("row_key"),
        *[F.col(f).cast("string").alias(f) for f in fields],
    )
    cells = keyed.unpivot("row_key", fields, "qualifier", "value").where(F.col("value").isNotNull())
    return cells.select("row_key", F.lit(family).alias("family"), "qualifier", "value").distinct()


def scan_report(scan: DataFrame, name: str = "count") -> DataFrame:
    """Scan rows as report lines: ``rowKey:<key>,count:<value or null>``."""
    return scan.select(
        F.format_string("rowKey:%s,%s:%s", F.col("row_key"), F.lit(name), F.coalesce(F.col(name), F.lit("null"))).alias(
            "value"
        )
    )


DAY_MS = 86_400_000


def cell_history(writes: DataFrame, stretch: int = DAY_MS) -> DataFrame:
    """Which value each cell held from when to when: the cell, value, valid_from and valid_to.

    A period begins with the version that brought its value and ends, exclusively, with
    the next one that changed it; the current period has no end. Of writes with the same
    version the greatest value counts. Histories are put in order in stretches of
    ``stretch`` versions and joined at the seams, so a cell that takes most writes is
    spread over many tasks.
    """
    keys = list(CELL_KEY)
    versions = writes.groupBy(*keys, "version").agg(F.max("value").alias("value"))
    block = F.call_function("div", F.col("version"), F.lit(stretch).cast("long"))
    before = with_neighbour(versions, keys, "version", block, ["value"], "_before")
    changes = before.where(F.col("_before").isNull() | (F.col("_before.value") != F.col("value"))).drop("_before")
    ended = with_neighbour(changes, keys, "version", block, ["version"], "_next", after=True)
    return ended.select(*keys, "value", F.col("version").alias("valid_from"), F.col("_next.version").alias("valid_to"))


def plan_regions(writes: DataFrame, size: int = 1000) -> DataFrame:
    """Row-key ranges that share the writes evenly: start_key, stop_key, row_keys and writes.

    A region starts where another ``size`` writes have gone to smaller keys. Ranges are
    half-open and follow each other without a gap; the last has no ``stop_key``. A row key
    is never split, so a busy one may take its region above ``size``.
    """
    if size <= 0:
        raise ValueError("size must be positive")
    keys = writes.groupBy("row_key").agg(F.count(F.lit(1)).alias("n"))
    placed = with_total_before(keys, "row_key", "n", "_before")
    region = F.call_function("div", F.col("_before"), F.lit(size).cast("long"))
    regions = placed.groupBy(region.alias("region")).agg(
        F.min("row_key").alias("start_key"), F.count(F.lit(1)).alias("row_keys"), F.sum("n").alias("writes")
    )
    block = F.call_function("div", F.col("region"), F.lit(4096).cast("long"))
    followed = with_neighbour(regions, [], "region", block, ["start_key"], "_next", after=True)
    return followed.select("start_key", F.col("_next.start_key").alias("stop_key"), "row_keys", "writes")


def version_conflicts(writes: DataFrame) -> DataFrame:
    """Cells whose newest version was written with more than one distinct value.

    Such ties are settled by the greatest value; this lists them for review:
    row_key, family, qualifier, version, values (distinct values at that
    version) and value (the one that wins). Two aggregations and no join:
    values are first counted per (cell, version), which collapses replayed
    writes inside each task, then the newest version of each cell is kept.
    """
    per_version = writes.groupBy(*CELL_KEY, "version").agg(
        F.count_distinct("value").alias("values"), F.max("value").alias("value")
    )
    newest = per_version.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "values", "value")).alias("w"))
    return newest.where(F.col("w.values") > 1).select(
        *CELL_KEY, F.col("w.version").alias("version"), F.col("w.values").alias("values"), F.col("w.value").alias("value")
    )
