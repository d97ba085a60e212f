"""Wide-column cell jobs: upserts into the cell store, scans and pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells, layout
from tessera.session import work_dir
from tessera.sinks.cells import CELL_SCHEMA, append_cells, read_cells
from tessera.sinks.requests import FolderReceiver, send_requests
from tessera.sources.files import read_table

WRITES = "cell_puts"
PEOPLE = "person_records"

RANGE_START = "meter_part"
RANGE_STOP = "meter_part|"
PREFIX = "meter_part"
DEFAULT_CUTOFF = 1772928000000

WIDE_COLUMNS = {
    "info_count": ("info", "count"),
    "info_name": ("info", "name"),
    "meta_segment": ("meta", "segment"),
    "meta_owner": ("meta", "owner"),
}


def _writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WRITES)


def keyed_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Append the write log to a cell store, then read current cells back.

    ``store`` is the path of an existing store, by default a new one.
    """
    store = store or work_dir(spark, "keyed_upsert")
    append_cells(_writes(spark, tables_dir), store)
    return cells.current_cells(read_cells(spark, store))


def keyed_merge_updates(spark: SparkSession, tables_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Merge the writes newer than ``cutoff`` into the table of current cells up to it.

    The base state and the merged state are separate folders: the base stays
    readable while the merge writes, and the merged folder is the new state.
    """
    root = work_dir(spark, "keyed_merge_updates")
    writes = _writes(spark, tables_dir)
    base_path, merged_path = f"{root}/state=0", f"{root}/state=1"
    cells.current_cells(writes.where(F.col("version") <= cutoff)).write.partitionBy("family").parquet(base_path)
    base = read_cells(spark, base_path)
    merged = cells.merge_cells(base, writes.where(F.col("version") > cutoff))
    merged.write.partitionBy("family").parquet(merged_path)
    return read_cells(spark, merged_path)


def keyed_batched_upsert(
    spark: SparkSession, tables_dir: str, b: int = 1000, receiver: FolderReceiver | None = None
) -> DataFrame:
    """The upsert delivered in requests of at most ``b`` writes, many of which share a file.

    ``receiver`` may hold earlier writes; by default it is a new one.
    """
    receiver = receiver or FolderReceiver(work_dir(spark, "keyed_batched_upsert"))
    send_requests(_writes(spark, tables_dir), receiver, b)
    return cells.current_cells(receiver.read(spark, CELL_SCHEMA))


def keyed_partitioned_upsert(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The upsert stored as ``n`` row-key ranges, each sorted by family and row key."""
    store = work_dir(spark, "keyed_partitioned_upsert")
    append_cells(_writes(spark, tables_dir), store, key_ranges=n)
    return cells.current_cells(read_cells(spark, store))


def keyed_full_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row key with the current value of its info:count cell: row_key, count."""
    return cells.cells_to_columns(_writes(spark, tables_dir), {"count": ("info", "count")})


def keyed_range_scan(
    spark: SparkSession, tables_dir: str, start: str = RANGE_START, stop: str = RANGE_STOP, family: str = "info"
) -> DataFrame:
    """Rows with start <= key < stop holding a ``family`` cell, with info:count: row_key, count."""
    return cells.scan_column(_writes(spark, tables_dir), cells.in_key_range(start, stop), family, "count", "count")


def keyed_prefix_scan(spark: SparkSession, tables_dir: str, prefix: str = PREFIX, family: str = "info") -> DataFrame:
    """Rows whose key starts with ``prefix`` holding a ``family`` cell: row_key, count."""
    return cells.scan_column(_writes(spark, tables_dir), cells.with_key_prefix(prefix), family, "count", "count")


def keyed_family_scan(spark: SparkSession, tables_dir: str, family: str = "meta") -> DataFrame:
    """Current cells of one family: row_key, qualifier, value, version."""
    return cells.family_cells(_writes(spark, tables_dir), family)


def keyed_cells_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per key: info_count, info_name, meta_segment, meta_owner."""
    return cells.cells_to_columns(_writes(spark, tables_dir), WIDE_COLUMNS)


def keyed_scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range scan as report lines ``rowKey:<key>,count:<value>``."""
    return cells.scan_report(keyed_range_scan(spark, tables_dir))


def person_records_to_cells(spark: SparkSession, tables_dir: str, version: int = 1, store: str | None = None) -> DataFrame:
    """Person records as ``info`` cells under ``person_<id>``, appended to a cell store.

    ``store`` is the path of an existing store, by default a new one. Returns the current
    cells of its people.
    """
    people = read_table(spark, tables_dir, PEOPLE)
    cell_rows = cells.records_to_cells(people, "person_id", "person_", ["name", "age", "gender"])
    store = store or work_dir(spark, "person_records_to_cells")
    append_cells(cell_rows.withColumn("version", F.lit(version).cast("long")), store)
    written = read_cells(spark, store, ["info"]).where(cells.with_key_prefix("person_"))
    return cells.current_cells(written).select("row_key", "family", "qualifier", "value")


def cell_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose newest version carries several different values, with the winner."""
    return cells.version_conflicts(_writes(spark, tables_dir))


def keyed_cell_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value of each cell over time: row_key, family, qualifier, value, valid_from, valid_to."""
    return cells.cell_history(_writes(spark, tables_dir))


def keyed_region_plan(spark: SparkSession, tables_dir: str, size: int = 1000) -> DataFrame:
    """Row-key ranges of about ``size`` writes, to split the table by before loading it."""
    return cells.plan_regions(_writes(spark, tables_dir), size)


def scan_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many partitions a scan of the write log has and the rows in each."""
    return layout.partition_profile(_writes(spark, tables_dir))


_CURRENT = """
SELECT row_key, family, qualifier, value, version FROM cell_puts
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1
"""

KEYED_UPSERT_SQL = _CURRENT
KEYED_MERGE_UPDATES_SQL = _CURRENT
KEYED_BATCHED_UPSERT_SQL = _CURRENT
KEYED_PARTITIONED_UPSERT_SQL = _CURRENT

KEYED_FULL_SCAN_SQL = f"""
SELECT row_key, max(CASE WHEN family = 'info' AND qualifier = 'count' THEN value END) AS count
FROM ({_CURRENT}) GROUP BY row_key
"""

_RANGE = f"""
SELECT row_key, max(CASE WHEN qualifier = 'count' THEN value END) AS count
FROM ({_CURRENT}) WHERE family = 'info' AND row_key >= 'meter_part' AND row_key < 'meter_part|'
GROUP BY row_key
"""

KEYED_RANGE_SCAN_SQL = _RANGE

KEYED_PREFIX_SCAN_SQL = f"""
SELECT row_key, max(CASE WHEN qualifier = 'count' THEN value END) AS count
FROM ({_CURRENT}) WHERE family = 'info' AND starts_with(row_key, 'meter_part')
GROUP BY row_key
"""

KEYED_FAMILY_SCAN_SQL = f"SELECT row_key, qualifier, value, version FROM ({_CURRENT}) WHERE family = 'meta'"

KEYED_CELLS_TO_COLUMNS_SQL = f"""
SELECT row_key,
       max(CASE WHEN family = 'info' AND qualifier = 'count' THEN value END) AS info_count,
       max(CASE WHEN family = 'info' AND qualifier = 'name' THEN value END) AS info_name,
       max(CASE WHEN family = 'meta' AND qualifier = 'segment' THEN value END) AS meta_segment,
       max(CASE WHEN family = 'meta' AND qualifier = 'owner' THEN value END) AS meta_owner
FROM ({_CURRENT}) GROUP BY row_key
"""

KEYED_SCAN_REPORT_SQL = f"SELECT 'rowKey:' || row_key || ',count:' || coalesce(count, 'null') AS value FROM ({_RANGE})"

PERSON_RECORDS_TO_CELLS_SQL = """
SELECT DISTINCT row_key, 'info' AS family, qualifier, value FROM (
  SELECT 'person_' || CAST(person_id AS VARCHAR) AS row_key, 'name' AS qualifier, name AS value FROM person_records
  UNION ALL SELECT 'person_' || CAST(person_id AS VARCHAR), 'age', CAST(age AS VARCHAR) FROM person_records
  UNION ALL SELECT 'person_' || CAST(person_id AS VARCHAR), 'gender', gender FROM person_records
) WHERE value IS NOT NULL
"""

CELL_VERSION_CONFLICTS_SQL = """
WITH n AS (SELECT row_key, family, qualifier, max(version) AS version FROM cell_puts GROUP BY ALL)
SELECT p.row_key, p.family, p.qualifier, p.version, CAST(count(DISTINCT p.value) AS BIGINT) AS "values",
       max(p.value) AS value
FROM cell_puts p JOIN n ON p.row_key = n.row_key AND p.family = n.family AND p.qualifier = n.qualifier
                        AND p.version = n.version
GROUP BY ALL HAVING count(DISTINCT p.value) > 1
"""

KEYED_CELL_HISTORY_SQL = """
WITH v AS (SELECT row_key, family, qualifier, version, max(value) AS value FROM cell_puts GROUP BY ALL),
b AS (SELECT *, lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS before FROM v)
SELECT row_key, family, qualifier, value, version AS valid_from,
       lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to
FROM b WHERE before IS NULL OR before <> value
"""

KEYED_REGION_PLAN_SQL = """
WITH k AS (SELECT row_key, count(*) AS n FROM cell_puts GROUP BY row_key),
b AS (SELECT *, CAST(coalesce(sum(n) OVER (ORDER BY row_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                     AS BIGINT) // 1000 AS region FROM k),
r AS (SELECT region, min(row_key) AS start_key, count(*) AS row_keys, sum(n) AS writes FROM b GROUP BY region)
SELECT start_key, lead(start_key) OVER (ORDER BY region) AS stop_key, CAST(row_keys AS BIGINT) AS row_keys,
       CAST(writes AS BIGINT) AS writes
FROM r
"""
