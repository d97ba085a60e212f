"""Topic messages and consumer progress.

Messages carry the columns of Spark's Kafka source: key, value (bytes), topic,
partition, offset, timestamp. A (topic, partition, offset) names one message.
Progress rows record, per consumer group, topic and partition, the half-open
offset range a batch read; the exclusive end is where the next batch starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import interval_start, utf8_text
from tessera.operators.joins import checked_broadcast
from tessera.operators.ranking import dense_index
from tessera.operators.text import word_counts

PART_KEY = ("topic", "partition")


def text_messages(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, and key and value decoded from UTF-8 to text."""
    return messages.select(
        "topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value")
    )


def with_batch(df: DataFrame, ts: str, seconds: int) -> DataFrame:
    """Adds ``batch_start``: the epoch-aligned ``seconds`` interval holding ``ts``."""
    return df.withColumn("batch_start", interval_start(ts, seconds))


def batch_word_counts(messages: DataFrame, seconds: int = 5, by_topic: bool = False) -> DataFrame:
    """Word counts per interval of the message timestamp, from zero in every interval.

    Values are decoded as UTF-8; a null value gives no token, an empty one a
    single empty token. Columns: batch_start, [topic,] word, count.
    """
    keys = ("batch_start", "topic") if by_topic else ("batch_start",)
    decoded = with_batch(messages, "timestamp", seconds).select(*keys, utf8_text("value").alias("value"))
    return word_counts(decoded, keys=keys)


def line_word_counts(lines: DataFrame, ts: str, seconds: int) -> DataFrame:
    """Word counts per interval of a line timestamp: batch_start, word, count."""
    return word_counts(with_batch(lines, ts, seconds).select("batch_start", "value"), keys=("batch_start",))


def top_words_per_batch(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent non-empty words per batch: batch_start, rnk, word, count."""
    order = Window.partitionBy("batch_start").orderBy(F.desc("count"), F.asc("word"))
    return (
        counts.where(F.col("word") != "")
        .withColumn("rnk", F.row_number().over(order))
        .where(F.col("rnk") <= k)
        .select("batch_start", F.col("rnk").cast("int").alias("rnk"), "word", "count")
    )


def offset_ranges(messages: DataFrame, keys: tuple[str, ...] = ("batch_start",)) -> DataFrame:
    """Per ``keys`` and topic partition: from_offset, until_offset (exclusive), messages."""
    return messages.groupBy(*keys, *PART_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def batch_offset_ranges(messages: DataFrame, seconds: int = 5) -> DataFrame:
    """Offset ranges per timestamp interval and topic partition."""
    return offset_ranges(with_batch(messages, "timestamp", seconds))


def progress_rows(ranges: DataFrame, group_id: str) -> DataFrame:
    """Progress rows for ``group_id`` from interval ranges, batch ids in time order from 0.

    The distinct interval starts are numbered within each day and offset by the
    batches of earlier days, so no task holds the ranges of a whole day. ``ranges``
    is read twice; store it first where it is costly.
    """
    indexed = dense_index(ranges, "batch_start", "batch_id", bucket=F.date_trunc("day", F.col("batch_start")))
    return indexed.select(
        F.lit(group_id).alias("group_id"), *PART_KEY, "batch_id", "from_offset", "until_offset"
    )


def resume_positions(progress: DataFrame) -> DataFrame:
    """Where each group resumes each topic partition: the largest saved until_offset."""
    return progress.groupBy("group_id", *PART_KEY).agg(F.max("until_offset").alias("next_offset"))


def group_positions(progress: DataFrame, group_id: str, topics: list[str] | None = None) -> DataFrame:
    """topic, partition, next_offset for one group (and topics)."""
    rows = progress.where(F.col("group_id") == F.lit(group_id))
    if topics is not None:
        rows = rows.where(F.col("topic").isin(topics))
    return rows.groupBy(*PART_KEY).agg(F.max("until_offset").alias("next_offset"))


MESSAGE_COLS = ("topic", "partition", "offset", "key", "value")


def read_resumed(messages: DataFrame, positions: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of ``topics`` at or after the saved position of their partition.

    A partition without a saved position is read from its first message.
    Positions hold one row per topic partition; they are broadcast after a size
    check, and joined by shuffle beyond it.
    """
    return read_from(messages, checked_broadcast(positions), topics)


def read_from(messages: DataFrame, positions: DataFrame, topics: list[str]) -> DataFrame:
    """``read_resumed`` for positions whose size was checked before, as in every batch of a stream."""
    joined = messages.where(F.col("topic").isin(topics)).join(positions, list(PART_KEY), "left")
    keep = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return joined.where(keep).select(*MESSAGE_COLS)


def read_assigned(messages: DataFrame, assignment: DataFrame) -> DataFrame:
    """Messages of exactly the assigned (topic, partition)s, from each one's start offset."""
    joined = messages.join(checked_broadcast(assignment), list(PART_KEY), "inner")
    return joined.where(F.col("offset") >= F.col("next_offset")).select(*MESSAGE_COLS)


def log_end(messages: DataFrame) -> DataFrame:
    """The next offset to be written per topic partition: largest offset plus one."""
    return messages.groupBy(*PART_KEY).agg((F.max("offset") + 1).alias("log_end"))


def consumer_lag(progress: DataFrame, messages: DataFrame) -> DataFrame:
    """Per saved group and partition: position, log_end (null if no messages), lag."""
    positions = resume_positions(progress).withColumnRenamed("next_offset", "position")
    ends = log_end(messages)
    return positions.join(ends, list(PART_KEY), "left").select(
        "group_id", *PART_KEY, "position", "log_end", (F.col("log_end") - F.col("position")).alias("lag")
    )


def previous_in_order(
    rows: DataFrame, keys: list[str], order_cols: list[str], value: str, block: str, name: str
) -> DataFrame:
    """Adds ``name``: ``value`` of the previous row per ``keys`` in ``order_cols`` order.

    ``block`` is a column that grows with the order (for example the day of
    the first order column). The previous row is found inside the block by a
    window, and for a block's first row it is the last row of the nearest
    earlier block, so no window ever holds more than one block of one key.
    """
    inside = Window.partitionBy(*keys, block).orderBy(*order_cols)
    staged = rows.withColumn("_prev_inside", F.lag(value).over(inside))
    last = rows.groupBy(*keys, block).agg(F.max_by(value, F.struct(*order_cols)).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    prior = last.select(*keys, block, F.last("_last").over(earlier).alias("_prev_block"))
    return (
        staged.join(prior, [*keys, block])
        .withColumn(name, F.coalesce(F.col("_prev_inside"), F.col("_prev_block")))
        .drop("_prev_inside", "_prev_block")
    )


def audit_progress(progress: DataFrame) -> DataFrame:
    """Gaps and overlaps between consecutive saved ranges of each group and partition.

    Exact repeats are dropped; rows are ordered by commit time, batch id and
    range. A break is a row whose start differs from the previous row's end.
    The previous row is found per commit day, so one busy partition's history
    never has to sit in a single window.
    """
    keys = ["group_id", *PART_KEY]
    order_cols = ["committed_at", "batch_id", "from_offset", "until_offset"]
    rows = progress.select(*keys, *order_cols).distinct().withColumn("_day", F.to_date("committed_at"))
    flagged = previous_in_order(rows, keys, order_cols, "until_offset", "_day", "prev_until")
    broke = F.col("prev_until").isNotNull() & (F.col("from_offset") != F.col("prev_until"))
    first = F.min_by("from_offset", F.struct(*order_cols))
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ranges"),
        F.count_if(F.col("from_offset") == F.col("until_offset")).alias("empty_ranges"),
        F.count_if(broke).alias("breaks"),
        first.alias("first_offset"),
        F.max("until_offset").alias("position"),
    )


def relay_rows(messages: DataFrame, target_topic: str) -> DataFrame:
    """Messages readdressed to ``target_topic``, key and value byte for byte."""
    return messages.select("key", "value", F.lit(target_topic).alias("topic"))


def compact(messages: DataFrame) -> DataFrame:
    """The latest message of each key: topic, partition, key, value, offset, timestamp.

    The highest offset of a key in its topic partition wins. A null value deletes the key,
    and messages without a key are left out. The result can stand in for the messages it
    came from: compacting it together with newer messages gives the same as compacting
    all of them at once. Older messages of a key are dropped before the shuffle.
    """
    latest = F.max(F.struct("offset", "value", "timestamp"))
    keyed = messages.where(F.col("key").isNotNull()).groupBy(*PART_KEY, "key").agg(latest.alias("_m"))
    return keyed.where(F.col("_m.value").isNotNull()).select(*PART_KEY, "key", "_m.value", "_m.offset", "_m.timestamp")


def metric_readings(messages: DataFrame) -> DataFrame:
    """Messages with their ``readings``, an array of (metric, reading); null if unreadable.

    A value is one or more pairs of a name and a decimal number, with one space between
    all of them. A message without a key or value, or with a value of another form, is
    unreadable as a whole.
    """
    tokens = F.split(utf8_text("value"), " ")
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(tokens) - 1, F.lit(0)), F.lit(2)),
        lambda i: F.struct(F.get(tokens, i).alias("metric"), F.get(tokens, i + 1).alias("reading")),
    )
    is_pair = lambda p: (p["metric"] != "") & F.coalesce(p["reading"], F.lit("")).rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    readable = F.col("key").isNotNull() & F.col("value").isNotNull() & F.forall(pairs, is_pair)
    return messages.withColumn("readings", F.when(readable, pairs))


def metric_summary(readings: DataFrame) -> DataFrame:
    """Readings per host, UTC hour and metric: readings, mean, p95 and max.

    ``p95`` is the smallest reading that at least 95% of the readings do not exceed.
    ``readings`` comes from ``metric_readings``; the message key is the host.
    """
    each = readings.select(
        utf8_text("key").alias("host"), interval_start("timestamp", 3600).alias("hour"), F.inline("readings")
    ).withColumn("reading", F.col("reading").cast("double"))
    return each.groupBy("host", "hour", "metric").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("mean"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY reading)").alias("p95"), F.max("reading").alias("max"),
    )


def retried_messages(messages: DataFrame) -> DataFrame:
    """Messages repeating the key and value of the message just before them.

    A producer retry writes the same key and value again at the next offset
    of the same topic partition. Each message is joined to its predecessor by
    (topic, partition, offset - 1): an equi-join spread over all offsets, so no
    topic partition or hot key has to fit in one task. The predecessor comes as
    SHA-256 digests, so payloads move once. Null keys or values match null.
    Columns: topic, partition, offset, key, value.
    """
    digest = lambda col: F.sha2(F.col(col), 256)
    prev = messages.select(
        *PART_KEY, (F.col("offset") + 1).alias("offset"), digest("key").alias("prev_key"), digest("value").alias("prev_value")
    )
    joined = messages.select(*MESSAGE_COLS).join(prev, [*PART_KEY, "offset"])
    same = digest("key").eqNullSafe(F.col("prev_key")) & digest("value").eqNullSafe(F.col("prev_value"))
    return joined.where(same).select(*MESSAGE_COLS)


def hot_keys(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most messages in each topic: topic, rnk, key, messages.

    Keys are decoded as UTF-8 text; null keys are left out; ties go to the
    smaller key. Counts combine map-side, so a hot key moves as one row per task.
    """
    counts = (
        messages.where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    order = Window.partitionBy("topic").orderBy(F.desc("messages"), F.asc("key"))
    return (
        counts.withColumn("rnk", F.row_number().over(order))
        .where(F.col("rnk") <= k)
        .select("topic", F.col("rnk").cast("int").alias("rnk"), utf8_text("key").alias("key"), "messages")
    )


LATENESS_BLOCK = 65536


def late_messages(messages: DataFrame, block: int = LATENESS_BLOCK) -> DataFrame:
    """Messages stamped earlier than some message at a lower offset of their partition.

    Columns: topic, partition, offset, timestamp, lateness_ms (how far the
    newest earlier timestamp is ahead, whole milliseconds). The running
    maximum is computed in offset blocks: a window over each block, plus the
    maximum of all earlier blocks, so no window ever spans a whole partition.
    """
    blocked = messages.select(*PART_KEY, "offset", "timestamp", F.floor(F.col("offset") / block).alias("_block"))
    within = Window.partitionBy(*PART_KEY, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy(*PART_KEY).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_max = blocked.groupBy(*PART_KEY, "_block").agg(F.max("timestamp").alias("_block_max"))
    prior = block_max.select(*PART_KEY, "_block", F.max("_block_max").over(earlier_blocks).alias("_prior"))
    running = blocked.withColumn("_within", F.max("timestamp").over(within)).join(prior, [*PART_KEY, "_block"])
    newest_before = F.greatest(F.col("_within"), F.col("_prior"))
    micros = F.unix_micros(newest_before) - F.unix_micros(F.col("timestamp"))
    return running.where(F.col("timestamp") < newest_before).select(
        *PART_KEY, "offset", "timestamp", F.floor(micros / 1000).cast("long").alias("lateness_ms")
    )


def unsaved_partitions(progress: DataFrame, messages: DataFrame) -> DataFrame:
    """Partitions of a group's topics that hold messages but have no saved progress.

    One row per group, topic and such partition: messages, first_offset and
    log_end of the partition. A resume reads these from their beginning.
    """
    groups = progress.select("group_id", "topic").distinct()
    saved = progress.select("group_id", *PART_KEY).distinct()
    parts = messages.groupBy(*PART_KEY).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("log_end"),
    )
    return (
        groups.join(parts, "topic")
        .join(saved, ["group_id", *PART_KEY], "left_anti")
        .select("group_id", *PART_KEY, "messages", "first_offset", "log_end")
    )


def topic_health(messages: DataFrame) -> DataFrame:
    """One row per topic: messages, partitions, tombstones (null values), empty_values,
    null_keys, value_bytes (total payload) and max_value_bytes.

    A single aggregation with map-side combining; partitions are counted
    distinct per topic.
    """
    size = F.octet_length(F.col("value"))
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition").alias("partitions"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.count_if(size == 0).alias("empty_values"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("value_bytes"),
        F.max(size).cast("long").alias("max_value_bytes"),
    )
