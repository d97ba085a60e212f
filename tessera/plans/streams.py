"""Stream and consumer-progress jobs over topic messages, received lines and saved offsets.

A stream batch is the epoch-aligned interval of the message (or arrival)
timestamp, so batch answers can come from the message table directly. The jobs
whose work is the streaming itself (socket and topic word counts with their
console preview, count and relay, the exactly-once copy) run a real
checkpointed Structured Streaming query over the table's files and return what
it wrote; the live socket and Kafka forms are in ``tessera.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import journeys, trends
from tessera.operators import messages as msg
from tessera.session import ensure_checkpoint_dir, work_dir
from tessera.sinks.requests import FolderReceiver
from tessera.sources.files import read_table, table_path
from tessera.sources.streams import MESSAGE_SCHEMA, line_table_stream, message_table_stream, stream_path
from tessera.streaming import pipelines

MESSAGES = "topic_messages"
PROGRESS = "consumer_offsets"
SOCKET = "socket_lines"

MAIN_GROUP = "wordcount-main"
RELAY_GROUP = "relay-mirror"
TOPICS = ["pageviews", "audit", "metrics"]
WORD_TOPIC = "pageviews"
METRICS_TOPIC = "metrics"
MIRROR_TOPIC = "pageviews-mirror"
TOPIC_SECONDS = 5
SOCKET_SECONDS = 3


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def _progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROGRESS)


def _topic(spark: SparkSession, tables_dir: str, topics: list[str]) -> DataFrame:
    return _messages(spark, tables_dir).where(F.col("topic").isin(topics))


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_table_stream(spark, stream_path(table_path(tables_dir, MESSAGES)))


# ------------------------------------------------------------------ offsets


def stream_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second batch and topic partition: from_offset, until_offset, messages."""
    return msg.batch_offset_ranges(_topic(spark, tables_dir, TOPICS), TOPIC_SECONDS)


def stream_offset_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress rows of group wordcount-main per batch, saved after the batch results.

    The per-batch word counts are written first; the progress rows are then
    appended to the offsets table, which is read back.
    """
    root = work_dir(spark, "stream_offset_commit")
    messages = _topic(spark, tables_dir, TOPICS)
    msg.batch_word_counts(messages, TOPIC_SECONDS, by_topic=True).write.parquet(f"{root}/results")
    msg.batch_offset_ranges(messages, TOPIC_SECONDS).write.parquet(f"{root}/ranges")
    rows = msg.progress_rows(spark.read.parquet(f"{root}/ranges"), MAIN_GROUP)
    rows.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/{PROGRESS}")
    return spark.read.parquet(f"{root}/{PROGRESS}").drop("committed_at")


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each group resumes each topic partition: next_offset."""
    return msg.resume_positions(_progress(spark, tables_dir))


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages group wordcount-main reads on restart: saved positions onward, new partitions whole."""
    positions = msg.group_positions(_progress(spark, tables_dir), MAIN_GROUP, TOPICS)
    return msg.read_resumed(_messages(spark, tables_dir), positions, TOPICS)


def read_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the pageviews partitions assigned to relay-mirror, from their saved starts."""
    assignment = msg.group_positions(_progress(spark, tables_dir), RELAY_GROUP, [WORD_TOPIC])
    return msg.read_assigned(_messages(spark, tables_dir), assignment)


def resumed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over what wordcount-main reads on restart, run as a stream.

    The saved positions are loaded (checkpointed) before the stream starts.
    Each micro-batch reads from those positions, writes its counts, and then
    appends the group's new positions to its offsets table; the returned counts
    are merged over micro-batches.
    """
    root = work_dir(spark, "resumed_word_count")
    ensure_checkpoint_dir(spark)
    positions = msg.group_positions(_progress(spark, tables_dir), MAIN_GROUP, TOPICS).checkpoint(eager=True)
    stream = _message_stream(spark, tables_dir).where(F.col("topic").isin(TOPICS))
    query = pipelines.start_resumed_word_count(
        stream, positions, TOPICS, f"{root}/counts", f"{root}/{PROGRESS}", f"{root}/checkpoint", MAIN_GROUP
    )
    pipelines.run_to_end(query)
    return pipelines.read_counts(spark, f"{root}/counts", keys=())


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved group and partition: position, log_end, lag."""
    return msg.consumer_lag(_progress(spark, tables_dir), _messages(spark, tables_dir))


def offset_range_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: ranges, empty_ranges, breaks, first_offset, position."""
    return msg.audit_progress(_progress(spark, tables_dir))


# ------------------------------------------------------------------ word counts


def _topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.batch_word_counts(_topic(spark, tables_dir, [WORD_TOPIC]), TOPIC_SECONDS)


def socket_word_count(spark: SparkSession, tables_dir: str, preview_rows: int = 10) -> DataFrame:
    """Word counts per 3-second arrival batch of the socket lines, run as a stream.

    The received lines are replayed through a checkpointed stream; each
    micro-batch's counts are written and their first rows printed, and the
    written counts are returned merged per batch_start and word.
    """
    root = work_dir(spark, "socket_word_count")
    query = pipelines.start_word_count(
        line_table_stream(spark, stream_path(table_path(tables_dir, SOCKET))), f"{root}/counts", f"{root}/checkpoint",
        count=lambda b: pipelines.line_counts(b, SOCKET_SECONDS), preview_rows=preview_rows,
    )
    pipelines.run_to_end(query)
    return pipelines.read_counts(spark, f"{root}/counts")


def topic_word_count(spark: SparkSession, tables_dir: str, preview_rows: int = 10) -> DataFrame:
    """Word counts per 5-second batch of topic pageviews, run as a stream.

    The messages are replayed through a checkpointed stream from the earliest
    offset; each micro-batch's counts are written and their first rows printed.
    """
    root = work_dir(spark, "topic_word_count")
    stream = _message_stream(spark, tables_dir).where(F.col("topic") == WORD_TOPIC)
    query = pipelines.start_word_count(
        stream, f"{root}/counts", f"{root}/checkpoint",
        count=lambda b: pipelines.message_counts(b, TOPIC_SECONDS), preview_rows=preview_rows,
    )
    pipelines.run_to_end(query)
    return pipelines.read_counts(spark, f"{root}/counts")


def running_totals_to_cells(spark: SparkSession, tables_dir: str, preview_rows: int = 10) -> DataFrame:
    """Running word totals of topic pageviews as cells: row_key (the word), family, qualifier, value.

    The topic is read as a stream from the earliest offset. Every batch sends its new
    totals to the table of cells in requests of at most 1,000 and prints the first ones.
    """
    root = work_dir(spark, "running_totals_to_cells")
    stream = _message_stream(spark, tables_dir).where(F.col("topic") == WORD_TOPIC)
    store = FolderReceiver(f"{root}/cells")
    pipelines.run_to_end(pipelines.start_running_totals(stream, store, f"{root}/checkpoint", preview_rows=preview_rows))
    return pipelines.current_totals(spark, store).drop("version")


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that gained most over the last ten minutes, for every minute of the socket lines.

    A stream counts the words of every minute by arrival time; late lines add to the
    minute they belong to. Returns window_end, rnk, word, count and previous.
    """
    root = work_dir(spark, "trending_words")
    query = pipelines.start_word_count(
        line_table_stream(spark, stream_path(table_path(tables_dir, SOCKET))), f"{root}/counts", f"{root}/checkpoint",
        count=lambda b: pipelines.line_counts(b, trends.MINUTE),
    )
    pipelines.run_to_end(query)
    return trends.trending_words(pipelines.read_counts(spark, f"{root}/counts"))


def purchase_paths(spark: SparkSession, tables_dir: str, gap: int = journeys.VISIT_GAP_SECONDS) -> DataFrame:
    """Which pages users visit, in order, before each purchase in topic pageviews: path, purchases."""
    return journeys.purchase_paths(journeys.page_views(_topic(spark, tables_dir, [WORD_TOPIC])), gap)


def topic_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of all topics, one row per live key: topic, partition, key, value, offset, timestamp."""
    return msg.compact(_messages(spark, tables_dir))


def multi_topic_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second batch and topic over three topics."""
    return msg.batch_word_counts(_topic(spark, tables_dir, TOPICS), TOPIC_SECONDS, by_topic=True)


def top_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent non-empty words of each pageviews batch."""
    return msg.top_words_per_batch(_topic_counts(spark, tables_dir), 3)


def stream_console_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """Prints the first ``rows`` word counts of each batch of both streams, and returns them.

    Socket lines are counted by 3-second arrival batch and pageviews messages by 5-second
    batch. Returns source, batch_start, rnk, word and count.
    """
    root = work_dir(spark, "stream_console_preview")
    streams = {
        SOCKET: (line_table_stream(spark, stream_path(table_path(tables_dir, SOCKET))), pipelines.line_counts),
        MESSAGES: (_message_stream(spark, tables_dir).where(F.col("topic") == WORD_TOPIC), pipelines.message_counts),
    }
    printed = []
    for source, (stream, count) in streams.items():
        out = f"{root}/{source}"
        pipelines.run_to_end(pipelines.start_preview(stream, out, f"{out}-checkpoint", count, rows))
        first = pipelines.read_written(spark, out, pipelines.PREVIEW_SCHEMA)
        printed.append(first.select(F.lit(source).alias("source"), "batch_start", "rnk", "word", "count"))
    return printed[0].unionByName(printed[1])


# ------------------------------------------------------------------ relays


def stream_count_and_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams pageviews once per batch into word counts and a relay to pageviews-mirror.

    Returns the word counts per 5-second batch; the relayed messages are in the
    relay folder beside them.
    """
    root = work_dir(spark, "stream_count_and_relay")
    stream = _message_stream(spark, tables_dir).where(F.col("topic") == WORD_TOPIC)
    query = pipelines.start_count_and_relay(
        stream, f"{root}/counts", pipelines.relay_to_folder(f"{root}/relay"), f"{root}/checkpoint",
        MIRROR_TOPIC, TOPIC_SECONDS,
    )
    pipelines.run_to_end(query)
    return pipelines.read_counts(spark, f"{root}/counts")


def topic_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pageviews message forwarded to pageviews-mirror: key, value, topic."""
    root = work_dir(spark, "topic_relay")
    rows = msg.relay_rows(_topic(spark, tables_dir, [WORD_TOPIC]), MIRROR_TOPIC)
    rows.write.partitionBy("topic").parquet(root)
    relayed = T.StructType([MESSAGE_SCHEMA["key"], MESSAGE_SCHEMA["value"], MESSAGE_SCHEMA["topic"]])
    return spark.read.schema(relayed).parquet(root).select("key", "value", "topic")


def relay_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pageviews copied into a table by a checkpointed stream, once per message."""
    root = work_dir(spark, "relay_to_table")
    stream = _message_stream(spark, tables_dir).where(F.col("topic") == WORD_TOPIC)
    query = pipelines.start_relay_to_table(
        stream, f"{root}/table", f"{root}/checkpoint", progress_out=f"{root}/{PROGRESS}", group_id=RELAY_GROUP
    )
    pipelines.run_to_end(query)
    return pipelines.read_relayed(spark, f"{root}/table")


def metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly load report of topic metrics: host, hour, metric, readings, mean, p95, max.

    Messages are parsed once into a table with a folder for readable ones and one for
    rejected ones, which keep their payload.
    """
    out = work_dir(spark, "metric_summary")
    parsed = msg.metric_readings(_topic(spark, tables_dir, [METRICS_TOPIC]))
    rejected = F.col("readings").isNull()
    parsed.withColumn("rejected", rejected).write.partitionBy("rejected").parquet(out)
    schema = T.StructType([*parsed.schema.fields, T.StructField("rejected", T.BooleanType())])
    return msg.metric_summary(spark.read.schema(schema).parquet(out).where("NOT rejected"))


def retried_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that repeat the key and value of the previous offset (producer retries)."""
    return msg.retried_messages(_messages(spark, tables_dir))


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the most messages in each topic: topic, rnk, key, messages."""
    return msg.hot_keys(_messages(spark, tables_dir), 10)


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than an earlier offset of their partition, with lateness_ms."""
    return msg.late_messages(_messages(spark, tables_dir))


def unsaved_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions of each group's topics with messages but no saved progress."""
    return msg.unsaved_partitions(_progress(spark, tables_dir), _messages(spark, tables_dir))


def topic_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, partitions, tombstones, empty values, null keys and payload bytes."""
    return msg.topic_health(_messages(spark, tables_dir))


def message_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with key and value decoded to text: topic, partition, offset, key, value."""
    return msg.text_messages(_messages(spark, tables_dir))


# ------------------------------------------------------------------ DuckDB answers

_BUCKET5 = 'make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000)'
_TOPICS = "('pageviews', 'audit', 'metrics')"
_TEXT_TOKENS = (
    "CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN [''] "
    "WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END"
)

STREAM_OFFSET_RANGES_SQL = f"""
SELECT {_BUCKET5} AS batch_start, topic, "partition", min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, CAST(count(*) AS BIGINT) AS messages
FROM topic_messages WHERE topic IN {_TOPICS} GROUP BY ALL
"""

STREAM_OFFSET_COMMIT_SQL = f"""
SELECT 'wordcount-main' AS group_id, topic, "partition",
       CAST(dense_rank() OVER (ORDER BY batch_start) - 1 AS BIGINT) AS batch_id, from_offset, until_offset
FROM ({STREAM_OFFSET_RANGES_SQL})
"""

RESUME_POSITIONS_SQL = """
SELECT group_id, topic, "partition", max(until_offset) AS next_offset FROM consumer_offsets GROUP BY ALL
"""

STREAM_RESUME_SQL = f"""
WITH p AS (SELECT topic, "partition", max(until_offset) AS next_offset FROM consumer_offsets
           WHERE group_id = 'wordcount-main' GROUP BY ALL)
SELECT m.topic, m."partition", m."offset", m.key, m.value
FROM topic_messages m LEFT JOIN p ON m.topic = p.topic AND m."partition" = p."partition"
WHERE m.topic IN {_TOPICS} AND (p.next_offset IS NULL OR m."offset" >= p.next_offset)
"""

READ_FROM_OFFSETS_SQL = """
WITH p AS (SELECT topic, "partition", max(until_offset) AS next_offset FROM consumer_offsets
           WHERE group_id = 'relay-mirror' AND topic = 'pageviews' GROUP BY ALL)
SELECT m.topic, m."partition", m."offset", m.key, m.value
FROM topic_messages m JOIN p ON m.topic = p.topic AND m."partition" = p."partition"
WHERE m."offset" >= p.next_offset
"""

RESUMED_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({_TEXT_TOKENS}) AS word FROM (SELECT decode(value) AS text FROM ({STREAM_RESUME_SQL})))
GROUP BY word
"""

CONSUMER_LAG_SQL = """
WITH p AS (SELECT group_id, topic, "partition", max(until_offset) AS position FROM consumer_offsets GROUP BY ALL),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM topic_messages GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.position, e.log_end, e.log_end - p.position AS lag
FROM p LEFT JOIN e ON p.topic = e.topic AND p."partition" = e."partition"
"""

OFFSET_RANGE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", batch_id, from_offset, until_offset, committed_at
           FROM consumer_offsets),
w AS (SELECT *, lag(until_offset) OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY committed_at, batch_id, from_offset, until_offset) AS prev,
             row_number() OVER (PARTITION BY group_id, topic, "partition"
                                ORDER BY committed_at, batch_id, from_offset, until_offset) AS rn
      FROM d)
SELECT group_id, topic, "partition", CAST(count(*) AS BIGINT) AS ranges,
       CAST(count(*) FILTER (WHERE from_offset = until_offset) AS BIGINT) AS empty_ranges,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND from_offset <> prev) AS BIGINT) AS breaks,
       max(CASE WHEN rn = 1 THEN from_offset END) AS first_offset, max(until_offset) AS position
FROM w GROUP BY ALL
"""

SOCKET_WORD_COUNT_SQL = f"""
WITH l AS (SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3000000) AS batch_start,
                  value AS text FROM socket_lines)
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT batch_start, unnest({_TEXT_TOKENS}) AS word FROM l) GROUP BY ALL
"""

TOPIC_WORD_COUNT_SQL = f"""
WITH m AS (SELECT {_BUCKET5} AS batch_start, decode(value) AS text FROM topic_messages WHERE topic = 'pageviews')
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT batch_start, unnest({_TEXT_TOKENS}) AS word FROM m) GROUP BY ALL
"""

MULTI_TOPIC_WORD_COUNT_SQL = f"""
WITH m AS (SELECT {_BUCKET5} AS batch_start, topic, decode(value) AS text FROM topic_messages
           WHERE topic IN {_TOPICS})
SELECT batch_start, topic, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT batch_start, topic, unnest({_TEXT_TOKENS}) AS word FROM m) GROUP BY ALL
"""

TOP_WORDS_PER_BATCH_SQL = f"""
SELECT batch_start, CAST(row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word) AS INTEGER) AS rnk,
       word, count
FROM ({TOPIC_WORD_COUNT_SQL}) WHERE word <> '' QUALIFY rnk <= 3
"""

STREAM_COUNT_AND_RELAY_SQL = TOPIC_WORD_COUNT_SQL

TOPIC_RELAY_SQL = "SELECT key, value, 'pageviews-mirror' AS topic FROM topic_messages WHERE topic = 'pageviews'"

RELAY_TO_TABLE_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp" FROM topic_messages WHERE topic = 'pageviews'
"""

MESSAGE_PROJECTION_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value FROM topic_messages
"""

RETRIED_MESSAGES_SQL = """
SELECT m.topic, m."partition", m."offset", m.key, m.value
FROM topic_messages m JOIN topic_messages p
  ON m.topic = p.topic AND m."partition" = p."partition" AND m."offset" = p."offset" + 1
WHERE m.key IS NOT DISTINCT FROM p.key AND m.value IS NOT DISTINCT FROM p.value
"""

STREAM_CONSOLE_PREVIEW_SQL = f"""
WITH c AS (SELECT 'socket_lines' AS source, * FROM ({SOCKET_WORD_COUNT_SQL})
           UNION ALL SELECT 'topic_messages' AS source, * FROM ({TOPIC_WORD_COUNT_SQL}))
SELECT source, batch_start,
       CAST(row_number() OVER (PARTITION BY source, batch_start ORDER BY count DESC, word) AS INTEGER) AS rnk,
       word, count
FROM c QUALIFY rnk <= 10
"""

HOT_KEYS_SQL = """
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, key) AS INTEGER) AS rnk,
       decode(key) AS key, CAST(count(*) AS BIGINT) AS messages
FROM topic_messages WHERE key IS NOT NULL GROUP BY topic, key QUALIFY rnk <= 10
"""

LATE_MESSAGES_SQL = """
WITH w AS (SELECT topic, "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
           FROM topic_messages)
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor((epoch_us(newest_before) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM w WHERE "timestamp" < newest_before
"""

UNSAVED_PARTITIONS_SQL = """
WITH g AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
s AS (SELECT DISTINCT group_id, topic, "partition" FROM consumer_offsets),
m AS (SELECT topic, "partition", CAST(count(*) AS BIGINT) AS messages, min("offset") AS first_offset,
             max("offset") + 1 AS log_end FROM topic_messages GROUP BY ALL)
SELECT g.group_id, m.topic, m."partition", m.messages, m.first_offset, m.log_end
FROM g JOIN m ON g.topic = m.topic
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.group_id = g.group_id AND s.topic = m.topic AND s."partition" = m."partition")
"""

TOPIC_HEALTH_SQL = """
SELECT topic, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT "partition") AS BIGINT) AS partitions,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS tombstones,
       CAST(count(*) FILTER (WHERE octet_length(value) = 0) AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE key IS NULL) AS BIGINT) AS null_keys,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       CAST(max(octet_length(value)) AS BIGINT) AS max_value_bytes
FROM topic_messages GROUP BY topic
"""

RUNNING_TOTALS_TO_CELLS_SQL = """
SELECT word AS row_key, 'info' AS family, 'count' AS qualifier, CAST(count(*) AS VARCHAR) AS value
FROM (SELECT unnest(string_split(decode(value), ' ')) AS word FROM topic_messages
      WHERE topic = 'pageviews' AND value IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

TOPIC_COMPACTION_SQL = """
SELECT topic, "partition", key, value, "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS age
  FROM topic_messages WHERE key IS NOT NULL
) WHERE age = 1 AND value IS NOT NULL
"""

METRIC_SUMMARY_SQL = r"""
WITH m AS (SELECT decode(key) AS host, date_trunc('hour', "timestamp") AS hour, string_split(decode(value), ' ') AS t
           FROM topic_messages WHERE topic = 'metrics' AND key IS NOT NULL AND value IS NOT NULL),
p AS (SELECT host, hour, list_transform(range(1, len(t) + 1, 2), lambda i: {'metric': t[i], 'reading': t[i + 1]}) AS pairs FROM m),
r AS (SELECT host, hour, unnest(pairs) AS r FROM p
      WHERE len(list_filter(pairs, lambda x: x.metric = '' OR x.reading IS NULL
                                        OR NOT regexp_full_match(x.reading, '-?[0-9]+(\.[0-9]+)?'))) = 0),
v AS (SELECT host, hour, r.metric AS metric, CAST(r.reading AS DOUBLE) AS reading FROM r),
o AS (SELECT *, cume_dist() OVER (PARTITION BY host, hour, metric ORDER BY reading) AS share FROM v)
SELECT host, hour, metric, CAST(count(*) AS BIGINT) AS readings, avg(reading) AS mean,
       min(reading) FILTER (WHERE share >= 0.95) AS p95, max(reading) AS max
FROM o GROUP BY host, hour, metric
"""

TRENDING_WORDS_SQL = """
WITH w AS (SELECT date_trunc('minute', received_at) AS minute, unnest(string_split(value, ' ')) AS word FROM socket_lines),
c AS (SELECT minute, word, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL),
s AS (SELECT minute + to_minutes(a) AS window_end, word, CAST(sum(n) FILTER (WHERE a <= 10) AS BIGINT) AS count,
             CAST(coalesce(sum(n) FILTER (WHERE a > 10), 0) AS BIGINT) AS previous
      FROM c CROSS JOIN (SELECT unnest(range(1, 21)) AS a) GROUP BY ALL)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY count - previous DESC, word) AS INTEGER) AS rnk,
       word, count, previous
FROM s WHERE count > previous QUALIFY rnk <= 10
"""

PURCHASE_PATHS_SQL = """
WITH m AS (SELECT *, string_split(decode(value), ' ') AS t FROM topic_messages WHERE topic = 'pageviews'),
v AS (SELECT m.key, m."timestamp" AS seen, m."partition" AS part, m."offset" AS off, m.t[1] AS event, m.t[2] AS page
      FROM m LEFT JOIN m p ON p."partition" = m."partition" AND p."offset" = m."offset" - 1
                          AND p.key = m.key AND p.value = m.value
      WHERE m.key IS NOT NULL AND m.t[2] <> '' AND p."offset" IS NULL),
b AS (SELECT *, lag(seen) OVER o AS before, lag(event) OVER o AS did FROM v WINDOW o AS (PARTITION BY key ORDER BY seen, part, off)),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR seen - before >= INTERVAL 30 MINUTES OR did = 'buy' THEN 1 ELSE 0 END)
                OVER (PARTITION BY key ORDER BY seen, part, off) AS path_no FROM b),
p AS (SELECT string_agg(page, ' ' ORDER BY seen, part, off) AS path FROM s GROUP BY key, path_no HAVING bool_or(event = 'buy'))
SELECT path, CAST(count(*) AS BIGINT) AS purchases FROM p GROUP BY path
"""
