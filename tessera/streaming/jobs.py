"""Live stream jobs: a socket or Kafka source wired to the micro-batch pipelines.

These start long-running queries on processing-time triggers (3 seconds for
the socket, 5 seconds for topics). They need a reachable listener or broker and
Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.streams import socket_lines, starting_offsets_json, topic_stream
from tessera.streaming import pipelines

SOCKET_TRIGGER = {"processingTime": "3 seconds"}
TOPIC_TRIGGER = {"processingTime": "5 seconds"}


def start_socket_word_count(
    spark: SparkSession, host: str, port: int, out: str, checkpoint: str, preview_rows: int = 10
) -> StreamingQuery:
    """Word counts of socket lines per 3-second batch, previewed on the console."""
    return pipelines.start_word_count(
        socket_lines(spark, host, port), out, checkpoint,
        count=lambda b: pipelines.line_counts(b, 3), preview_rows=preview_rows, trigger=SOCKET_TRIGGER,
    )


def start_topic_word_count(
    spark: SparkSession,
    bootstrap_servers: str,
    out: str,
    checkpoint: str,
    topics: list[str],
    group_id: str,
    starting: str = "latest",
    by_topic: bool = False,
    preview_rows: int = 10,
) -> StreamingQuery:
    """Word counts per 5-second batch of subscribed topics, as one consumer group."""
    stream = topic_stream(
        spark, bootstrap_servers=bootstrap_servers, topics=topics, group_id=group_id, starting=starting
    )
    return pipelines.start_word_count(
        stream, out, checkpoint,
        count=lambda b: pipelines.message_counts(b, 5, by_topic), preview_rows=preview_rows, trigger=TOPIC_TRIGGER,
    )


def start_topic_count_and_relay(
    spark: SparkSession,
    bootstrap_servers: str,
    counts_out: str,
    checkpoint: str,
    topic: str,
    target_topic: str,
    group_id: str,
    starting: str = "latest",
) -> StreamingQuery:
    """One topic stream, per 5-second batch: word counts, and the raw messages relayed."""
    stream = topic_stream(
        spark, bootstrap_servers=bootstrap_servers, topics=[topic], group_id=group_id, starting=starting
    )
    return pipelines.start_count_and_relay(
        stream, counts_out, pipelines.relay_to_kafka(bootstrap_servers), checkpoint, target_topic, 5,
        trigger=TOPIC_TRIGGER,
    )


def resume_offsets(positions: DataFrame, partition_counts: dict[str, int]) -> str:
    """``startingOffsets`` JSON seeding a fresh checkpoint from saved positions.

    ``positions`` has topic, partition, next_offset (one row per saved topic
    partition). ``partition_counts`` gives each topic's partition count from
    the broker; partitions with no saved position start at the earliest offset
    (-2). An existing checkpoint always wins over these offsets.
    """
    saved = {(r.topic, r.partition): r.next_offset for r in positions.collect()}
    triples = [
        (topic, p, saved.get((topic, p), -2)) for topic, n in sorted(partition_counts.items()) for p in range(n)
    ]
    return starting_offsets_json(triples)


def start_console_preview(df: DataFrame, num_rows: int = 10, trigger: dict | None = None, mode: str = "update") -> StreamingQuery:
    """Print the first ``num_rows`` rows of every micro-batch result to the console.

    ``mode`` is the output mode: ``update`` for a streaming aggregation,
    ``append`` for plain rows.
    """
    writer = df.writeStream.format("console").option("numRows", num_rows).option("truncate", False).outputMode(mode)
    return writer.trigger(**(trigger or TOPIC_TRIGGER)).start()
