"""Readers: Parquet tables and text lines, a text socket, Kafka topics, and
message or line files replayed as streams."""
