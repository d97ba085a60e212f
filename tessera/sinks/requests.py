"""Delivery of rows to an outside receiver in bounded requests, each row exactly once.

Spark may run a task twice, or run it again after a failure. Every attempt therefore
makes a delivery of its own, which the receiver holds back. When all tasks are done,
Spark names the one delivery of each task that counts, and the receiver accepts these
together. A failed job leaves nothing behind that a reader could see.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

REQUEST_FIELDS = [T.StructField("request_id", T.StringType()), T.StructField("position", T.IntegerType())]


class Receiver(ABC):
    """Where requests go. Tasks call ``open``; the other methods run on the driver."""

    @abstractmethod
    def open(self, delivery: str, schema: pa.Schema) -> Delivery:
        """Begins a delivery, whose requests stay out of sight until it is accepted."""

    @abstractmethod
    def accept(self, deliveries: list[str]) -> None:
        """Makes all requests of these deliveries visible at once."""

    def discard(self, deliveries: list[str]) -> None:
        """Forgets deliveries of a failed job. They may be incomplete."""


class Delivery(ABC):
    """The requests that one attempt of a task sends."""

    @abstractmethod
    def send(self, request: pa.Table) -> None:
        """Takes one request."""

    def close(self) -> None:
        """Called after the last request."""


def requests_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows in tables of exactly ``size`` rows, but for the last, which may be smaller."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        while rows + batch.num_rows >= size:
            held.append(batch.slice(0, size - rows))
            batch, rows = batch.slice(size - rows), 0
            yield pa.Table.from_batches(held)
            held = []
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


@dataclass
class _Delivered(WriterCommitMessage):
    delivery: str


class _RequestWriter(DataSourceArrowWriter):
    def __init__(self, receiver: Receiver, size: int):
        self.receiver, self.size = receiver, size

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        name, delivery = uuid.uuid4().hex, None
        for request in requests_of(iterator, self.size):
            delivery = delivery or self.receiver.open(name, request.schema)
            delivery.send(request)
        if delivery:
            delivery.close()
        return _Delivered(name if delivery else "")

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self.receiver.accept([m.delivery for m in messages if m and m.delivery])

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self.receiver.discard([m.delivery for m in messages if m and m.delivery])


def send_requests(rows: DataFrame, receiver: Receiver, size: int) -> None:
    """Sends all rows to ``receiver`` in requests of at most ``size`` rows.

    Each partition makes its own requests. The receiver travels to the tasks, so it must
    be picklable and reach its destination from any executor.
    """
    if size <= 0:
        raise ValueError("a request needs room for at least one row")

    class Requests(DataSource):
        @classmethod
        def name(cls) -> str:
            return "tessera-requests"

        def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
            return _RequestWriter(receiver, size)

    rows.sparkSession.dataSource.register(Requests)
    rows.write.format("tessera-requests").mode("append").save()


class FolderReceiver(Receiver):
    """Keeps requests as Parquet files in a shared folder: a file per delivery, a row group per request.

    ``folder`` is a path or URI that all executors reach. Accepted deliveries are listed
    in one small file for each job, so all of them become visible at the same moment.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _storage(self) -> tuple[fs.FileSystem, str]:
        if "://" in self.folder or self.folder.startswith("file:"):
            return fs.FileSystem.from_uri(self.folder)
        return fs.LocalFileSystem(), self.folder

    def open(self, delivery: str, schema: pa.Schema) -> Delivery:
        storage, folder = self._storage()
        storage.create_dir(f"{folder}/deliveries")
        return _FileDelivery(storage, f"{folder}/deliveries/{delivery}.parquet", delivery, schema)

    def accept(self, deliveries: list[str]) -> None:
        storage, folder = self._storage()
        storage.create_dir(f"{folder}/accepted")
        name = f"{folder}/accepted/{uuid.uuid4().hex}.json"
        with storage.open_output_stream(f"{name}.partial") as out:
            out.write(json.dumps(deliveries).encode())
        storage.move(f"{name}.partial", name)

    def accepted(self) -> list[str]:
        """The files of all accepted deliveries."""
        storage, folder = self._storage()
        listed = storage.get_file_info(fs.FileSelector(f"{folder}/accepted", allow_not_found=True))
        found = []
        for info in listed:
            if info.path.endswith(".json"):
                with storage.open_input_stream(info.path) as stream:
                    found += json.loads(stream.read())
        return [f"{self.folder}/deliveries/{name}.parquet" for name in found]

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All accepted rows, with their ``request_id`` and ``position`` in the request."""
        schema = T.StructType(REQUEST_FIELDS + schema.fields)
        files = self.accepted()
        return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


class _FileDelivery(Delivery):
    def __init__(self, storage: fs.FileSystem, path: str, name: str, schema: pa.Schema):
        self.name, self.count = name, 0
        fields = [pa.field("request_id", pa.string()), pa.field("position", pa.int32()), *schema]
        self.writer = pq.ParquetWriter(path, pa.schema(fields), filesystem=storage)

    def send(self, request: pa.Table) -> None:
        ids = pa.array([f"{self.name}-{self.count}"] * len(request), pa.string())
        positions = pa.array(range(1, len(request) + 1), pa.int32())
        columns = [ids, positions, *request.columns]
        self.writer.write_table(pa.table(columns, schema=self.writer.schema), row_group_size=len(request))
        self.count += 1

    def close(self) -> None:
        self.writer.close()
