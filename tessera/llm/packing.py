"""Packing tokenized documents into training sequences of fixed length.

Documents are cut at multiples of the sequence length, so all but their last pieces
fill a sequence alone. The rest is packed first-fit decreasing: from the longest piece
to the shortest, each goes into the first sequence with room, which a tournament tree
over the sequences' free space finds in logarithmic time. Documents are dealt into
random groups that are packed independently, since a few thousand pieces already leave
almost no gaps.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.llm.vocabulary import tokenizer_json
from tessera.llm.wordhash import TextSlice, WordMemory, text_slices
from tessera.llm.worker_memory import kept
from tessera.sources.files import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
GROUP_PIECES = 8192
# Texts without spaces have words of any length, so their ids are bounded as well as their number.
REMEMBERED_IDS = 1 << 23
SEED = 20


class FreeSpace:
    """Bins of equal capacity in a tournament tree: each node knows the most free space below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def first_fit(self, size: int) -> tuple[int, int]:
        """Puts ``size`` into the first bin with room; returns the bin and its free space before."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found, free = node - self.leaves, most[node]
        most[node] = free - size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found, free


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there. No size may exceed the capacity."""
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    space = FreeSpace(len(sizes), capacity)
    for item in np.argsort(-sizes, kind="stable").tolist():
        bins[item], free = space.first_fit(int(sizes[item]))
        offsets[item] = capacity - free
    return bins, offsets


class DocumentTokenizer:
    """Token ids of whole texts; each word between white space is tokenized once and remembered.

    This equals tokenizing the text at once for tokenizers that split at white space
    first and lower-case letter by letter, as the word-level BPE vocabulary does.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        # The tokenizer's own rule for splitting words further.
        split = json.loads(spec)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = WordMemory(self._tokenize, width=2, dtype=np.uint32)
        # Ids are kept as the bytes of 32-bit numbers, a fraction of the size of lists.
        self.pieces: dict[str, bytes] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.used = 0

    def _parts(self, word: str) -> list[str]:
        if word.isascii() and word.isprintable():
            return self.split.findall(word.lower())
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
        return [part for part, _ in parts]

    def _word_ids(self, word: str) -> bytes:
        if "<|" in word and any(token in word for token in self.special):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        out = []
        for part in self._parts(word):
            ids = self.pieces.get(part)
            if ids is None:
                ids = self.pieces[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(part)]).tobytes()
            out.append(ids)
        return b"".join(out)

    def _tokenize(self, words: list[str]) -> np.ndarray:
        """Appends the words' ids to ``ids``; returns where each word's begin and their number."""
        if not len(self.memory.hashes):
            self.used = 0
        if len(self.pieces) > self.memory.most // 4:
            self.pieces.clear()
        found = [self._word_ids(word) for word in words]
        flat = np.frombuffer(b"".join(found), dtype=np.uint32)
        sizes = np.array([len(ids) for ids in found], dtype=np.int64) // flat.itemsize
        if self.used + len(flat) > len(self.ids):
            grown = np.zeros(2 * self.used + len(flat), dtype=np.uint32)
            grown[: self.used] = self.ids[: self.used]
            self.ids = grown
        self.ids[self.used : self.used + len(flat)] = flat
        starts = self.used + np.cumsum(sizes) - sizes
        self.used += len(flat)
        return np.stack([starts, sizes], axis=1)

    def encode(self, texts: TextSlice) -> Iterator[np.ndarray]:
        """The ids of each text of the slice."""
        if self.used > REMEMBERED_IDS:
            self.memory.forget()
            self.pieces.clear()
            self.ids, self.used = self.ids[:0].copy(), 0
        places = self.memory.recall(texts).astype(np.int64)
        starts, sizes = places[:, 0], places[:, 1]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]
        bounds = np.concatenate([[0], ends])[texts.word_bounds]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield ids[a:b]


def token_pieces(docs: DataFrame, spec: str, text_col: str = "text", id_col: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """Every document's tokens and an end token, cut into pieces of at most one sequence.

    Returns a row for each piece: the id, ``start`` in the document, ``length``,
    ``ids_crc32`` of the ids as little-endian 32-bit numbers, ``doc_tokens`` of the
    whole document and, if asked for, the ``ids``. A null or empty text is one piece
    that holds the end token.
    """
    picked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    names = ["_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words it remembers serve all tasks of the stage.
        tokenizer = kept(shared.value, lambda: DocumentTokenizer(shared.value))
        end = np.array([END_OF_DOCUMENT], dtype=np.uint32)
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column(1)):
                rows, numbers, contents = [], [], []
                for ids in tokenizer.encode(texts):
                    ids = np.concatenate([ids, end]).astype("<u4")
                    for start in range(0, len(ids), SEQUENCE_TOKENS):
                        piece = ids[start : start + SEQUENCE_TOKENS]
                        rows.append(row)
                        numbers.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                        if keep_ids:
                            contents.append(piece.astype(np.int32))
                    row += 1
                columns = [batch.column(0).take(pa.array(rows, pa.int64()))]
                columns += [pa.array(column, pa.int64()) for column in zip(*numbers)]
                columns += [pa.array(contents, pa.list_(pa.int32()))] * keep_ids
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = picked.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    return picked.mapInArrow(run, schema).withColumnRenamed("_id", id_col)


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the place of each piece in a sequence.

    Pieces fill their sequence from offset 0 without gaps; what is left at its end is
    padding. Each of the random groups holds about ``GROUP_PIECES`` pieces and leaves
    one sequence partly empty.
    """
    pieces = written(pieces, "token-pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("_group", F.floor(F.rand(SEED) * groups).cast("long"))
    added = "sequence_id long, offset long"

    def place(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(group[length_col].to_numpy(), capacity)
        sequence = (group["_group"].to_numpy() << 32) + bins
        return group.drop(columns="_group").assign(sequence_id=sequence, offset=offsets)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(place, f"{fields}, {added}")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack(token_pieces(docs, tokenizer_json(folder=tokenizer_dir), keep_ids=keep_ids))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
