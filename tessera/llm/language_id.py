"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, which a forward
pass computes without listing them; a text's is the product over its words. The piece
probabilities are fitted to labelled texts by expectation maximisation, in which each
word counts for all its segmentations in proportion to their probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vocabulary import tokenizer_file
from tessera.llm.wordhash import TextSlice, WordMemory, text_slices
from tessera.sources.files import read_table

VOCABULARY = "piece_bpe_32k.model"
# The model is fitted to about this many labelled texts of each language.
SAMPLE_TEXTS = 500
ITERATIONS = 2
SMOOTHING = 0.1
UNKNOWN_CHAR = 1e-7
UNDETERMINED = "und"

_LETTERS = regex.compile(r"\p{L}{1,64}")  # longer runs of letters are scored in parts
_START = "▁"  # marks the beginning of a word in the vocabulary


def _fold(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    return (hashes ^ chars) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)


class Pieces:
    """The vocabulary's pieces, found by a hash of their letters."""

    def __init__(self, pieces: list[str]):
        hashes = []
        for piece in pieces:
            h = np.zeros(1, dtype=np.uint64)
            for char in piece:
                h = _fold(h, np.array([ord(char)], dtype=np.uint64))
            hashes.append(h[0])
        self.longest = max(map(len, pieces), default=0)
        self.index = pd.Index(np.array(hashes, dtype=np.uint64))

    def __len__(self) -> int:
        return len(self.index)


def vocabulary_pieces(folder: str | None = None) -> Pieces:
    """The letter pieces of the public vocabulary, lower-cased."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(VOCABULARY, folder))
    names = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    letters = (n for n in names if n == _START or n.removeprefix(_START).isalpha())
    return Pieces(list(dict.fromkeys(letters)))


class Lattice(NamedTuple):
    """All places where pieces fit in some words of equal length.

    ``fits[k][i, j]`` is the piece of k + 1 characters at position j of word i;
    ``members`` says which words these are.
    """

    members: np.ndarray
    fits: list[np.ndarray]

    @property
    def length(self) -> int:
        return self.fits[0].shape[1]


def build_lattices(words: list[str], pieces: Pieces) -> Iterator[Lattice]:
    """The segmentations of ``words``, for each length of word.

    A letter outside the vocabulary is a piece by itself, numbered ``len(pieces)``;
    where no piece fits stands ``len(pieces) + 1``.
    """
    sizes = np.array([len(w) + 1 for w in words], dtype=np.int64)
    for size in np.unique(sizes):
        members = np.flatnonzero(sizes == size)
        joined = "".join(_START + words[i] for i in members).encode("utf-32-le")
        chars = np.frombuffer(joined, dtype=np.uint32).reshape(len(members), size).astype(np.uint64)
        hashes, fits = np.zeros_like(chars), []
        for length in range(1, min(pieces.longest, size) + 1):
            hashes = _fold(hashes[:, : size - length + 1], chars[:, length - 1 :])
            piece = pieces.index.get_indexer(hashes.ravel()).reshape(hashes.shape)
            fits.append(np.where(piece < 0, len(pieces) + (length > 1), piece))
        yield Lattice(members, fits)


def forward(lattice: Lattice, probs: np.ndarray) -> np.ndarray:
    """The summed probability of all segmentations up to each position of each word.

    ``probs`` holds a row for each piece and a column for each language.
    """
    reached = np.zeros((lattice.length + 1, len(lattice.members), probs.shape[1]))
    reached[0] = 1.0
    for end in range(1, lattice.length + 1):
        for length in range(1, min(end, len(lattice.fits)) + 1):
            start = end - length
            reached[end] += reached[start] * probs[lattice.fits[length - 1][:, start]]
    return reached


def expected_counts(lattice: Lattice, probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each piece is used on average, if member i occurs ``counts[i]`` times.

    ``probs`` has one column.
    """
    ahead = forward(lattice, probs)[:, :, 0]
    behind = np.zeros_like(ahead)
    behind[-1] = counts / np.maximum(ahead[-1], 1e-300)
    used = np.zeros(len(probs))
    for start in range(lattice.length - 1, -1, -1):
        for length in range(1, min(lattice.length - start, len(lattice.fits)) + 1):
            piece = lattice.fits[length - 1][:, start]
            onward = probs[piece, 0] * behind[start + length]
            behind[start] += onward
            used += np.bincount(piece, weights=ahead[start] * onward, minlength=len(used))
    return used


class Model(NamedTuple):
    """Piece probabilities: a column for each language and a row for each piece, then for unknown letters and no piece."""

    languages: list[str]
    pieces: Pieces
    probs: np.ndarray


def _normalised(counts: np.ndarray) -> np.ndarray:
    probs = counts + SMOOTHING
    probs[-2:] = 0
    probs /= probs.sum(axis=0)
    probs[-2] = UNKNOWN_CHAR
    return probs


def train(
    docs: DataFrame, pieces: Pieces, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id"
) -> Model:
    """Fits piece probabilities to about ``SAMPLE_TEXTS`` texts of each language.

    The texts are picked by a hash of their id. Rows with a null language are left
    out. Word counts are formed and used on the executors; only sums for each piece
    and language reach the driver.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).filter("lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    counts = np.zeros((len(pieces) + 2, max(1, len(languages))))
    if not languages:
        return Model(languages, pieces, _normalised(counts))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, SAMPLE_TEXTS / sizes[lang])])
    picked = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,64})"), 1)
    words = picked.select("lang", F.explode(letters).alias("word")).groupBy("lang", "word").count().cache()
    index = {lang: i for i, lang in enumerate(languages)}

    def counted(probs: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(counts.shape)
            for batch in batches:
                table = batch.to_pandas()
                for lang, rows in table.groupby("lang"):
                    column, times = index[lang], rows["count"].to_numpy(dtype=float)
                    for lattice in build_lattices(rows["word"].to_list(), pieces):
                        own = times[lattice.members]
                        if probs is not None:
                            sums[:, column] += expected_counts(lattice, probs[:, [column]], own)
                            continue
                        for fit in lattice.fits:  # at first, every place where a piece fits counts alike
                            weights = np.repeat(own, fit.shape[1])
                            sums[:, column] += np.bincount(fit.ravel(), weights=weights, minlength=len(sums))
            piece, lang = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(sums[piece, lang])], ["piece", "lang", "n"])

        return run

    probs = None
    for _ in range(ITERATIONS + 1):
        summed = words.mapInArrow(counted(probs), "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n"))
        counts = np.zeros_like(counts)
        for piece, lang, n in summed.collect():
            counts[piece, lang] = n
        probs = _normalised(counts)
    words.unpersist()
    return Model(languages, pieces, probs)


class Scorer:
    """Predicts languages; words between white space are scored once and remembered."""

    def __init__(self, model: Model):
        self.model = model
        self.memory = WordMemory(self._score, width=model.probs.shape[1] + 1)

    def _score(self, chunks: list[str]) -> np.ndarray:
        """For each chunk, its log-probability in each language and its number of letter runs."""
        runs = [_LETTERS.findall(chunk.lower()) for chunk in chunks]
        words = [word for own in runs for word in own]
        logs = np.zeros((len(words) + 1, self.model.probs.shape[1] + 1))
        for lattice in build_lattices(words, self.model.pieces):
            logs[lattice.members, :-1] = np.log(np.maximum(forward(lattice, self.model.probs)[-1], 1e-300))
        logs[:-1, -1] = 1.0
        sums = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs[:-1], axis=0)])
        bounds = np.cumsum([0] + [len(own) for own in runs])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def predict(self, texts: TextSlice) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its probability among the languages."""
        totals = texts.word_sums(self.memory.recall(texts))
        logs = totals[:, :-1] - totals[:, :-1].max(axis=1, keepdims=True)
        odds = np.exp(logs)
        has_letters = totals[:, -1] > 0.5
        if not self.model.languages:
            has_letters[:] = False
        best = odds.argmax(axis=1)
        names = [self.model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letters)]
        return names, np.where(has_letters, odds.max(axis=1) / odds.sum(axis=1), 0.0)


def identify(docs: DataFrame, model: Model, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The language of every row's whole text: ``id_col``, ``lang_pred`` and ``score``.

    A null text or one without letters is ``und`` with score 0.
    """
    picked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for texts in text_slices(batch.column(1)):
                langs, probs = scorer.predict(texts)
                names += langs
                scores.append(probs)
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "lang_pred", "score"])

    id_type = picked.schema["_id"].dataType.simpleString()
    return picked.mapInArrow(run, f"_id {id_type}, lang_pred string, score double").withColumnRenamed("_id", id_col)


def document_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The predicted language of every document; a fifth of them, by id, is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0)) == 0
    model = train(docs.filter(~held_out), vocabulary_pieces(tokenizer_dir))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
