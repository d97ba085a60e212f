"""Quality rules that reject texts made of repetition.

Boilerplate, keyword lists and broken page extractions repeat themselves. For
each text the operator measures how many of its characters lie inside word
n-grams that occur more than once, for several n, and inside repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.wordhash import TextSlice, mix, text_slices
from tessera.sources.files import read_table

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_WORDS_PERCENT = 20

# Largest share of a text's word characters inside n-grams found twice or more.
# Longer repeats are rarer by chance, so they are allowed less.
MAX_REPEATED_SHARE = {5: 0.20, 7: 0.15, 10: 0.10}
MAX_REPEATED_LINE_SHARE = 0.30

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHARES = [f"repeated_share_{n}" for n in MAX_REPEATED_SHARE] + ["repeated_line_share"]


def _occurs_again(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once with the same owner, and which of them are not the first."""
    keys = mix(hashes + owners.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = True
    later[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated, later


def measure_slice(texts: TextSlice) -> dict[str, np.ndarray]:
    """The counts and shares of every text of a slice."""
    points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
    chars = points[texts.ends] - points[texts.starts]
    owner = texts.word_texts()

    def per_text(weights: np.ndarray, owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, weights=weights, minlength=len(texts)).astype(np.int64)

    out = {
        "n_words": np.diff(texts.word_bounds).astype(np.int64),
        "word_chars": per_text(chars, owner),
        "n_symbols": texts.totals(_SYMBOLS[texts.data]),
    }
    all_chars = np.maximum(out["word_chars"], 1)
    words = texts.span_hashes(texts.starts, texts.ends)
    for n in MAX_REPEATED_SHARE:
        first, grams = texts.ngrams(words, n)
        repeated, _ = _occurs_again(owner[first], grams)
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(steps, first[repeated], 1)
        np.add.at(steps, first[repeated] + n, -1)
        covered = np.cumsum(steps)[:-1] > 0
        if n == WINDOW_WORDS:
            out["n_repeat_words"] = per_text(covered, owner)
        out[f"repeated_share_{n}"] = per_text(chars * covered, owner) / all_chars

    starts, ends = texts.lines()
    first_word, past_word = np.searchsorted(texts.starts, starts), np.searchsorted(texts.starts, ends)
    filled = past_word > first_word
    starts, ends, first_word, past_word = starts[filled], ends[filled], first_word[filled], past_word[filled]
    line_owner = owner[first_word]
    _, later = _occurs_again(line_owner, texts.span_hashes(starts, ends))
    char_sums = np.concatenate([[0], np.cumsum(chars)])
    out["n_dup_lines"] = per_text(later, line_owner)
    out["repeated_line_share"] = per_text(later * (char_sums[past_word] - char_sums[first_word]), line_owner) / all_chars
    return out


def measure_repetition(docs: DataFrame, text_col: str = "text", keep: Iterable[str] = ()) -> DataFrame:
    """The repetition measures of every text, beside the columns named in ``keep``.

    Counts: n_words, word_chars (code points in words), n_symbols (any of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words inside runs of five words found twice or more).
    Shares, of the word characters: repeated_share_N inside repeated runs of N
    words, repeated_line_share inside later copies of lines. A null text counts
    as empty, and an empty text has zeros everywhere.
    """
    keep = list(keep)
    picked = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_col}`").cast("string").alias("_text"))
    kept_fields = "".join(f"{f.simpleString()}, " for f in picked.schema.fields[:-1])
    names = [f.name for f in picked.schema.fields[:-1]]
    schema = kept_fields + ", ".join([f"{c} long" for c in _COUNTS] + [f"{c} double" for c in _SHARES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure_slice(part) for part in text_slices(batch.column(len(names)))]
            if not parts:
                continue
            measured = [pa.array(np.concatenate([p[c] for p in parts])) for c in _COUNTS + _SHARES]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(names)] + measured, names + _COUNTS + _SHARES)

    return picked.mapInArrow(run, schema)


def rule_columns() -> dict[str, F.Column]:
    """``base_failed`` (too short, or too many repeated words) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_WORDS_PERCENT * F.col("n_words")
    )
    within = F.col("repeated_line_share") <= MAX_REPEATED_LINE_SHARE
    for n, most in MAX_REPEATED_SHARE.items():
        within &= F.col(f"repeated_share_{n}") <= most
    return {"base_failed": failed, "kept": ~failed & within}


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    measured = measure_repetition(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    rules = rule_columns()
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rules["base_failed"].alias("base_failed"), rules["kept"].alias("kept"), *_SHARES,
    )


def drop_repetitive(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(f"`{text_col}`").alias("_content"))
    measured = measure_repetition(rows, "_content", keep=["_row"])
    return measured.filter(rule_columns()["kept"]).select("_row.*")
