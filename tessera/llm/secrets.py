"""Finding secrets in whole texts.

Fixed patterns catch assignments to credential names, access key ids and long
hexadecimal runs. Other values in the context of a credential name are judged by
the number of guesses a password cracker would need: the cheapest way to split the
value into dictionary words, dates, repeats, keyboard walks and spans that only
brute force finds. Expensive values are secrets; ``password: changeme`` is not.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vocabulary import ranked_words
from tessera.sources.files import read_table

KINDS = ["assign", "access", "hex", "guess"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
NAMES = r"(?:passw(?:or)?d|passphrase|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key)"
CONTEXT = re.compile(
    NAMES + r"""["']?(?:\x20*[:=]\x20*|\x20is\x20)["']?([^\s"'<>]+)""",
    re.ASCII | re.IGNORECASE,
)
# Texts without any of these hold nothing the patterns above could match.
TRIGGER = rf"""[0-9a-f]{{32}}|AKIA|[:=]|(?i:{NAMES}["']?\x20is\x20)"""

MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 8, 16, 32
# A value needs at least 10**8 guesses, out of reach of throttled guessing.
MIN_LOG_GUESSES = 8.0

_DATE = re.compile(
    r"(?:(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d)"
)
_YEAR = re.compile(r"(?:19|20)\d\d")
# Keys in the same column of these rows lie below each other, a little further right in each row.
_KEY_ROWS = ["`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./"]
_KEYS = {key: (row, column) for row, keys in enumerate(_KEY_ROWS) for column, key in enumerate(keys) if key != " "}
_STEPS = {(0, 1), (0, -1), (1, 0), (-1, 0), (1, -1), (-1, 1)}
_LONGEST_WORD = 24  # no word of the public vocabulary is longer
# Every character of a repeated unit costs a factor of 10 or more, so a value that repeats
# a longer one needs 10**8 guesses in any case.
_LONGEST_UNIT = 8


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The direction from key ``a`` to its neighbour ``b``; None if they are not neighbours."""
    if a not in _KEYS or b not in _KEYS:
        return None
    step = (_KEYS[b][0] - _KEYS[a][0], _KEYS[b][1] - _KEYS[a][1])
    return step if step in _STEPS else None


def log_guesses(value: str, words: dict[str, int]) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs.

    ``words`` maps dictionary words to their rank. The time is proportional to
    the length of the value.
    """
    folded = value.lower()
    size = len(folded)
    if len(folded) != len(value):  # a letter whose lower case is longer
        folded = value
    best = [0.0] + [math.inf] * size
    walk, heading = math.inf, None  # cheapest way to reach the last character inside a keyboard walk
    turn = math.log10(len(_STEPS))
    unit_ends = [[0] * (size + 1) for _ in range(_LONGEST_UNIT + 1)]
    for unit in range(1, _LONGEST_UNIT + 1):  # how far the text repeats itself at this distance
        ends = unit_ends[unit]
        for i in range(size - unit - 1, -1, -1):
            ends[i] = ends[i + 1] + 1 if folded[i] == folded[i + unit] else 0

    def reach(end: int, cost: float) -> None:
        if cost < best[end]:
            best[end] = cost

    def brute(char: str) -> float:
        return 1.0 if char.isdigit() else math.log10(26) if char.isalpha() else math.log10(33)

    for i in range(size):
        here = best[i]
        char = folded[i]
        reach(i + 1, here + brute(value[i]))
        step = _step(folded[i - 1], char) if i else None
        if step:  # a walk costs its first key and every change of direction
            walk = min(walk + (0.0 if step == heading else turn), best[i - 1] + math.log10(len(_KEYS)) + turn)
            reach(i + 1, walk)
        else:
            walk = math.inf
        heading = step
        for unit in range(1, _LONGEST_UNIT + 1):
            length = unit + unit_ends[unit][i]
            length -= length % unit
            if length >= max(3, 2 * unit):
                once = sum(brute(c) for c in value[i : i + unit])
                reach(i + length, here + once + math.log10(length // unit))
        if char.isdigit():
            if date := _DATE.match(folded, i):
                reach(date.end(), here + math.log10(365 * 120))
            if year := _YEAR.match(folded, i):
                reach(year.end(), here + math.log10(120))
        elif char.isalpha():
            for end in range(i + 3, min(size, i + _LONGEST_WORD) + 1):
                if rank := words.get(folded[i:end]):
                    capitals = 0.0 if value[i:end].islower() else math.log10(2)
                    reach(end, here + math.log10(rank + 1) + capitals)
    return best[size]


def find_spans(text: str, words: dict[str, int]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in order of start, then of ``KINDS``.

    Positions count code points and ends are exclusive. Within a kind, spans do
    not overlap. A ``guess`` span is a value next to a credential name that no
    ``assign`` span covers and that is expensive to guess.
    """
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    assigned = {end: start for _, start, end in spans}
    spans += [("hex", *m.span()) for m in HEX.finditer(text) if m.end() - m.start() >= MIN_HEX]
    covered = sorted((start, end) for end, start in assigned.items())
    at = 0
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        if at < len(covered) and covered[at][0] <= end:
            continue
        if log_guesses(m[1].rstrip(".,;:!?)"), words) >= MIN_LOG_GUESSES:
            spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, words: dict[str, int], text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id of every row with its ``secrets``, an array of (kind, start, end).

    A null or empty text has an empty array.
    """
    picked = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("_text"))
    entry = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            suspect = pc.match_substring_regex(texts, TRIGGER).to_pylist()
            found = [
                [dict(zip(("kind", "start", "end"), s)) for s in find_spans(texts[i].as_py(), words)] if hit else []
                for i, hit in enumerate(suspect)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(entry))], ["_id", "secrets"])

    id_type = picked.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return picked.mapInArrow(run, schema).withColumnRenamed("_id", id_col)


def _joined(spans: str) -> Column:
    return F.expr(f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))")


def document_secrets(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's secrets: counts by kind, all spans, and a digest of the pattern-based ones."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"), ranked_words(tokenizer_dir))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    by_pattern = _joined("filter(secrets, s -> s.kind != 'guess')")
    return found.select(
        "doc_id", *counts[:3], F.sha2(by_pattern, 256).alias("base_sha256"), _joined("secrets").alias("spans"), counts[3]
    )
