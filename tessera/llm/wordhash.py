"""Words, lines and n-grams of whole texts as numpy arrays.

Arrow string columns are cut into slices of about a megabyte. Within a slice all
texts are handled at once over one byte buffer, so memory stays bounded (a longer
text forms a slice of its own) and no Python code runs per word.

Words are runs of bytes other than space and the ASCII controls 9 to 13. Strings
are compared by a 64-bit polynomial hash over their bytes, finished by a mixer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tessera.llm.worker_memory import enter_stage

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 .. at least ``size`` - 1, modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if len(table) <= SLICE_BYTES + 1:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class TextSlice:
    """Some consecutive texts: ``data`` is their bytes, ``offsets`` their bounds.

    ``recode`` maps each byte to the one that takes its place before words are found.
    ``starts`` and ``ends`` bound each word in bytes and ``word_bounds`` bounds
    each text's words, so text i has words word_bounds[i] .. word_bounds[i + 1].
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, recode: np.ndarray | None = None):
        if lower:
            recode = _LOWER
        self.data = data if recode is None else recode[data]
        self.offsets = offsets
        size = len(data)
        space = _SPACE[self.data]
        cut = np.zeros(size + 1, dtype=bool)  # texts meet here, so words end and start
        cut[offsets] = True
        before, behind = cut[:-1].copy(), cut[1:].copy()
        before[1:] |= space[:-1]
        behind[:-1] |= space[1:]
        self.starts = np.flatnonzero(~space & before)
        self.ends = np.flatnonzero(~space & behind) + 1
        self.word_bounds = np.searchsorted(self.starts, offsets)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span, the same wherever the span lies."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            digits = self.data.astype(np.uint64)
            digits += np.uint64(1)
            digits *= _power_table(_BASE, len(self.data) + 1)[: len(self.data)]
            np.cumsum(digits, out=self._sums[1:])
        shift = _power_table(_BASE_INVERSE, len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * shift[starts])

    def word_texts(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    def ngrams(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that lies in one text."""
        texts = self.word_texts()
        count = max(0, len(words) - n + 1)
        first = np.flatnonzero(texts[:count] == texts[n - 1 : n - 1 + count])
        grams = np.zeros(len(first), dtype=np.uint64)
        for k in range(n):
            grams = grams * np.uint64(_BASE) + words[first + k]
        return first, mix(grams)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte bounds of all lines, cut at line feeds; an empty text has one empty line."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], feeds + 1]))
        ends = np.sort(np.concatenate([feeds, self.offsets[1:]]))
        return starts, ends

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """The sum of ``per_byte`` over each text."""
        sums = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return np.diff(sums[self.offsets])

    def word_sums(self, per_word: np.ndarray) -> np.ndarray:
        """The sum of the rows of ``per_word`` over each text."""
        sums = np.zeros((len(self), per_word.shape[1]))
        filled = np.diff(self.word_bounds) > 0
        if filled.any():
            sums[filled] = np.add.reduceat(per_word, self.word_bounds[:-1][filled])
        return sums

    def words_at(self, indices: np.ndarray) -> list[str]:
        """The given words as strings."""
        content = self.data.tobytes()
        bounds = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [content[a:b].decode("utf-8", "replace") for a, b in bounds]


class WordMemory:
    """Values of words that cost much to compute and recur in other texts.

    ``compute`` gives an array with a row for each of a list of words. About a
    million words are remembered, then all are forgotten, so memory stays bounded.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, dtype=np.float64, most: int = 1 << 20):
        self.compute, self.most = compute, most
        # Hashes in order and the row of ``values`` for each, a tenth of the size of a dict.
        self.hashes, self.rows = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.values = np.zeros((0, width), dtype=dtype)

    def forget(self) -> None:
        """Makes room for other words."""
        self.hashes, self.rows = self.hashes[:0].copy(), self.rows[:0].copy()

    def places_of(self, texts: TextSlice) -> np.ndarray:
        """The row of ``values`` for each word of the slice."""
        if len(self.hashes) > self.most:
            self.forget()
        hashes, first, inverse = np.unique(
            texts.span_hashes(texts.starts, texts.ends), return_index=True, return_inverse=True
        )
        at, used = np.searchsorted(self.hashes, hashes), len(self.hashes)
        known = at < used
        known[known] = self.hashes[at[known]] == hashes[known]
        found, new = np.zeros(len(hashes), dtype=np.int64), np.flatnonzero(~known)
        found[known] = self.rows[at[known]]
        if len(new):
            values = self.compute(texts.words_at(first[new]))
            if used + len(new) > len(self.values):
                grown = np.zeros((max(2 * len(self.values), used + len(new)), self.values.shape[1]), self.values.dtype)
                grown[:used] = self.values[:used]
                self.values = grown
            self.values[used : used + len(new)] = values
            found[new] = np.arange(used, used + len(new))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.rows = np.insert(self.rows, at[new], found[new])
        return found[inverse]

    def recall(self, texts: TextSlice) -> np.ndarray:
        """The values of all words of the slice, in order."""
        places = self.places_of(texts)  # this may replace the table
        return self.values[places]


def text_slices(texts: pa.Array, lower: bool = False, recode: np.ndarray | None = None) -> Iterator[TextSlice]:
    """Slices that cover every text in order; a null counts as an empty text."""
    enter_stage()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset :]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield TextSlice(content[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], lower, recode)
        row = end
