"""Words and letters of whole Arrow text columns as numpy arrays.

The functions work on the UTF-8 bytes of a column at once, so a task never handles one
word at a time in Python, and step through them in pieces of bounded size, so a very long
text needs no more working memory than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
ASCII_SPACES = (9, 10, 11, 12, 13, 32)

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5  # 5 modulo 8, so its powers repeat only after 2**62 steps
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values (the splitmix finaliser)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def as_text_array(column) -> pa.Array:
    """One contiguous string array with nulls read as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    return column


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its n texts in them."""
    column = as_text_array(column)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


class WordReader:
    """Splits texts into words at the given separator bytes and hashes each word.

    A-Z count as a-z; every other byte counts as it stands. Equal words get equal 64-bit
    hashes in every task and every run; different words share one with a chance of 2**-64.
    """

    def __init__(self, separators=ASCII_SPACES):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        values = mix(np.arange(1, 257, dtype=np.uint64))
        values[65:91] = values[97:123]
        values[~self.is_word] = 0
        self.values = values
        self._powers = self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            size = max(n, PIECE_BYTES + 1)
            for name, base in (("_powers", _MULTIPLIER), ("_inverse", pow(_MULTIPLIER, -1, 1 << 64))):
                steps = np.full(size, base & _MASK, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def _pieces(self, word: np.ndarray, bounds: np.ndarray):
        """Ranges of about PIECE_BYTES that end between words."""
        at, end = 0, len(word)
        while at < end:
            stop = min(at + PIECE_BYTES, end)
            if stop < end:
                gaps = np.flatnonzero(~word[at:stop])
                if len(gaps):
                    stop = at + int(gaps[-1]) + 1
                else:  # one word longer than a piece: go on to where it ends
                    next_text = int(bounds[np.searchsorted(bounds, at, "right")])
                    rest = word[stop:next_text]
                    stop = next_text if rest.all() else stop + int(rest.argmin())
            yield at, stop
            at = stop

    def read(self, column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes in order, the n + 1 bounds of the n texts among them, and each
        word's first byte (counted over the whole column)."""
        data, bounds = utf8(column)
        hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        firsts = np.unique(bounds[:-1][bounds[:-1] < bounds[1:]])
        word_all = self.is_word[data]
        for at, stop in self._pieces(word_all, bounds):
            word = word_all[at:stop]
            start = word.copy()
            start[1:] &= ~word[:-1]
            own = firsts[np.searchsorted(firsts, at) : np.searchsorted(firsts, stop)] - at
            start[own] = word[own]
            first = np.flatnonzero(start)
            if not len(first):
                continue
            self._grow(stop - at)
            weighted = self.values[data[at:stop]] * self._powers[: stop - at]
            hashes.append(mix(np.add.reduceat(weighted, first) * self._inverse[first]))
            starts.append(first + at)
        starts = np.concatenate(starts)
        return np.concatenate(hashes), np.searchsorted(starts, bounds), starts


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list column from flat values and the n + 1 bounds of its n lists."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def text_groups(column, most_bytes: int):
    """Consecutive (first, last) row ranges whose texts hold about ``most_bytes`` together."""
    _, bounds = utf8(column)
    at, n = 0, len(bounds) - 1
    while at < n:
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
        yield at, min(stop, n)
        at = min(stop, n)


def marks_per_text(column, is_mark: np.ndarray) -> np.ndarray:
    """How many bytes of each text the 256-entry table ``is_mark`` picks out."""
    data, bounds = utf8(column)
    return np.diff(np.searchsorted(np.flatnonzero(is_mark[data]), bounds))


def words_per_text(column, separators=ASCII_SPACES) -> np.ndarray:
    """How many runs of bytes other than the separators each text holds."""
    data, bounds = utf8(column)
    word = np.ones(256, bool)
    word[list(separators)] = False
    word = word[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    start[first] = word[first]
    return np.diff(np.searchsorted(np.flatnonzero(start), bounds))
