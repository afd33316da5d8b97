"""Judge documents by their lines: which are prose, which are junk, and how much is left.

A linear-chain conditional random field labels every line of a text good or bad. A line is
judged by its own make-up, by that of the lines beside it, and by how labels follow each
other, so a doubtful line among junk counts as junk. Labels exist for documents only: in
training, all lines of a document carry its label. A document's score is the share of its
characters in good lines, each line counted with its probability of being good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.samples import bounded_sample, fit_on_one_task
from cadence.llm.text_arrays import WordReader, as_text_array, text_groups, utf8

GROUP_BYTES = 4 << 20
# Shares of a line's bytes by kind; a byte of a character outside ASCII counts as a letter.
KINDS = {
    "letters": [b for b in range(256) if b > 127 or chr(b).isalpha()],
    "capitals": [ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"],
    "digits": [ord(c) for c in "0123456789"],
    "symbols": [ord(c) for c in "#$%&*|@^~=+_<>{}[]\\/"],
    "cries": [ord(c) for c in "!?"],
    "points": [ord(c) for c in ".,;:'\"()-"],
}
OWN = len(KINDS) + 4
FEATURES = 3 * OWN + 3  # a line's own, those of the lines before and after, first, last, always 1

FOUND = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("bad_lines", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()), T.StructField("good", T.DoubleType())]))),
])
FOUND_ARROW = pa.struct([("score", pa.float64()), ("bad_lines", pa.list_(pa.struct(
    [("start", pa.int32()), ("stop", pa.int32()), ("good", pa.float64())])))])


def read_lines(reader: WordReader, column) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word, the n + 1 bounds of the texts among the lines, and
    each line's first and last byte (exclusive) in the column."""
    data, bounds = utf8(column)
    hashes, _, starts = reader.read(column)
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, bounds)
    line = np.searchsorted(breaks, starts, "right") - 1  # of each word
    fresh = np.flatnonzero(np.diff(line, prepend=-1))
    used = line[fresh]
    start, stop = breaks[used], breaks[np.minimum(used + 1, len(breaks) - 1)]
    size, words = (stop - start).astype(float), np.diff(np.append(fresh, len(starts))).astype(float)
    own = np.zeros((len(used), OWN), np.float32)
    for k, kind in enumerate(KINDS.values()):
        is_kind = np.zeros(256, bool)
        is_kind[kind] = True
        own[:, k] = np.diff(np.searchsorted(np.flatnonzero(is_kind[data]), np.stack([start, stop])), axis=0)[0] / size
    again = np.zeros(len(starts) + 1, np.int64)
    again[2:] = np.cumsum((hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])) if len(starts) else 0
    own[:, -4] = np.diff(again[np.append(fresh, len(starts))]) / words if len(used) else 0
    # Distinct words of a line: equal ones stand together once sorted by line and word.
    place = np.repeat(np.arange(len(used), dtype=np.uint64), words.astype(np.int64))
    keys = np.sort((place << np.uint64(32)) | (hashes >> np.uint64(32)))
    other = keys[np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))] >> np.uint64(32)
    own[:, -3] = np.bincount(other.astype(np.int64), minlength=len(used)) / words
    own[:, -2] = np.log2(1 + size) / 10
    own[:, -1] = np.minimum(size / words, 40) / 20
    text_bounds = np.searchsorted(start, bounds)
    text_bounds[-1] = len(used)
    return own, text_bounds, start, stop


def with_neighbours(own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's own features, those of the lines beside it in its text, and its place."""
    x = np.zeros((len(own), FEATURES), np.float32)
    first, last = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    x[:, :OWN], x[1:, OWN : 2 * OWN], x[:-1, 2 * OWN : 3 * OWN] = own, own[:-1], own[1:]
    x[first, OWN : 2 * OWN] = own[first]  # the line itself where there is no other
    x[last, 2 * OWN : 3 * OWN] = own[last]
    x[first, -3], x[last, -2], x[:, -1] = 1, 1, 1
    return x


def marginals(rise: np.ndarray, follow: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each line's probability of being good, and for each line but a text's
    first those of the four pairs of labels, as ``pairs[before, own, line]``.

    ``rise`` is a line's score for good over bad, ``follow`` the 2 x 2 scores of such pairs.
    With two labels a message is one number, the odds of good. All texts take each step
    together, the longest first in line, so the steps are as many as the longest text has
    lines and the work is in proportion to all lines.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    taking = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")  # texts with a line k
    first, last = bounds[:-1][order], bounds[1:][order] - 1
    (bad_bad, bad_good), (good_bad, good_good) = np.exp(follow)
    own = np.exp(np.clip(rise, -30, 30))
    forward, backward = own.copy(), np.ones(len(own))
    for k, m in enumerate(taking.tolist()):
        if k:
            at = first[:m] + k
            before = forward[at - 1]
            forward[at] *= (bad_good + good_good * before) / (bad_bad + good_bad * before)
            at = last[:m] - k
            after = own[at + 1] * backward[at + 1]
            backward[at] = (good_bad + good_good * after) / (bad_bad + bad_good * after)
    good = forward * backward
    pairs = np.zeros((2, 2, len(own)))
    before, after = forward[:-1], own[1:] * backward[1:]
    pairs[:, :, 1:] = [[np.full(len(after), bad_bad), bad_good * after], [good_bad * before, good_good * before * after]]
    pairs /= np.maximum(pairs[0, 0] + pairs[0, 1] + pairs[1, 0] + pairs[1, 1], 1e-300)
    pairs[:, :, bounds[:-1][sizes > 0]] = 0
    return good / (1 + good), pairs


def fit_field(table: pa.Table, steps: int, penalty: float) -> dict[str, np.ndarray]:
    """Weights that make the labels of all lines likeliest, by gradient ascent (Adam).

    ``table`` has a document's ``label`` and its ``lines``: ``OWN`` features each, as bytes.
    """
    lines = [np.frombuffer(x, np.float32).reshape(-1, OWN) for x in table.column("lines").to_pylist()]
    label = np.array(table.column("label").to_pylist(), int)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lines], dtype=np.int64)]).astype(np.int64)
    weights, follow = np.zeros(FEATURES), np.zeros((2, 2))
    if not len(lines) or not bounds[-1]:
        return {"weights": weights, "follow": follow, "middle": np.zeros(FEATURES), "spread": np.ones(FEATURES)}
    x = with_neighbours(np.concatenate(lines), bounds)
    middle, spread = x.mean(axis=0, dtype=float), x.std(axis=0, dtype=float) + 1e-3
    middle[-1], spread[-1] = 0, 1
    x = ((x - middle) / spread).astype(np.float32)
    sizes = np.diff(bounds)
    good = np.repeat(label, sizes)
    # Each document counts once, however many lines it has.
    share = np.repeat(1 / np.maximum(sizes, 1), sizes) / len(lines)
    seen = np.zeros((2, 2))
    for own in (0, 1):
        seen[own, own] = ((sizes - 1) / np.maximum(sizes, 1))[(label == own) & (sizes > 0)].sum() / len(lines)
    moment, square = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, steps + 1):
        p, pairs = marginals(x @ weights, follow, bounds)
        pull = np.append(((good - p) * share) @ x - penalty * weights, (seen - pairs @ share - penalty * follow).ravel())
        moment = 0.9 * moment + 0.1 * pull
        square = 0.99 * square + 0.01 * pull**2
        change = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, follow = weights + change[:-4], follow + change[-4:].reshape(2, 2)
    return {"weights": weights, "follow": follow, "middle": middle, "spread": spread}


class LineQualityModel:
    """A conditional random field over the lines of a text, learned from labelled documents."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = {k: arrays[k].astype(float) for k in ("weights", "follow", "middle", "spread")}

    @classmethod
    def fit(cls, labelled: DataFrame, key_col: str, text_col: str, label_col: str, *,
            most_rows: int = 20_000, most_bytes: int = 64 << 20, size_col: str | None = None, steps: int = 100, penalty: float = 1e-4) -> LineQualityModel:
        """Learn from about ``most_rows`` documents or ``most_bytes`` of text, whichever is
        less, chosen by a hash of their key. Only the lines' features reach the one task that
        fits. Rows with a null text or label take no part; without any, every line is good or
        bad by even chance.
        """
        def describe(texts: pa.Array) -> pa.Array:
            own, bounds, _, _ = read_lines(WordReader(), as_text_array(texts))
            return pa.array([own[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())

        rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
        sample = bounded_sample(rows, key_col, most_rows, F.col(size_col) if size_col else F.octet_length(text_col), most_bytes).select(
            F.arrow_udf(describe, T.BinaryType())(F.col(text_col)).alias("lines"), (F.col(label_col) > 0).cast("int").alias("label"))
        return cls(fit_on_one_task(sample, lambda table: fit_field(table, steps, penalty)))

    def score(self, text: Column) -> Column:
        """A struct of ``score``, the share (0 to 1) of good text, and ``bad_lines``: start and
        stop (bytes of the UTF-8 text) and the probability of being good, under one half.

        A null, empty or blank text scores 0 and has no lines.
        """
        a = self.arrays

        def scores(texts: pa.Array) -> pa.Array:
            reader, done = WordReader(), []
            texts = as_text_array(texts)
            for at, to in text_groups(texts, GROUP_BYTES):
                part = texts[at:to]
                own, bounds, start, stop = read_lines(reader, part)
                rise = ((with_neighbours(own, bounds) - a["middle"]) / a["spread"]) @ a["weights"]
                good, _ = marginals(rise, a["follow"], bounds)
                size = (stop - start).astype(float)
                whole, kept = (np.concatenate([[0.0], np.cumsum(v)]) for v in (size, size * good))
                whole, kept = np.diff(whole[bounds]), np.diff(kept[bounds])
                total = np.clip(np.divide(kept, whole, out=np.zeros(len(part)), where=whole > 0), 0.0, 1.0)
                bad = np.flatnonzero(good < 0.5)
                origin = utf8(part)[1][np.searchsorted(bounds, bad, "right") - 1]
                found = pa.StructArray.from_arrays(
                    [pa.array((start[bad] - origin).astype(np.int32)), pa.array((stop[bad] - origin).astype(np.int32)), pa.array(good[bad])],
                    ["start", "stop", "good"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, bounds).astype(np.int32)), found)
                done.append(pa.StructArray.from_arrays([pa.array(total), lists], ["score", "bad_lines"]))
            return pa.concat_arrays(done) if done else pa.array([], FOUND_ARROW)

        return F.arrow_udf(scores, FOUND)(text)
