"""Score texts for toxicity and point at the sentences that cause it.

Labels exist for documents, not for sentences. A document counts as toxic if at least one of
its sentences is, so the sentences' probabilities are combined by noisy-or,
``1 - product(1 - p)``, and the weights of the words are learned through that combination
from the documents' labels alone. The learned sentence scores then locate the offence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.samples import bounded_sample, fit_on_one_task, hand_back_memory
from cadence.llm.text_arrays import WordReader, as_text_array, mix, text_groups, utf8

SLOT_BITS = 18
STEMS = (4, 6)
GROUP_BYTES = 4 << 20
FIT_BYTES = 1 << 20
# Words are runs of letters, digits and non-ASCII bytes; sentences end at . ! ? and line ends.
NOT_WORD = [b for b in range(128) if not chr(b).isalnum()]
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])

FOUND = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("sentences", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()), T.StructField("score", T.DoubleType())]))),
])


def sentences(reader: WordReader, column) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the words' features, each sentence's first feature, the n + 1 bounds of the
    texts among the sentences, and each sentence's first byte in the column.

    A word has one feature for itself and one for each of its beginnings of ``STEMS`` bytes,
    so forms of one stem learn from each other. Sentences without words are left out.
    """
    data, bounds = utf8(column)
    hashes, word_bounds, starts = reader.read(column)
    ends = np.flatnonzero(SENTENCE_END[data])
    part = np.searchsorted(ends, starts)
    text = np.searchsorted(word_bounds, np.arange(len(starts)), "right")
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    features = np.stack([hashes, *stems(reader, data, starts, bounds)], axis=1).ravel()
    slots = (features >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return slots, first * (1 + len(STEMS)), np.searchsorted(first, word_bounds), starts[first]


def stems(reader: WordReader, data: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """A hash of the first bytes of each word, for each length in ``STEMS``."""
    limit = bounds[np.searchsorted(bounds, starts, "right")] if len(starts) else starts
    total, inside, found = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool), []
    for j in range(max(STEMS)):
        at = np.minimum(starts + j, len(data) - 1)
        values = reader.values[data[at]]
        inside &= (values != 0) & (starts + j < limit)
        total = np.where(inside, total * np.uint64(0x9E3779B97F4A7C15) + values, total)
        if j + 1 in STEMS:
            found.append(mix(total + np.uint64(j + 1)))
    return found


def combine(p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Noisy-or of each text's sentence probabilities, as the log of the chance of none."""
    total = np.concatenate([[0.0], np.cumsum(np.log1p(-p))])
    return np.minimum(total[bounds[1:]] - total[bounds[:-1]], 0.0)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.clip(1.0 / (1.0 + np.exp(-np.clip(z, -30, 30))), 1e-9, 1 - 1e-9)


def chances(sums: np.ndarray, bias: float) -> np.ndarray:
    """Each sentence's probability from the sum of its weights; 0 without any weight, so that
    harmless sentences add up to nothing, however many a text has."""
    return np.where(sums > 0, _sigmoid(sums + bias), 0.0)


def evidence(held: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How surely toxic documents hold a feature more often than others do.

    Of ``held`` documents with the feature ``toxic`` are toxic, of all documents ``share``.
    By chance alone, so many or more are toxic with a probability of at most exp(-evidence).
    """
    own = toxic / np.maximum(held, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.where(toxic > 0, toxic * np.log(own / share), 0.0) + np.where(held > toxic, (held - toxic) * np.log((1 - own) / (1 - share)), 0.0)
    return np.where(own > share, found, 0.0)


def fit_weights(table: pa.Table, steps: int, penalty: float) -> dict[str, np.ndarray]:
    """Word weights and bias that make the labels of ``table`` (``text``, ``label``) likeliest.

    A feature gets a weight only if chance would hardly lead to one like it among all
    features, so a small table needs no more than a few documents with a clear offence.
    Weights are never negative: no harmless word makes up for an offence. ``penalty`` is how
    many documents must speak against a feature's first weight to move it by 1, so offences
    that stand together do not push each other out.
    """
    weights, bias = np.zeros(1 << SLOT_BITS), -6.0
    texts, reader = as_text_array(table.column("text")), WordReader(NOT_WORD)
    label = np.array(table.column("label").to_pylist(), float)
    groups = list(text_groups(texts, FIT_BYTES))
    spread, toxic = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    for a, b in groups:
        slots, first, bounds, _ = sentences(reader, texts[a:b])
        ends = np.append(first, len(slots))[bounds]
        for i, (x, y) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            held = np.unique(slots[x:y])
            spread[held] += 1
            toxic[held] += label[a + i]
    # Start from how much likelier toxic documents are to hold the feature; one that they
    # hold no more often than others do has nothing to learn.
    rate = (toxic + 0.5) / (label.sum() + 1) * (len(label) - label.sum() + 1) / (spread - toxic + 0.5)
    clear = evidence(spread, toxic, label.mean() if len(label) else 0.0) > np.log(max(np.count_nonzero(spread), 2))
    weights = np.where(clear, np.maximum(np.log(rate) - 1.0, 0.0), 0.0)
    # Only those features are kept of the texts, so the sample takes little memory.
    kept, counts, ends = [np.zeros((2, 0), np.int64)], 0, [np.zeros(1, np.int64)]
    for a, b in groups:
        slots, first, bounds, _ = sentences(reader, texts[a:b])
        use = np.flatnonzero(weights[slots] > 0)
        kept.append(np.stack([slots[use], np.searchsorted(first, use, "right") - 1 + counts]))
        ends.append(bounds[1:] + counts)
        counts += len(first)
    slots, sentence = np.concatenate(kept, axis=1)
    bounds = np.concatenate(ends)
    if not counts:
        return {"weights": weights.astype(np.float32), "bias": np.array([bias])}
    slot, slots = np.unique(slots, return_inverse=True)
    own = weights[slot]
    begun = own.copy()
    text = np.searchsorted(bounds, np.arange(counts), "right") - 1
    moment, square = np.zeros(len(own) + 1), np.zeros(len(own) + 1)
    for step in range(1, steps + 1):
        p = chances(np.bincount(sentence, own[slots], counts), bias)
        none = combine(p, bounds)
        some = np.maximum(-np.expm1(none), 1e-9)
        # d log-likelihood / d z of a sentence: p for a document of label 1, scaled by how
        # far it is explained already; -p for label 0.
        pull = np.where(label > 0, np.exp(none) / some, -1.0)[text] * p
        gradient = np.append(np.bincount(slots, pull[sentence], len(own)), pull.sum())
        gradient[:-1] -= penalty * (own - begun)
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        change = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        own, bias = np.maximum(own + change[:-1], 0.0), bias + change[-1]
    weights[slot] = own
    return {"weights": weights.astype(np.float32), "bias": np.array([bias])}


class ToxicityModel:
    """Word weights learned from labelled documents."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.weights, self.bias = arrays["weights"], float(arrays["bias"][0])

    @classmethod
    def fit(cls, labelled: DataFrame, key_col: str, text_col: str, label_col: str, *,
            most_rows: int = 20_000, most_bytes: int = 64 << 20, size_col: str | None = None, steps: int = 60, penalty: float = 1.0) -> ToxicityModel:
        """Learn from about ``most_rows`` rows or ``most_bytes`` of text, whichever is less, chosen
        by a hash of their key.

        Rows with a null text or label take no part. Without any rows, every text scores 0.
        """
        rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
        sample = bounded_sample(rows, key_col, most_rows, F.col(size_col) if size_col else F.octet_length(text_col), most_bytes).select(
            F.col(text_col).alias("text"), (F.col(label_col) > 0).cast("int").alias("label"))
        return cls(fit_on_one_task(sample, lambda table: fit_weights(table, steps, penalty)))

    def score(self, text: Column, least_score: float = 0.5) -> Column:
        """A struct of ``score`` (0 to 1) and ``sentences``: start, stop (bytes of the UTF-8
        text) and score of each sentence that scores ``least_score`` or more.

        A null, empty or wordless text scores 0 and has no sentences.
        """
        weights, bias = self.weights, self.bias

        def scores(texts: pa.Array) -> pa.Array:
            reader, done = WordReader(NOT_WORD), []
            texts = as_text_array(texts)
            for a, b in text_groups(texts, GROUP_BYTES):
                part = texts[a:b]
                slots, first, bounds, start = sentences(reader, part)
                p = chances(np.add.reduceat(weights[slots].astype(float), first), bias) if len(first) else np.zeros(0)
                total = -np.expm1(combine(p, bounds))
                hit = np.flatnonzero(p >= least_score)
                text_at = utf8(part)[1]
                text = np.searchsorted(bounds, hit, "right") - 1
                stop = np.append(start[1:], text_at[-1])[hit]
                stop = np.minimum(stop, text_at[text + 1]) - text_at[text]
                found = pa.StructArray.from_arrays(
                    [pa.array((start[hit] - text_at[text]).astype(np.int32)), pa.array(stop.astype(np.int32)), pa.array(p[hit])],
                    ["start", "stop", "score"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, bounds).astype(np.int32)), found)
                done.append(pa.StructArray.from_arrays([pa.array(total), lists], ["score", "sentences"]))
            hand_back_memory()
            return pa.concat_arrays(done) if done else pa.array([], FOUND_ARROW)

        return F.arrow_udf(scores, FOUND)(text)


FOUND_ARROW = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
    [("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())])))])
