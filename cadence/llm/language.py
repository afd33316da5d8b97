"""Tell a text's language by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter triple is the product of its
letters' vectors, each permuted (rotated) by its place; a text is the sum of its triples; a
language's prototype is the sum of its texts, each at length 1. A text belongs to the
language whose prototype makes the smallest angle with it.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.samples import bounded_sample, fit_on_one_task, hand_back_memory
from cadence.llm.text_arrays import as_text_array, text_groups

DIMENSIONS = 1024
LETTERS = 256  # 0 stands for the gap between words; a-z have their own, other letters share the rest
GROUP_BYTES = 1 << 20
TEXTS_AT_ONCE = 512
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """For every code point its letter number, upper case as lower case; 0 if not a letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            low = ord(unicodedata.normalize("NFC", letter.lower())[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return table


class Letters:
    """The random vectors and tables that all tasks share."""

    _own: Letters | None = None

    def __init__(self):
        base = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
        self.vectors = [np.roll(base, place, axis=1) for place in (2, 1, 0)]
        self.table = letter_table()

    @classmethod
    def get(cls) -> Letters:
        cls._own = cls._own or cls()
        return cls._own

    def profiles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's vector, and whether it holds a letter."""
        strings = texts.to_pylist()
        # Every text stands between gaps, so its vector does not depend on its neighbours.
        data = np.frombuffer(("\n" + "\n\n".join(strings) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.table[data].astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(np.array([len(s) for s in strings], np.int64) + 2)])
        has = np.diff(np.searchsorted(np.flatnonzero(letters), bounds)) > 0
        # Triples with a letter in the middle: a gap counts once, at a word's start and end.
        use = np.flatnonzero(letters[1:-1] > 0)
        kinds, kind = np.unique((letters[use] << 16) | (letters[use + 1] << 8) | letters[use + 2], return_inverse=True)
        a, b, c = self.vectors
        bound = (a[kinds >> 16] * b[(kinds >> 8) & 255] * c[kinds & 255]).astype(np.float32)
        found = np.zeros((len(strings), DIMENSIONS), np.float32)
        ends = np.searchsorted(use + 1, bounds)
        for at in range(0, len(strings), TEXTS_AT_ONCE):  # so that many short texts need no large table
            to = min(at + TEXTS_AT_ONCE, len(strings))
            own = slice(ends[at], ends[to])
            text = np.repeat(np.arange(to - at), np.diff(ends[at : to + 1]))
            counts = np.bincount(text * len(kinds) + kind[own], minlength=(to - at) * len(kinds))
            found[at:to] = counts.reshape(to - at, -1).astype(np.float32) @ bound if len(kinds) else 0
        return found, has


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


class LanguageModel:
    """One prototype vector per language."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.names = arrays["names"].tobytes().decode().split("\n") if arrays["names"].size else []
        self.prototypes = arrays["prototypes"]

    @classmethod
    def fit(cls, labelled: DataFrame, key_col: str, text_col: str, lang_col: str, *, most_rows: int = 20_000,
            most_bytes: int = 64 << 20) -> LanguageModel:
        """Learn from about ``most_rows`` rows with a text and a language, or ``most_bytes`` of
        text, whichever is less, chosen by a hash of their key. Without any rows, every text is ``und``."""
        rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
        sample = bounded_sample(rows, key_col, most_rows, F.octet_length(text_col), most_bytes).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

        def fit(table: pa.Table) -> dict[str, np.ndarray]:
            lang, texts = np.array(table.column("lang").to_pylist(), object), as_text_array(table.column("text"))
            names = sorted(set(lang))
            sums = np.zeros((len(names), DIMENSIONS))
            for a, b in text_groups(texts, GROUP_BYTES):
                units = _unit(Letters.get().profiles(texts[a:b])[0])
                for i, name in enumerate(names):
                    sums[i] += units[lang[a:b] == name].sum(axis=0)
            return {"names": np.frombuffer("\n".join(names).encode(), np.uint8), "prototypes": _unit(sums).astype(np.float32)}

        return cls(fit_on_one_task(sample, fit))

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score``, the cosine with its prototype from 0 to 1.

        A null text, or one without any letter, is ``und`` with score 0. Of equal cosines
        the first language by name wins.
        """
        names, prototypes = self.names, self.prototypes

        def judge(texts: pa.Array) -> pa.Array:
            texts, langs, scores = as_text_array(texts), [], []
            for a, b in text_groups(texts, GROUP_BYTES):
                vectors, has = Letters.get().profiles(texts[a:b])
                if not names:
                    has[:] = False
                cosine = _unit(vectors) @ prototypes.T if names else np.zeros((b - a, 1))
                best = cosine.argmax(axis=1)
                langs += [names[i] if ok else UNKNOWN for i, ok in zip(best.tolist(), has.tolist())]
                scores.append(np.where(has, np.clip(cosine.max(axis=1), 0, 1), 0.0))
            hand_back_memory()
            return pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]).astype(float))], ["lang", "score"])

        kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
        return F.arrow_udf(judge, kind)(text)
