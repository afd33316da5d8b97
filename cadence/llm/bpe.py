"""Byte-level BPE: whole texts to token ids and back, by a vocabulary's merge ranks.

Each match of the split pattern (a pre-token) is encoded by itself. Its next merge comes
from a queue of one bucket per rank: a bucket holds the linked-list positions at which a
pair of that rank stands, and a bitmap of two levels over the ranks finds the lowest bucket
in use by its first set bit. Positions whose pair has changed meanwhile are skipped when they
come up. A long pre-token of n bytes takes about n steps, however long it is; the short ones
of many texts share one queue, so a step merges a pair in all pre-tokens that hold it.
"""

from __future__ import annotations

import base64
import os
import sys
import zlib
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.samples import hand_back_memory
from cadence.llm.text_arrays import as_text_array, list_array, text_groups

# The split pattern that belongs to the vocabulary files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens of LONG bytes or more have a queue of their own; a worker remembers about
# KNOWN_PIECES of the others. Texts are encoded in groups of about GROUP_BYTES.
LONG, KNOWN_PIECES, GROUP_BYTES = 100, 150_000, 1 << 20


_BIT = [1 << i for i in range(1024)]
_NO_PAIR = -1


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the pair of lowest rank merges first, the leftmost of
    equal ones before the others.

    ``used`` has a bit for every 256 ranks with a bucket in use, ``words`` the bits of those
    ranks, so two find-first-set steps give the next rank.
    """
    rank_of, n = ranks.get, len(piece)
    # Linked list of the current tokens by first byte, and the rank of each with its successor.
    after, before = list(range(1, n + 2)), list(range(-1, n + 1))
    pair = [rank_of(piece[i : i + 2], _NO_PAIR) for i in range(n - 1)] + [_NO_PAIR] * 2
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    used = 0
    waiting = [(rank, i) for i, rank in enumerate(pair) if rank >= 0]
    while True:
        for rank, i in waiting:
            if rank in buckets:
                heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                word = rank >> 8
                words[word] = words.get(word, 0) | _BIT[rank & 255]
                used |= _BIT[word]
        if not used:
            break
        word = (used & -used).bit_length() - 1
        bits = words[word]
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[word] = bits = bits & (bits - 1)
            if not bits:
                used &= used - 1
        waiting = []
        if pair[i] != rank:  # this pair has changed since
            continue
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        pair[gone] = pair[i] = _NO_PAIR
        if end < n:
            pair[i] = new = rank_of(piece[i : after[end]], _NO_PAIR)
            if new >= 0:
                waiting.append((new, i))
        if i:
            j = before[i]
            pair[j] = new = rank_of(piece[j:end], _NO_PAIR)
            if new >= 0:
                waiting.append((new, j))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class RankQueue:
    """Positions in one bucket per rank, with a two-level bitmap of the ranks in use."""

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.used = 0

    def add(self, positions: np.ndarray, rank_at: np.ndarray) -> None:
        """Put each position in the bucket of its rank."""
        buckets = self.buckets
        for rank, position in zip(rank_at[positions].tolist(), positions.tolist()):
            if rank in buckets:
                buckets[rank].append(position)
            else:
                buckets[rank] = [position]
                word = rank >> 8
                self.words[word] = self.words.get(word, 0) | _BIT[rank & 255]
                self.used |= _BIT[word]

    def lowest(self) -> int | None:
        """The lowest rank in use, by the first set bit of each level."""
        if not self.used:
            return None
        word = (self.used & -self.used).bit_length() - 1
        bits = self.words[word]
        return (word << 8) + (bits & -bits).bit_length() - 1

    def take(self, rank: int) -> list[int]:
        """Empty the bucket of a rank."""
        word = rank >> 8
        self.words[word] &= ~_BIT[rank & 255]
        if not self.words[word]:
            self.used &= ~_BIT[word]
        return self.buckets.pop(rank)


class Encoder:
    """Encodes texts with the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}
        # The id of the slots that stand between pre-tokens; no pair holds it.
        self.gap = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        merges = [(ranks[token[:cut]] * (self.gap + 1) + ranks[token[cut:]], rank)
                  for token, rank in ranks.items() for cut in range(1, len(token))
                  if token[:cut] in ranks and token[cut:] in ranks]
        self.pairs, self.pair_ranks = np.array(sorted(merges), np.int64).reshape(-1, 2).T.copy()

    def rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks at which neighbouring tokens merge; -1 for those that never do."""
        if not len(self.pairs):
            return np.full(len(left), _NO_PAIR)
        wanted = left * (self.gap + 1) + right
        at = np.minimum(self.pairs.searchsorted(wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], _NO_PAIR)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (int32, as bytes) of many short pre-tokens, which share one queue.

        Their bytes lie in one linked list with a gap around each. A step takes the bucket of
        the lowest rank and merges its leftmost pair in every pre-token; further pairs of the
        same rank in a pre-token stay in the bucket, as a merge can make a pair of lower rank.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths + 1)
        token = self.byte_ids[np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)]
        token[0] = token[ends] = self.gap
        owner = np.repeat(np.arange(len(pieces) + 1), np.concatenate([[1], lengths + 1]))
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        pair = np.append(self.rank_of_pairs(token[:-1], token[1:]), _NO_PAIR)
        queue = RankQueue()
        queue.add(np.flatnonzero(pair >= 0), pair)
        while (rank := queue.lowest()) is not None:
            at = np.array(queue.take(rank))
            at = at[pair[at] == rank]  # the others have changed since
            if len(at) > 1:
                at.sort()
                further = np.zeros(len(at), bool)
                np.equal(owner[at[1:]], owner[at[:-1]], out=further[1:])
                if further.any():
                    queue.add(at[further], pair)
                    at = at[~further]
            elif not len(at):
                continue
            gone = after[at]
            end = after[gone]
            after[at], before[end], token[at] = end, at, rank
            token[gone] = pair[gone] = _NO_PAIR
            left, right = np.concatenate([before[at], at]), np.concatenate([at, end])
            pair[left] = new = self.rank_of_pairs(token[left], token[right])
            queue.add(left[new >= 0], pair)
        kept = (token >= 0) & (token < self.gap)
        stops = np.cumsum(kept)[ends] * 4
        ids = token[kept].astype(np.int32).tobytes()
        return [ids[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]

    def piece_ids(self, pieces: list[str]) -> list[bytes]:
        """Token ids (int32, as bytes) of different pre-tokens."""
        found = list(map(self.known.get, pieces))
        short = []
        for i, ids in enumerate(found):
            if ids is None:
                data = pieces[i].encode("utf-8")
                if (rank := self.ranks.get(data)) is not None:
                    found[i] = self.known[pieces[i]] = rank.to_bytes(4, sys.byteorder)
                elif len(data) >= LONG:
                    found[i] = np.array(merge_by_rank(data, self.ranks), np.int32).tobytes()
                else:
                    short.append((i, data))
        if short:
            for (i, _), ids in zip(short, self.merge_many([data for _, data in short])):
                found[i] = self.known[pieces[i]] = ids
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of whole texts, as int32, and how many each text has."""
        split = [pa.array(self.split(text.as_py()), pa.string()) for text in texts]
        coded = pa.concat_arrays(split).dictionary_encode()
        ids = self.piece_ids(coded.dictionary.to_pylist())
        piece = coded.indices.to_numpy()
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first, sizes = (np.cumsum(size) - size)[piece], size[piece]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(first - stops[:-1], sizes) + np.arange(stops[-1])
        bounds = np.cumsum([0, *map(len, split)])
        return np.frombuffer(b"".join(ids), np.int32)[places], np.diff(stops[bounds])


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Ranks from the lines ``base64-token rank`` of a vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file.splitlines() if line)}


class Vocabulary:
    """Column functions that encode and decode with one vocabulary file.

    The file, of about a megabyte, is read once and sent to every executor.
    """

    _encoders: dict[int, Encoder] = {}
    _tokens: dict[int, list[bytes]] = {}

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as file:
            content = file.read()
        self.file, self.key = spark.sparkContext.broadcast(content), zlib.crc32(content)

    def encode(self, text: Column) -> Column:
        """Token ids of each whole text; none for a null or an empty one."""
        file, key = self.file, self.key

        def ids(texts: pa.Array) -> pa.Array:
            encoder = Vocabulary._encoders.get(key)
            if encoder is None:
                encoder = Vocabulary._encoders[key] = Encoder(read_ranks(file.value))
            texts = as_text_array(texts)
            found = [encoder.encode(texts[a:b]) for a, b in text_groups(texts, GROUP_BYTES)]
            values, sizes = ([np.concatenate(x) for x in zip(*found)] if found else (np.zeros(0, np.int32), []))
            hand_back_memory()
            return list_array(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

        # Deterministic functions are copied into every expression over their result, such as
        # ``decode``, and would run once for each.
        return F.arrow_udf(ids, T.ArrayType(T.IntegerType())).asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the tokens stand for; empty for null."""
        file, key = self.file, self.key

        def data(lists: pa.Array) -> pa.Array:
            tokens = Vocabulary._tokens.get(key)
            if tokens is None:
                ranks = read_ranks(file.value)
                tokens = [b""] * (max(ranks.values()) + 1)
                for token, rank in ranks.items():
                    tokens[rank] = token
                Vocabulary._tokens[key] = tokens
            bounds, values = lists.offsets.to_pylist(), lists.values.to_numpy(zero_copy_only=False)
            return pa.array([b"".join(map(tokens.__getitem__, values[a:b].tolist())) for a, b in zip(bounds, bounds[1:])], pa.binary())

        return F.arrow_udf(data, T.BinaryType())(ids)
