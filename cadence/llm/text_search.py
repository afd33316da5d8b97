"""Exact top-k search of documents by BM25, with score bounds that prune in every shard.

A shard is what one task reads: it builds an inverted index of its documents for the words
asked for. Rough sums for many queries at once leave out the documents that cannot be among a
query's best ``k``, and only the others are scored exactly. Document counts, term counts and the mean length come from
all documents, so scores of different shards compare and merging the shards' best is exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.text_arrays import WordReader, as_text_array, text_groups

GROUP_BYTES = 4 << 20
SHARD_ROWS = 20_000
SHARD_POSTINGS = 4_000_000
QUERY_BYTES = 32 << 20
SLOT_BITS = 20
NOT_WORD = [b for b in range(128) if not chr(b).isalnum()]
K1, B = 1.2, 0.75
# Terms that more than one in OFTEN documents hold are added by a matrix product, the most
# frequent MATRIX_TERMS at most, for QUERY_ROWS queries at once.
OFTEN, MATRIX_TERMS, QUERY_ROWS = 10, 512, 128
# First sums are in single precision; with up to MATRIX_TERMS terms they are off by less than this.
ROUGH = 1 - 5e-4


class Postings(NamedTuple):
    """One term's documents in a shard, in order, with their scores."""

    docs: np.ndarray
    scores: np.ndarray


def postings(docs: np.ndarray, scores: np.ndarray) -> Postings:
    return Postings(docs, scores)


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The positions in all ranges from ``starts`` up to ``ends``, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """An index of documents by term, and of terms by document, that answers many queries.

    A first sum finds what could be among the best. Words that many of the documents hold are
    added for ``QUERY_ROWS`` queries at once by a matrix product, the others from their lists.
    Only documents close enough to the best are then summed exactly, term by term in the order
    of the terms' numbers, so equal texts get equal scores in all shards.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, score: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((doc, term))
        self.docs, self.scores, self.n_docs = doc[order].astype(np.intp), score[order], n_docs
        held = np.bincount(term, minlength=n_terms)
        self.term_at = np.append(0, np.cumsum(held))
        often = np.flatnonzero(held * OFTEN > n_docs)
        often = often[np.argsort(-held[often], kind="stable")][:MATRIX_TERMS]
        self.column = np.full(n_terms, -1, np.int32)
        self.column[often] = np.arange(len(often))
        self.common = np.zeros((len(often), n_docs), np.float32)
        for row, t in enumerate(often.tolist()):
            a, b = self.term_at[t], self.term_at[t + 1]
            self.common[row, self.docs[a:b]] = self.scores[a:b]
        order = np.lexsort((term, doc))
        self.own_terms, self.own_scores = term[order], score[order]
        self.doc_at = np.append(0, np.cumsum(np.bincount(doc, minlength=n_docs)))
        self.asked = np.zeros(n_terms, bool)

    def search(self, queries: list[np.ndarray], leave_out: list[int], k: int, floors: np.ndarray):
        """For each query, given by its terms, the ``k`` best documents and their scores; of equal
        ones the lowest. Documents below the query's floor may be missing; floors are raised to
        the ``k``-th best score found."""
        for first in range(0, len(queries), QUERY_ROWS):
            some = queries[first : first + QUERY_ROWS]
            picked = np.zeros((len(some), len(self.common)), np.float32)
            for row, terms in enumerate(some):
                column = self.column[terms]
                picked[row, column[column >= 0]] = 1
            rough = picked @ self.common
            for row, terms in enumerate(some):
                at = first + row
                docs, scores = self._best(rough[row], terms, leave_out[at], k, float(floors[at]))
                if len(docs) == k:
                    floors[at] = max(floors[at], scores[-1])
                yield docs, scores

    def _best(self, rough: np.ndarray, terms: np.ndarray, leave_out: int, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        rare = terms[self.column[terms] < 0]
        at = _spans(self.term_at[rare], self.term_at[rare + 1])
        if len(at):
            rough += np.bincount(self.docs[at], self.scores[at], self.n_docs)
        if leave_out >= 0:
            rough[leave_out] = 0
        found = np.flatnonzero(rough >= floor * ROUGH if floor > 0 else rough > 0)
        if len(found) > k:
            near = rough[found]
            found = found[near >= np.partition(near, len(near) - k)[len(near) - k] * ROUGH]
        starts, ends = self.doc_at[found], self.doc_at[found + 1]
        at, of = _spans(starts, ends), np.repeat(np.arange(len(found)), ends - starts)
        self.asked[terms] = True
        use = self.asked[self.own_terms[at]]
        self.asked[terms] = False
        score = np.bincount(of[use], self.own_scores[at[use]], len(found))
        best = np.lexsort((found, -score))[:k]
        return found[best], score[best]


def best_documents(lists: list[Postings], k: int, leave_out: int = -1) -> list[tuple[float, int]]:
    """(score, document) of the ``k`` best by summed scores; of equal ones the lowest documents."""
    docs, scores = (np.concatenate([one[i] for one in lists]) for i in range(2))
    size = max(int(docs.max()), leave_out) + 1
    shard = Shard(np.repeat(np.arange(len(lists)), [len(one.docs) for one in lists]), docs, scores, len(lists), size)
    ((found, score),) = shard.search([np.arange(len(lists))], [leave_out], k, np.zeros(1))
    return list(zip(score.tolist(), found.tolist()))


def term_counts(reader: WordReader, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs with how often they occur, and every text's length."""
    words, bounds, _ = reader.read(texts)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    return text[first], words[first], np.diff(np.append(first, len(words))), np.diff(bounds)


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def corpus_counts(docs: DataFrame) -> tuple[int, int, np.ndarray]:
    """Documents, words, and documents per hashed term slot, over all documents."""
    slices = 64
    size = (1 << SLOT_BITS) // slices

    def count(batches):
        reader, table, sums = WordReader(NOT_WORD), np.zeros(1 << SLOT_BITS, np.int32), [0, 0]
        for batch in batches:
            texts = as_text_array(batch.column(0))
            for a, b in text_groups(texts, GROUP_BYTES):
                _, words, _, lengths = term_counts(reader, texts[a:b])
                table += np.bincount(_slots(words), minlength=len(table)).astype(np.int32)
                sums[0] += b - a
                sums[1] += int(lengths.sum())
        parts = {-1: np.array(sums, np.int64)} | {i: table[i * size : (i + 1) * size].astype(np.int64) for i in range(slices)}
        yield pa.RecordBatch.from_arrays([pa.array(list(parts)), pa.array([p.tobytes() for p in parts.values()])], ["slice", "counts"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[i] = total.get(i, 0) + np.frombuffer(part, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([p.tobytes() for p in total.values()], pa.binary())],
                                         ["slice", "counts"])

    schema = "slice long, counts binary"
    rows = {r[0]: np.frombuffer(r[1], np.int64)
            for r in docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()}
    rows_, words = rows.get(-1, np.zeros(2, np.int64)).tolist()
    return rows_, words, np.concatenate([rows.get(i, np.zeros(size, np.int64)) for i in range(slices)])


def query_terms(asking: DataFrame, slots: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each asking row's id and all its distinct terms that another text may hold."""
    shared = asking.sparkSession.sparkContext.broadcast(slots > 1)

    def pick(batches):
        reader = WordReader(NOT_WORD)
        for batch in batches:
            texts = as_text_array(batch.column(1))
            for a, b in text_groups(texts, GROUP_BYTES):
                text, words, _, _ = term_counts(reader, texts[a:b])
                use = shared.value[_slots(words)]
                text, words = text[use], words[use]
                bounds = np.searchsorted(text, np.arange(b - a + 1)).tolist()
                terms = [words[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(terms, pa.binary())], ["id", "terms"])

    rows = asking.select("id", "text").mapInArrow(pick, "id long, terms binary").collect()
    return [(r[0], np.frombuffer(r[1], np.uint64)) for r in sorted(rows)]


def documents_holding(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the sorted ``terms``."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        reader, terms = WordReader(NOT_WORD), wanted.value
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            texts = as_text_array(batch.column(0))
            for a, b in text_groups(texts, GROUP_BYTES):
                _, words, _, _ = term_counts(reader, texts[a:b])
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                total += np.bincount(at[terms[at] == words], minlength=len(terms))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    found = np.zeros(len(terms), np.int64)
    counts = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    found[counts.column("term").to_numpy()] = counts.column("docs").to_numpy()
    return found


def search_similar(docs: DataFrame, id_col: str, text_col: str, is_query: str, *, k: int = 10, terms: int | None = None) -> DataFrame:
    """For each row that the SQL condition ``is_query`` picks, the ``k`` other documents that
    match the words of its text best: ``query_id``, ``rank``, ``id_col``, ``score``.

    All distinct words of the text count, or only the ``terms`` rarest if that is given; words
    that no other document holds match nothing. Queries are handled in blocks of about
    ``QUERY_BYTES`` of text. A document that shares none of the words is not returned, so a
    query may have fewer than ``k`` answers, and one without words has none. Ties go to the
    smaller id. Rows with a null id do not take part; null texts are empty. Ids should be unique.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.expr(is_query).alias("asks")).where("id is not null")
    total, words, slots = corpus_counts(rows)
    mean = max(words / max(total, 1), 1e-9)
    asking = rows.where("asks")
    found = None
    blocks = max(1, -(-(asking.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    for block in range(blocks):
        part = asking.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        part_found = _search_block(rows, query_terms(part, slots), total, mean, k, terms)
        found = part_found if found is None else found.unionByName(part_found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found").alias(id_col), "score")


def _search_block(rows: DataFrame, queries: list[tuple[int, np.ndarray]], total: int, mean: float, k: int, terms: int | None) -> DataFrame:
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for _, t in queries)]))
    held = documents_holding(rows, known) if len(known) else np.zeros(0, np.int64)
    weight = np.log1p((total - held + 0.5) / (held + 0.5))
    number = np.empty(len(known), np.int32)  # terms are numbered from the rarest on
    number[np.argsort(-weight, kind="stable")] = np.arange(len(known))
    asked = []
    for query, own in queries:
        at = np.searchsorted(known, own)
        asked.append((query, np.sort(number[at[held[at] > 1]])[:terms]))
    plan = rows.sparkSession.sparkContext.broadcast((known, weight, number, asked))

    def search(batches):
        reader = WordReader(NOT_WORD)
        terms, weights, number, asked = plan.value
        ids, parts, rows_, held, floors = [], [], 0, 0, np.zeros(len(asked))
        for batch in batches:
            texts = as_text_array(batch.column(1))
            for a, b in text_groups(texts, GROUP_BYTES):
                text, words, times, lengths = term_counts(reader, texts[a:b])
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                    use = terms[at] == words
                    at, text, times = at[use], text[use], times[use]
                    score = weights[at] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[text] / mean))
                    parts.append((number[at], (text + rows_).astype(np.int32), score))
                    held += len(at)
                ids.append(batch.column(0)[a:b].to_numpy())
                rows_ += b - a
                if rows_ >= SHARD_ROWS or held >= SHARD_POSTINGS:
                    yield answer(ids, parts, asked, len(terms), floors)
                    ids, parts, rows_, held = [], [], 0, 0
        if rows_:
            yield answer(ids, parts, asked, len(terms), floors)

    def answer(ids, parts, asked, n_terms, floors):
        ids = np.concatenate(ids)
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids))
        ids = ids[order]
        term, doc, score = (np.concatenate([p[i] for p in parts]) for i in range(3)) if parts else (np.zeros(0, np.int64),) * 3
        shard = Shard(term, place[doc], score, n_terms, len(ids))
        queries = np.array([query for query, _ in asked], np.int64)
        at = np.minimum(np.searchsorted(ids, queries), len(ids) - 1)
        own_row = np.where(ids[at] == queries, at, -1)
        found = list(shard.search([own for _, own in asked], own_row.tolist(), k, floors))
        docs, scores = (np.concatenate([np.zeros(0, kind), *(f[i] for f in found)]) for i, kind in enumerate((np.int64, np.float64)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(queries, [len(f[0]) for f in found])), pa.array(ids[docs]), pa.array(scores)], ["query_id", "found", "score"])

    return rows.select("id", "text").mapInArrow(search, "query_id long, found long, score double")
