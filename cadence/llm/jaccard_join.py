"""Exact Jaccard self-join of documents on word n-grams, and its connected groups.

Two documents link when the sets of their word n-grams (shingles) share at least
``percent`` of their union. The join is exact:

1. **Candidates.** Every set's shingles are put in one order, rarest first, by a fixed-size
   table of hashed shingle counts. Two sets that link must share one of their first
   ``n - ceil(n * percent / 100) + 1`` shingles, and their sizes must lie in the same or in
   neighbouring size bands. Passages that many documents share come last in that order and
   so bring no unrelated documents together.
2. **Tiles.** Documents that meet on a shingle form tiles of one size band. In a tile each
   set carries a hashed bitmap in which every shingle flips one bit: sets that differ in
   ``d`` shingles differ in at most ``d`` bits, so a bit count bounds the overlap from
   above. Only pairs that pass that bound get an exact intersection of their sorted arrays.
3. **Groups.** Every member of a tile is first compared with the tile's first document and
   with the one before it in size.
   Tiles whose members are then still in different groups are compared in full, except for
   pairs already connected. A group of thousands of copies thus costs a comparison each,
   not one for every pair, and no link between different groups is lost.

Texts that give equal sets are told apart no further: one of them stands for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.samples import hand_back_memory
from cadence.llm.shared_tables import sent_if_small, stored
from cadence.llm.text_arrays import WordReader, as_text_array, mix, text_groups

GROUP_BYTES = 1 << 20
COUNT_BITS = 20
COUNT_SLICES = 64
TILE_ROWS = 500
TASK_ROWS = 2000

_K = mix(np.arange(101, 201, dtype=np.uint64)) | np.uint64(1)


# ---------------------------------------------------------------- sets of one task


def shingle_sets(reader: WordReader, column, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, sorted, one text after the other, with bounds.

    A text of fewer than ``width`` words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, bounds, _ = reader.read(column)
    counts = np.diff(bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(counts)), made)
    first = np.arange(ends[-1]) - ends[text] + bounds[text]
    length = np.minimum(counts, width)[text]
    total = _K[length]
    for j in range(width):
        use = length > j
        total[use] += words[first[use] + j] * _K[20 + j]
    values = mix(total)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return values[fresh], kept[ends]


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set: equal for equal sets, 0 for an empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ _K[50]), dtype=np.uint64)])
    size = np.diff(bounds).astype(np.uint64)
    ids = mix(total[bounds[1:]] - total[bounds[:-1]] + size * _K[51]) | np.uint64(1)
    return np.where(size > 0, ids, np.uint64(0)).view(np.int64)


def least_overlap(a, b, percent: int):
    """The smallest intersection with which sets of ``a`` and ``b`` shingles link."""
    return -(-percent * (a + b) // (100 + percent))


def band_edges(percent: int, most: int = 1 << 40) -> np.ndarray:
    """Lower ends of size bands: sizes that can link are in one band or in neighbours."""
    edges = [1]
    while edges[-1] < most:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges, np.int64)


def signature(values: np.ndarray) -> bytes:
    """A bitmap with at least a bit per shingle (a power of two); each shingle flips one bit."""
    bits = 64
    while bits < len(values):
        bits *= 2
    flips = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def folded(mark: bytes, length: int) -> np.ndarray:
    """The same set's bitmap at a smaller length: halves laid over each other."""
    return np.bitwise_xor.reduce(np.frombuffer(mark, np.uint64).reshape(-1, length // 8), axis=0)


def may_link(mark: bytes, size: int, marks: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``marks`` may belong to sets that link with the set of ``mark``.

    Sets that differ in d shingles differ in at most d bits, so the sizes less the differing
    bits bound twice the overlap.
    """
    length = min(len(mark), min(map(len, marks)))
    apart = np.bitwise_count(np.stack([folded(m, length) for m in marks]) ^ folded(mark, length)).sum(axis=1).astype(np.int64)
    bound = np.minimum((size + sizes - apart) // 2, np.minimum(size, sizes))
    return bound >= least_overlap(size, sizes, percent)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays of distinct values."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def tile_links(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the tile's groups as far as any links between its sets do.

    ``groups`` says which sets are connected already; pairs within a group are skipped.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    marks = [signature(s) for s in sets]
    groups, links = groups.copy(), []
    for i in range(len(sets) - 1):
        others = np.flatnonzero(groups[i + 1 :] != groups[i]) + i + 1
        if not len(others):
            continue
        fit = others[may_link(marks[i], sizes[i], [marks[j] for j in others.tolist()], sizes[others], percent)]
        for j in fit.tolist():
            if groups[i] != groups[j] and overlap(sets[i], sets[j]) >= least_overlap(sizes[i], sizes[j], percent):
                links.append((int(ids[i]), int(ids[j])))
                groups[groups == groups[j]] = groups[i]
    return links


def tile_survivors(groups: np.ndarray, marks: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a tile may link with a set of another group, by their bitmaps."""
    alive, length = np.zeros(len(marks), bool), min(map(len, marks))
    table = np.stack([folded(m, length) for m in marks])
    for i in range(len(marks) - 1):
        apart = np.bitwise_count(table[i + 1 :] ^ table[i]).sum(axis=1).astype(np.int64)
        bound = np.minimum((sizes[i] + sizes[i + 1 :] - apart) // 2, np.minimum(sizes[i], sizes[i + 1 :]))
        fit = (bound >= least_overlap(sizes[i], sizes[i + 1 :], percent)) & (groups[i + 1 :] != groups[i])
        alive[i + 1 :] |= fit
        alive[i] |= fit.any()
    return alive


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)])) if len(values) else []


# ---------------------------------------------------------------- steps


def describe(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``n`` (shingles), ``set_id`` and ``mark`` (bitmap signature) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            texts = as_text_array(batch.column(1))
            for a, b in text_groups(texts, GROUP_BYTES):
                values, bounds = shingle_sets(reader, texts[a:b], width)
                marks = [signature(values[i:j]) for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(np.diff(bounds)), pa.array(set_ids(values, bounds)), pa.array(marks, pa.binary())],
                    ["id", "n", "set_id", "mark"])
        hand_back_memory()

    return docs.mapInArrow(run, "id long, n long, set_id long, mark binary")


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents' shingles fall on each of 2**COUNT_BITS hashed slots.

    Counted over every document. The table has one size whatever the input.
    """
    per_slice = (1 << COUNT_BITS) // COUNT_SLICES

    def count(batches):
        reader, table = WordReader(), np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            texts = as_text_array(batch.column(0))
            for a, b in text_groups(texts, GROUP_BYTES):
                values, _ = shingle_sets(reader, texts[a:b], width)
                table += np.bincount((values >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(table))
        yield packed({k: table[k * per_slice : (k + 1) * per_slice] for k in range(COUNT_SLICES)})
        del table
        hand_back_memory()

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(part, np.int64)
        yield packed(sums)

    def packed(parts):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())],
            ["slice", "counts"])

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    table = np.zeros(1 << COUNT_BITS, np.int64)
    for k, part in rows:
        table[k * per_slice : (k + 1) * per_slice] = np.frombuffer(part, np.int64)
    return table


def leading_shingles(docs: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``key``, ``n`` and ``set_id``: the rarest shingles of each set, one of which it must
    share with any set it links to."""
    ranks = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << 23) - 1).astype(np.uint32))

    def run(batches):
        reader, order = WordReader(), ranks.value
        for batch in batches:
            texts = as_text_array(batch.column(0))
            seen = np.zeros(0, np.int64)
            for a, b in text_groups(texts, GROUP_BYTES):
                values, bounds = shingle_sets(reader, texts[a:b], width)
                ids, sizes = set_ids(values, bounds), np.diff(bounds)
                rank = order[(values >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64)
                keys = (rank << np.uint64(40)) | (values & np.uint64((1 << 40) - 1))
                own, at = np.unique(ids, return_index=True)
                at = at[(own != 0) & ~np.isin(own, seen)]  # equal texts of a batch go once
                seen = np.union1d(seen, own)
                taken = sizes[at] + percent * sizes[at] // -100 + 1
                parts = [np.partition(keys[bounds[i] : bounds[i + 1]], k - 1)[:k]
                         for i, k in zip(at.tolist(), taken.tolist())]
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(parts).view(np.int64)),
                         pa.array(np.repeat(sizes[at], taken)), pa.array(np.repeat(ids[at], taken))],
                        ["key", "n", "set_id"])
        hand_back_memory()

    return docs.select("text").mapInArrow(run, "key long, n long, set_id long")


def meetings(leading: DataFrame, percent: int) -> DataFrame:
    """What sets that share a leading shingle give.

    ``kind`` 0: sets ``a`` and ``b`` are to be compared: ``a`` is the first of ``b``'s tile
    (the sets with one shingle and one size band) or of the neighbouring tile, or the set
    next to ``b`` in size. ``kind`` 1:
    set ``b`` of size band ``band`` is in meeting ``a``, which may hold more links than
    those comparisons show. Rows come sorted, and the task remembers only the last tile,
    however many sets share a shingle.
    """
    edges = band_edges(percent)

    def run(batches):
        last = None  # key, band and first set of the tile that the last batch ended in
        for batch in batches:
            key, n, ids = (batch.column(i).to_numpy() for i in range(3))
            if not len(key):
                continue
            fresh = np.ones(len(key), bool)
            fresh[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
            key, n, ids = key[fresh], n[fresh], ids[fresh]
            band = np.searchsorted(edges, n, "right")
            carried = last is not None and last[0] == key[0]
            if carried:
                key, band, ids = (np.concatenate([[x], y]) for x, y in zip(last, (key, band, ids)))
            new_run = np.ones(len(key), bool)
            new_run[1:] = key[1:] != key[:-1]
            new_tile = new_run.copy()
            new_tile[1:] |= band[1:] != band[:-1]
            run_at, tile_at = np.cumsum(new_run) - 1, np.cumsum(new_tile) - 1
            tile_first = np.flatnonzero(new_tile)
            leader = ids[tile_first][tile_at]
            before = np.maximum(tile_at - 1, 0)  # the tile before, if it is a neighbour in the same meeting
            near = new_tile & ~new_run & (band[tile_first[before]] == band - 1)
            a = np.where(near, ids[tile_first[before]], leader)
            compare = (near | ~new_tile) & (a != ids)
            size = np.bincount(run_at)[run_at]
            mark = np.add.reduceat(mix(ids.view(np.uint64)), np.flatnonzero(new_run))[run_at].view(np.int64)
            open_run = (run_at == run_at[-1]) | (carried & (run_at == 0))
            mark = np.where(open_run, mix(key.view(np.uint64)).view(np.int64), mark)
            more = (size > 2) | (open_run & (size > 1))
            last = (key[-1], band[-1], leader[-1])
            # Copies mostly differ little in size, so neighbours in order of size are compared too.
            close = np.flatnonzero(~new_run[1:] & (band[1:] - band[:-1] < 2) & (ids[1:] != ids[:-1])) + 1
            rows = np.concatenate([
                np.stack([np.zeros(compare.sum(), np.int64), a[compare], ids[compare], np.zeros(compare.sum(), np.int64)], 1),
                np.stack([np.zeros(len(close), np.int64), ids[close - 1], ids[close], np.zeros(len(close), np.int64)], 1),
                np.stack([np.ones(more.sum(), np.int64), mark[more], ids[more], band[more]], 1)])
            if len(rows):
                rows = np.unique(rows, axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(rows[:, i].copy()) for i in range(4)], ["kind", "a", "b", "band"])
        hand_back_memory()

    ordered = leading.repartition("key").sortWithinPartitions("key", "n", "set_id")
    return ordered.mapInArrow(run, "kind long, a long, b long, band long").distinct()


def passing_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets ``a``, ``b`` whose bitmaps leave room for a link."""

    def run(batches):
        for batch in batches:
            a, b, n_a, n_b, mark_a, mark_b = (batch.column(i).to_pylist() for i in range(6))
            fit = [bool(may_link(x, n, [y], np.array([m]), percent)[0]) for x, y, n, m in zip(mark_a, mark_b, n_a, n_b)]
            fit = pa.array(fit, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(fit), batch.column(1).filter(fit)], ["a", "b"])

    one, other = (sets.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("mark").alias(f"mark_{c}")) for c in "ab")
    return pairs.join(other, "b").join(one, "a").select("a", "b", "n_a", "n_b", "mark_a", "mark_b").mapInArrow(run, "a long, b long")


def by_task(members: DataFrame, rows: int) -> DataFrame:
    """``members`` with ``task``: whole tiles together, about ``TASK_ROWS`` rows in each task."""
    return members.withColumn("task", F.pmod(F.xxhash64(F.lit("task"), "tile"), F.lit(max(1, -(-rows // TASK_ROWS)))))


def surviving_members(members: DataFrame, percent: int) -> DataFrame:
    """The members of open tiles that may link with one of another group, by their bitmaps."""

    def run(table):
        table = table.sort_by("tile")
        tile, groups, sizes = (table.column(c).to_numpy() for c in ("tile", "grp", "n"))
        marks, keep = table.column("mark").to_pylist(), np.zeros(len(table), bool)
        for a, b in runs(tile):
            keep[a:b] = tile_survivors(groups[a:b], marks[a:b], sizes[a:b], percent)
        return table.select(["tile", "id", "set_id", "grp"]).filter(pa.array(keep))

    return by_task(members, members.count()).groupBy("task").applyInArrow(run, "tile long, id long, set_id long, grp long")


def compare_tiles(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` (document ids) found inside tiles.

    ``members``: ``tile``, ``id``, ``set_id`` and ``grp``, the group the document is in
    already. Tiles hold a bounded number of documents. Only documents in a tile leave the
    scan, as texts: a text is smaller than its shingles' hashes.
    """
    rows = members.count()
    wanted = sent_if_small(by_task(members, rows), rows)

    def run(table):
        table = table.sort_by([("tile", "ascending"), ("set_id", "ascending")])
        tile, ids, set_id, groups = (table.column(c).to_numpy() for c in ("tile", "id", "set_id", "grp"))
        texts, reader, sets, own = as_text_array(table.column("text")), WordReader(), [], []
        for a, b in text_groups(texts, GROUP_BYTES):
            values, bounds = shingle_sets(reader, texts[a:b], width)
            sets += [values[i:j] for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            own.append(set_ids(values, bounds))
        right = np.concatenate(own) == set_id  # other texts under a repeated id have no part here
        links = []
        for a, b in runs(tile):
            at = np.flatnonzero(right[a:b]) + a
            at = at[np.unique(set_id[at], return_index=True)[1]]
            links += tile_links(ids[at], groups[at], [sets[i] for i in at.tolist()], percent)
        del texts, sets, own
        hand_back_memory()
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return docs.join(wanted, "id").groupBy("task").applyInArrow(run, "a long, b long")


# ---------------------------------------------------------------- the join


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach from the document, its own
    included. Words are runs of bytes other than ASCII white space, with A-Z as a-z. A null
    or wordless text has no shingles and links with nothing. Rows with a null id are
    returned with a null component and link with nothing. Rows that repeat an id are each
    judged by their own text. Other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = docs.where("id is not null")
    sets = stored(describe(docs, width), "shingle_sets")
    distinct = sets.where("id is not null and n > 0").groupBy("set_id").agg(
        F.min("id").alias("rep"), F.min("n").alias("n"), F.min("mark").alias("mark"))
    stand_ins = distinct.select("set_id", "rep")
    met = stored(
        meetings(leading_shingles(known, width, percent, shingle_counts(known, width)), percent), "meetings")

    # First comparison: every set with the first of its tile.
    every = met.where("kind = 0").select("a", "b")
    ids = stored(every.select(F.col("a").alias("set_id")).union(every.select("b")).distinct().join(distinct, "set_id"),
                 "stand_ins")
    pairs = stored(passing_pairs(every, ids, percent), "pairs")
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    follow = pairs.join(parts, "a").select("a", F.col("b").alias("set_id"), F.expr("pmod(xxhash64(b), parts)").alias("part"))
    lead = parts.select("a", F.col("a").alias("set_id"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    members = (
        follow.unionByName(lead).join(ids, "set_id")
        .select(F.xxhash64("a", "part").alias("tile"), F.col("rep").alias("id"), "set_id", F.col("rep").alias("grp"))
    )
    links = stored(compare_tiles(known, stored(members, "tiles"), width, percent), "links")
    groups = connected_components(links)

    # Second comparison: meetings whose sets are still in different groups.
    grouped = ids.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(
        "set_id", "rep", "n", "mark", F.coalesce("component", "rep").alias("grp"))
    present = met.where("kind = 1").select(F.col("a").alias("meeting"), F.col("b").alias("set_id"), "band").join(grouped, "set_id")
    tiles = present.select("*", F.explode(F.array("band", F.col("band") + 1)).alias("upper"))
    split = (
        tiles.groupBy("meeting", "upper").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.count("*").alias("rows"))
        .where("low != high").select("meeting", "upper", F.ceil(F.col("rows") / TILE_ROWS).alias("parts"))
    )
    again = (
        tiles.join(split, ["meeting", "upper"])
        .withColumn("part", F.expr("pmod(xxhash64(set_id), parts)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select(F.xxhash64("meeting", "upper", F.least("part", "other"), F.greatest("part", "other")).alias("tile"),
                F.col("rep").alias("id"), "set_id", "grp", "n", "mark")
    )
    again = stored(surviving_members(stored(again, "open_tiles"), percent), "open_members")
    if not again.isEmpty():
        more = stored(compare_tiles(known, again, width, percent), "links")
        groups = connected_components(links.unionByName(more))

    named = stand_ins.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(
        "set_id", F.coalesce("component", "rep").alias("found"))
    return sets.join(named, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("found", "id")).alias("component_id"))
