"""The trie of all conversations: which openings they share, and what sharing them saves.

Every distinct beginning of a conversation is a node. The trie is built as a burst trie: a
container holds the rest of all conversations that pass through its head. While a container
holds more than a task should, it bursts: its head becomes an inner node and the next turn
divides what it held among new containers. Each remaining container is sorted by Spark and
swept once, from one conversation to the next, into its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.shared_tables import sent_if_small, stored

NO_MEMBERS = hashlib.sha256(b"").hexdigest()
IDS_PER_BLOCK = 1024
NODES_PER_BATCH = 20_000

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def turn_lists(turns: DataFrame, id_col: str, order_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, as (id, size) pairs.

    Equal ids mean equal role and text (128 bits of a SHA-256); the size is the text's number
    of characters. A null role or text counts as empty. Turns without an order value come
    first; turns with equal ones stand in order of their ids. Rows without a conversation take
    no part. A task holds the ids of a whole conversation, 32 bytes a turn, but never its texts.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role_col, text_col))
    known = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32)
    rows = turns.select(turns[id_col].cast("long").alias("conv_id"), F.struct(
        turns[order_col].alias("at"), known.alias("id"), F.length(text).alias("size")).alias("turn"))
    lists = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return lists.select("conv_id", F.expr("transform(turns, t -> struct(t.id AS id, t.size AS size))").alias("turns"))


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per path, its members' number, the smallest, and the SHA-256 of all their ids in order.

    Rows hold up to ``IDS_PER_BLOCK`` ids as text and come sorted by path and id, so a path
    with any number of members takes no more memory than one with a few.
    """
    done, path, digest, lowest, n = [], None, None, 0, 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(done, pa.schema([
            ("path", pa.string()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())]))

    for rows in batches:
        for row in rows.to_pylist():
            if row["path"] != path:
                if path is not None:
                    done.append({"path": path, "conv_id": lowest, "n": n, "ends_sha256": digest.hexdigest()})
                path, digest, lowest, n = row["path"], hashlib.sha256(), row["lowest"], 0
            digest.update((("," if n else "") + row["ids"]).encode())
            n += row["n"]
        if done:
            yield batch()
            done.clear()
    if path is not None:
        done.append({"path": path, "conv_id": lowest, "n": n, "ends_sha256": digest.hexdigest()})
        yield batch()


def _distinct_paths(lists: DataFrame) -> DataFrame:
    """Conversations with equal turns as one row: the smallest ``conv_id``, how many they are
    (``n``), the digest of all their ids, and ``ids`` and ``sizes`` of the turns."""
    paths = stored(lists.select(
        "conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"),
        F.sha2(F.array_join("turns.id", ""), 256).alias("path")), "conversation_paths")
    blocks = paths.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("members"))
    blocks = blocks.select(
        "path", "block", F.element_at("members", 1).alias("lowest"), F.size("members").alias("n"),
        F.array_join(F.col("members").cast("array<string>"), ",").alias("ids"))
    ends = blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(
        _digest_members, "path string, conv_id long, n long, ends_sha256 string")
    return ends.drop("path").join(paths.drop("path"), "conv_id")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each container, whose conversations come sorted by their turns.

    What a conversation shares with the one before it is on the trail already; only the rest
    makes new nodes. When the container ends, its counts are summed from the leaves up.
    """
    columns: dict[str, list] = {c: [] for c in (*[f.split()[0] for f in NODE.split(", ")], "under")}
    kinds = pa.schema([(c, pa.string() if c in ("ends_sha256", "under") else pa.int64()) for c in columns])
    head, top, trail, before = None, None, [], []
    parent, size, depth, members, lowest, ends = [], [], [], [], [], []

    def close() -> None:
        count = len(parent)
        children, leaves, saved = [0] * count, [0] * count, [0] * count
        for k in range(count - 1, -1, -1):  # children come after their parents
            leaves[k] = leaves[k] or 1
            saved[k] += (members[k] - 1) * size[k]
            if (up := parent[k]) >= 0:
                children[up] += 1
                leaves[up] += leaves[k]
                saved[up] += saved[k]
                members[up] += members[k]
                lowest[up] = min(lowest[up], lowest[k])
        above = [lowest[up] if up >= 0 else top["parent_conv_id"] for up in parent]
        under = [None if up >= 0 else top["under"] for up in parent]
        for column, values in zip(columns.values(), (lowest, depth, above, members, children, leaves, saved, ends, under)):
            column.extend(values)
        for values in (parent, size, depth, members, lowest, ends):
            values.clear()

    def batch() -> pa.RecordBatch:
        made = pa.RecordBatch.from_pydict(columns, kinds)
        for column in columns.values():
            column.clear()
        return made

    for rows in batches:
        for row in rows.to_pylist():
            if row["head"] != head:
                close()
                if len(columns["depth"]) >= NODES_PER_BATCH:
                    yield batch()
                head, top, trail, before = row["head"], row, [], []
            ids = row["ids"]
            shared = next((k for k, (a, b) in enumerate(zip(before, ids)) if a != b), min(len(before), len(ids)))
            del trail[shared:]
            for k in range(shared, len(ids)):
                parent.append(trail[-1] if trail else -1)
                trail.append(len(parent) - 1)
                size.append(row["sizes"][k])
                depth.append(row["depth"] + k)
                members.append(0)
                lowest.append(row["conv_id"])
                ends.append(NO_MEMBERS)
            here, before = trail[-1], ids
            members[here], ends[here] = row["n"], row["ends_sha256"]
            lowest[here] = min(lowest[here], row["conv_id"])
    close()
    if columns["depth"]:
        yield batch()


def prefix_trie(lists: DataFrame, *, most_turns: int = 100_000) -> DataFrame:
    """Every distinct beginning of the conversations in ``lists`` (see ``turn_lists``), once.

    One row per node: ``conv_id``, the smallest of its members, which are the conversations
    that begin so; ``depth`` in turns, 0 for the root; ``parent_conv_id`` (null for the root);
    ``n_convs`` members; ``n_children``; ``n_leaves``, childless nodes in its subtree;
    ``saved_tokens``, summed over its subtree, what storing a turn once instead of once per
    member saves; ``ends_sha256`` of the comma-joined ids of the members that end there. A
    conversation without turns is a member of the root alone. No conversations give no nodes.

    A container bursts above ``most_turns`` turns. Equal conversations count once in it, so
    thousands of copies neither fill a container nor burst it again and again.
    """
    ids_left = F.size("ids") - F.col("depth")
    held = stored(_distinct_paths(lists).withColumns({"head": F.lit(""), "depth": F.lit(0)}), "trie_root")

    def heads(rows: DataFrame) -> DataFrame:
        """Each container's head as a node, and how many turns lie below it."""
        ended = ids_left == 0
        return rows.groupBy("head").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum(ids_left).alias("below"),
            F.max(F.when(F.col("depth") > 0, F.element_at("sizes", F.greatest("depth", F.lit(1)))).otherwise(0)).alias("size"),
            F.coalesce(F.max(F.when(ended, F.col("ends_sha256"))), F.lit(NO_MEMBERS)).alias("ends_sha256"),
            F.max("under").alias("under"), F.max("parent_conv_id").alias("parent_conv_id"))

    held = held.withColumns({"under": F.lit(None).cast("string"), "parent_conv_id": F.lit(None).cast("long")})
    inner, containers = [stored(heads(held), "trie_heads")], []
    burst = inner[0].select("head", F.col("conv_id").alias("top"))
    burst_count = 1
    while burst_count:
        # What a burst head held moves on to the containers of the next turn.
        moved = held.drop("parent_conv_id", "under").join(sent_if_small(burst, burst_count), "head").where(ids_left > 0)
        moved = moved.withColumns({
            "under": F.col("head"), "parent_conv_id": F.col("top"), "depth": F.col("depth") + 1,
            "head": F.md5(F.concat("head", F.element_at("ids", F.col("depth") + 1)))}).drop("top")
        full = stored(heads(moved).where(F.col("below") > most_turns), "trie_heads")
        burst_count = full.count()
        if burst_count:
            burst = full.select("head", F.col("conv_id").alias("top"))
            marked = stored(moved.join(sent_if_small(burst.select("head", F.lit(True).alias("full")), burst_count), "head", "left"), "trie_burst")
            held, moved = marked.where("full").drop("full"), marked.where("full is null").drop("full")
            inner.append(full)
        containers.append(moved)
    rest = containers[0]
    for more in containers[1:]:
        rest = rest.unionByName(more)
    own = F.col("depth"), F.size("ids")  # a container's nodes begin with its head
    swept = stored(rest.select(
        "head", "under", "parent_conv_id", "conv_id", "n", "ends_sha256", "depth",
        F.slice("ids", *own).alias("ids"), F.slice("sizes", *own).alias("sizes"),
    ).repartition("head").sortWithinPartitions("head", "ids").mapInArrow(_sweep, f"{NODE}, under string"), "trie_nodes")

    def below(nodes: DataFrame) -> DataFrame:
        return nodes.where("under is not null").groupBy(F.col("under").alias("head")).agg(
            F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    nodes, names = swept, swept.columns
    sums = below(swept)
    for level in range(len(inner) - 1, -1, -1):
        own_saved = (F.col("n_convs") - 1) * F.col("size")
        done = stored(inner[level].join(sums, "head", "left").withColumns({
            "depth": F.lit(level).cast("long"), "n_children": F.coalesce("n_children", F.lit(0)).cast("long"),
            "n_leaves": F.coalesce("n_leaves", F.lit(1)).cast("long"),
            "saved_tokens": (F.coalesce("saved_tokens", F.lit(0)) + own_saved).cast("long")}).select(names), "trie_inner")
        nodes = nodes.unionByName(done)
        if level:
            sums = below(swept.unionByName(done))
    return nodes.drop("under")
