"""Prefix trie of conversations: which beginnings conversations share.

Each distinct sequence of first turns is a node, named by a digest of its turns.
Conversations are dealt to shards.  A shard lists the distinct prefixes on its
conversations' paths, gives each a slot by a minimal perfect hash, scatters what
its conversations contribute into flat arrays and adds them up from the deepest
nodes to the root along an array of parent slots.  Adding the shards' sums up
node by node gives the totals of whole subtrees, so a beginning that very many
conversations share never has to fit one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.batches import save, small_batches

# Path rows that a shard holds at once.
SHARD_ROWS = 200_000
# Conversation ids per piece of text when the ids that end at a node are hashed.
IDS_PER_PIECE = 1 << 16
ROOT = bytes(16)
# Bits per key on each level of the perfect hash.
SPREAD = 2
# Equal texts sort alike from here on; only turns with one number are affected.
SORTED_CHARACTERS = 64

PATHS = ["conv_id", "depth", "high", "low", "parent_high", "parent_low", "bytes", "ends"]
SHARD_COLUMNS = ["high", "low", "parent_high", "parent_low", "depth", "nodes", "children", "leaves", "saved"]
SUMS = ["high", "low", "children", "leaves", "saved"]


class SlotTable:
    """A minimal perfect hash: distinct 128-bit keys get the slots 0 to n-1.

    On each level the keys left over are hashed to twice as many bits as there
    are keys; those alone on their bit stay, the others go on to the next level.
    A key's slot is the number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # taken bits, set bits before each
        self.keys = np.empty_like(keys)
        left, first = keys, 0
        while len(left):
            spots = self._spots(left, len(self.levels), SPREAD * len(left))
            taken = np.bincount(spots, minlength=SPREAD * len(left)) == 1
            ranks = first + np.cumsum(taken) - taken
            alone = taken[spots]
            self.keys[ranks[spots[alone]]] = left[alone]
            self.levels.append((taken, ranks))
            left, first = left[~alone], first + int(alone.sum())

    @staticmethod
    def _spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31)) ^ keys[:, 1]) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that the table doesn't hold."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (taken, ranks) in enumerate(self.levels):
            spots = self._spots(keys[left], level, len(taken))
            here = taken[spots]
            found[left[here]] = ranks[spots[here]]
            left = left[~here]
        # a key from outside may meet a taken bit, so the slot's own key decides
        held = found >= 0
        found[held] = np.where((self.keys[found[held]] == keys[held]).all(1), found[held], -1)
        return found


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation and each of its prefixes, the root included.

    Takes turns in order, conversation by conversation; a row without a turn
    only says that its conversation exists."""
    rows: list[list] = []
    digest, depth = ROOT, 0
    for batch in batches:
        for conversation, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_digest", "bytes"))):
            if not rows or rows[-1][0] != conversation:
                if rows:
                    rows[-1][-1] = 1
                digest, depth = ROOT, 0
                rows.append([conversation, 0, ROOT, ROOT, 0, 0])
            if turn is not None:
                parent, depth = digest, depth + 1
                digest = xxhash.xxh3_128_digest(parent + turn)
                rows.append([conversation, depth, digest, parent, size, 0])
        if len(rows) > 1:
            # the last row waits: whether its conversation ends there is still open
            yield _path_batch(rows[:-1])
            rows = rows[-1:]
    if rows:
        rows[-1][-1] = 1
        yield _path_batch(rows)


def _path_batch(rows: list[list]) -> pa.RecordBatch:
    conversation, depth, digest, parent, size, ends = zip(*rows)
    halves = [np.frombuffer(b"".join(d), "<i8").reshape(-1, 2).T for d in (digest, parent)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (conversation, depth, *halves[0], *halves[1], size, ends)], PATHS)


def _add_up(rows: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """The sums of one shard, and what prefixes missing from it are owed.

    ``rows`` has a line for each of SHARD_COLUMNS.  Rows of one prefix are summed
    in its slot; then every node, the deepest first, passes its sums on to its
    parent's slot."""
    keys, place = np.unique(rows[:2].T, axis=0, return_inverse=True)
    table = SlotTable(keys.view(np.uint64))
    slot = table.slots(keys.view(np.uint64))[place.ravel()]
    sums = np.zeros((4, len(keys)), np.int64)
    np.add.at(sums, (slice(None), slot), rows[5:])
    # a row that only tells what a prefix is owed (depth -1) doesn't know its parent
    known = np.empty(len(keys), np.int64)
    complete = np.flatnonzero(rows[4] >= 0)
    known[slot[complete]] = complete
    depth, parents = rows[4][known], np.ascontiguousarray(rows[2:4, known].T)
    parent = table.slots(parents.view(np.uint64))
    order = np.argsort(-depth, kind="stable")
    owed = [np.empty((9, 0), np.int64)]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        if depth[level[0]] == 0:
            break
        # a node counts as its parent's child once, on the row that stands for it
        passed = np.vstack([np.zeros_like(level), sums[0, level], sums[2:, level]])
        inside = parent[level] >= 0
        np.add.at(sums, (slice(None), parent[level[inside]]), passed[:, inside])
        outside = level[~inside]
        unknown = np.broadcast_to([[0], [0], [-1]], (3, len(outside)))
        owed.append(np.vstack([parents[outside].T, unknown, passed[:, ~inside]]))
    columns = [*table.keys.view(np.int64).T, *sums[1:]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], SUMS), np.concatenate(owed, axis=1)


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over subtrees, as far as this task's conversations contribute.

    Rows come conversation by conversation, deepest prefix first.  Where a shard
    is full in the middle of a conversation, the next one takes up what the rest
    of its prefixes are owed."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.vstack([batch.column(n).to_numpy(zero_copy_only=False) for n in SHARD_COLUMNS]))
        if sum(h.shape[1] for h in held) >= SHARD_ROWS:
            sums, owed = _add_up(np.concatenate(held, axis=1))
            yield sums
            held = [owed] if owed.size else []
    if held:
        yield _add_up(np.concatenate(held, axis=1))[0]


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each node, which come in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch.column(c).to_pylist() for c in ("high", "low", "ids"))):
            if (high, low) == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (high, low), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["high", "low", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], ["high", "low", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (their order, null first; equal numbers go
    by role and text), ``role`` and ``text`` (null counts as empty);
    ``conversations`` may name further ones, without a turn, by ``conv_id``.
    Rows without a ``conv_id`` are left out.

    ``conv_id``: the smallest conversation that begins so; ``depth`` in turns;
    ``parent_conv_id``: its parent's ``conv_id`` (null for the root); ``n_convs``:
    conversations that begin so; ``n_children``; ``n_leaves``: nodes without
    children in its subtree, itself included; ``saved_tokens``: UTF-8 bytes of
    texts that need not be stored or computed again if the subtree's prefixes are
    shared; ``ends_sha256``: SHA-256 of the ids of the conversations that end here,
    ascending and joined by commas.  Without conversations there are no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        role.alias("role"),
        F.substring(text, 1, SORTED_CHARACTERS).alias("start"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("turn_digest"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(known, allowMissingColumns=True)
    ordered = small_batches(rows.where("conv_id is not null")).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "start", "turn_digest"
    )
    columns = ", ".join(f"{name} long" for name in PATHS)
    paths = save(ordered.select("conv_id", "turn_digest", "bytes").mapInArrow(_paths, columns), "paths")
    nodes = save(
        paths.groupBy("high", "low").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("ends").alias("ends"),
            *[F.min(c).alias(c) for c in ("depth", "parent_high", "parent_low", "bytes")],
        ),
        "prefixes",
    )
    path, figures = ["conv_id", *SHARD_COLUMNS[:5]], SHARD_COLUMNS[5:]
    # a node's own figures go to the shard of its smallest conversation
    own = nodes.select(
        *path, F.lit(1).cast("long"), F.lit(0).cast("long"), (F.col("ends") == F.col("n_convs")).cast("long"),
        (F.col("n_convs") - 1) * F.col("bytes"),
    )
    shards = paths.select(*path, *[F.lit(0).cast("long").alias(c) for c in figures]).union(own)
    sums = (
        shards.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
        .mapInArrow(_shard_sums, ", ".join(f"{name} long" for name in SUMS))
        .groupBy("high", "low")
        .agg(F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ends = (
        paths.where("ends = 1").groupBy("high", "low", piece).agg(ids.alias("ids"))
        .repartition("high", "low").sortWithinPartitions("high", "low", "piece")
        .mapInArrow(_hash_ends, "high long, low long, ends_sha256 string")
    )
    parents = nodes.select(
        F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id")
    )
    found = nodes.join(sums, ["high", "low"]).join(ends, ["high", "low"], "left")
    return found.join(parents, ["parent_high", "parent_low"], "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
