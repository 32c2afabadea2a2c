"""The prefix trie against a trie of nested dictionaries, on conversations made up here."""

import hashlib
import random

import numpy as np
import pytest

from tableferry.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn int, role string, text string, high string, depth string"


def brute_force(conversations):
    """{path: (conv_id, depth, parent, convs, children, leaves, saved, hash)}"""
    nodes = {}
    for conversation, path in conversations.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(path[:depth], []).append(conversation)
    rows = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        ends = sorted(c for c in members if conversations[c] == path)
        rows[path] = (
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in nodes) for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return sorted(rows.values(), key=str)


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.mark.parametrize("shard_rows,batch_rows", [(200_000, 10_000), (3, 2)])
def test_trie_equals_nested_dictionaries(spark, monkeypatch, shard_rows, batch_rows):
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 4)
    monkeypatch.setattr(trie, "small_batches", lambda frame: frame)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    draw = random.Random(5)
    turns, conversations = [], {}
    for conversation in range(60):
        path = [(draw.choice(["user", None]), draw.choice(["Ü", None, "b" * 70 + str(draw.randrange(2))])) for _ in range(draw.randrange(7))]
        if conversation > 50:
            path = [("user", "same")] * 20
        turns += [(conversation, i - 1 if i else None, role, text, "x", "y") for i, (role, text) in enumerate(path)]
        conversations[conversation] = tuple((role or "", text or "") for role, text in path)
    draw.shuffle(turns)
    turns.append((None, 0, "user", "lost", "x", "y"))
    known = spark.createDataFrame([(c,) for c in conversations] * 2 + [(None,)], "conv_id bigint")
    frame = spark.createDataFrame(turns, SCHEMA).repartition(3)
    with monkeypatch.context() as patch:
        patch.setattr(trie, "_shard_sums", _small_shards(trie._shard_sums, shard_rows))
        found = _rows(trie.conversation_trie(frame, known))
    assert found == brute_force(conversations)


def _small_shards(function, rows):
    """Workers don't see what a test has patched, so the function sets it there."""

    def run(batches):
        function.__globals__["SHARD_ROWS"] = rows
        yield from function(batches)

    return run


def test_empty_table_and_repeated_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(empty).collect() == []
    twice = spark.createDataFrame([(7, 1, "user", "hi", "", "")] * 2, SCHEMA)
    assert [(r.depth, r.n_convs, r.n_leaves) for r in trie.conversation_trie(twice).orderBy("depth").collect()] == [
        (0, 1, 1), (1, 1, 1), (2, 1, 1),
    ]


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**63, (20_000, 2)).astype(np.uint64)
    table = trie.SlotTable(keys[:10_000])
    assert sorted(table.slots(keys[:10_000])) == list(range(10_000))
    assert set(table.slots(keys[10_000:])) == {-1}
    assert len(trie.SlotTable(keys[:0]).slots(keys[:5])) == 5
