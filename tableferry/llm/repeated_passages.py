"""Remove passages that occur more than once in a corpus.

Every window of 35 words has an anchor: the 8-word phrase inside it with the
smallest hash.  Equal windows have equal anchors, so all windows around one
anchor can be compared in one place, and anchors that occur once need no more
attention.  Neighbouring windows with the same anchor form one segment of text.
Equal segments are counted together, distinct ones are dealt out by anchor into
shards, and each shard builds an FM-index over its segments.  Streaming them
through the index tells how often each window occurs.

An anchor may be part of a phrase that very many texts share, such as a notice,
each with other words around it.  Its segments would outgrow an index, so each of
its windows is dealt out by a hash of all its words and counted alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.llm.batches import map_batches, read_table, save, small_batches
from tableferry.llm.fm_index import FMIndex

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
# Words indexed at once by a shard: about 200 MB of memory.
INDEX_WORDS = 1_000_000
# All windows around one anchor span at most so many words.
SEGMENT_WORDS = 2 * WINDOW_WORDS - ANCHOR_WORDS
# An anchor with more segments is common: they might not fit an index.
MOST_SEGMENTS = INDEX_WORDS // SEGMENT_WORDS
# Stands for the words of a window that is counted alone.
DIGEST_BYTES = 8
WORD = re.compile(rb"[^ \t-\r]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def segments(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and first window of each segment of a text, in order.  A segment
    reaches to the next one's first window; texts under a window have none."""
    if len(hashes) < WINDOW_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    phrases, size = hashes, 1
    while size < ANCHOR_WORDS:
        phrases = (phrases[:-size] * MIX) ^ (phrases[size:] + (phrases[:-size] >> np.uint64(29)))
        size *= 2
    phrases = phrases * MIX
    phrases ^= phrases >> np.uint64(32)
    lowest, span, wanted = np.arange(len(phrases)), 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while span < wanted:
        step = min(span, wanted - span)
        left, right = lowest[:-step], lowest[step:]
        lowest = np.where(phrases[left] <= phrases[right], left, right)
        span += step
    starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    return phrases[lowest[starts]].view(np.int64), starts


def _anchor_counts(key, text):
    """Distinct anchors of each text, and those that it holds several times."""
    found = [np.unique(segments(word_hashes((t or "").encode().split()))[0], return_counts=True) for t in text]
    return {"key": key, "anchors": [a for a, _ in found], "times": [n for _, n in found]}


def _candidate_segments(text: bytes, anchors: list[int], common: list[int]) -> Iterator[tuple[int, int, bytes]]:
    """Anchor, first word and 32-bit word codes of the segments with these anchors.

    Each window around a common anchor is a segment of its own: one half of its
    hash is the anchor, the other half takes the place of the codes.
    """
    hashes = word_hashes(zstandard.decompress(text).split())
    own, starts = segments(hashes)
    codes = hashes.astype("<u4")
    stops = np.append(starts[1:], len(hashes) - WINDOW_WORDS + 1) + WINDOW_WORDS - 1
    for i in np.flatnonzero(np.isin(own, anchors)):
        yield int(own[i]), int(starts[i]), codes[starts[i] : stops[i]].tobytes()
    for i in np.flatnonzero(np.isin(own, common)):
        for start in range(int(starts[i]), int(stops[i]) - WINDOW_WORDS + 1):
            digest = xxhash.xxh3_128_digest(hashes[start : start + WINDOW_WORDS].tobytes())
            yield int.from_bytes(digest[DIGEST_BYTES:], "big", signed=True), start, digest[:DIGEST_BYTES]


def _segment_id(codes: bytes) -> int:
    return xxhash.xxh3_64_intdigest(codes) - (1 << 63)


def _contents(text, anchors, common):
    rows = [(a, codes) for found in zip(text, anchors, common) for a, _, codes in _candidate_segments(*found)]
    return {"anchor": [r[0] for r in rows], "codes": [r[1] for r in rows]}


def _places(key, text, anchors, common):
    rows = [
        (k, a, _segment_id(codes), start)
        for k, *found in zip(key, text, anchors, common)
        for a, start, codes in _candidate_segments(*found)
    ]
    return {name: [row[i] for row in rows] for i, name in enumerate(("key", "anchor", "segment", "start"))}


def _index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index segments that arrive sorted by anchor, as many whole anchors at a
    time as fit.  Windows counted alone need no index."""
    held: list[tuple[int, bytes, int]] = []
    size = whole = whole_size = 0  # of all that is held, and of the anchors before the last
    for batch in batches:
        alone = []
        for anchor, codes, times in zip(*(column.to_pylist() for column in batch.columns)):
            if len(codes) == DIGEST_BYTES:
                if times > 1:
                    alone.append((anchor, _segment_id(codes), 0, 0))
                continue
            if held and anchor != held[-1][0]:
                whole, whole_size = len(held), size
            size += len(codes) // 4
            if size > INDEX_WORDS and whole:
                yield _repeated_windows(held[:whole])
                held, size, whole, whole_size = held[whole:], size - whole_size, 0, 0
            held.append((anchor, codes, times))
        if alone:
            yield _window_rows(*zip(*alone))
    if held:
        yield _repeated_windows(held)


def _window_rows(anchor, segment, first, last) -> pa.RecordBatch:
    columns = {"anchor": anchor, "segment": segment, "first": first, "last": last}
    return pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in columns.items()})


def _repeated_windows(held: list[tuple[int, bytes, int]]) -> pa.RecordBatch:
    """The windows of each segment that occur twice or more, as pairs of first
    and last start, counted from the segment's own."""
    lengths = np.array([len(codes) // 4 for _, codes, _ in held])
    starts = np.cumsum(lengths + 1) - lengths - 1
    words = np.frombuffer(b"".join(codes for _, codes, _ in held), "<u4")
    text = np.zeros(int((lengths + 1).sum()), np.int64)
    text[np.arange(len(words)) + np.repeat(np.arange(len(held)), lengths)] = np.unique(words, return_inverse=True)[1] + 1
    index = FMIndex(text, np.repeat([times for _, _, times in held], lengths + 1), WINDOW_WORDS)
    repeated = np.concatenate([[0], index.window_counts(starts, starts + lengths, text) > 1]).astype(np.int8)
    edges = np.diff(repeated, append=0)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    owner = np.searchsorted(starts, first, side="right") - 1
    return _window_rows(
        [held[o][0] for o in owner], [_segment_id(held[o][1]) for o in owner], first - starts[owner], last - starts[owner]
    )


def _cut_text(data: bytes, windows: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Words, removed words and the rest of a text, whose kept stretches keep
    their own white space and are joined by one space."""
    if not windows:
        return len(data.split()), 0, data.decode()
    words = [match.span() for match in WORD.finditer(data)]
    removed = np.zeros(len(words) + 1, np.int64)
    for first, last in windows:
        removed[first : last + WINDOW_WORDS] = 1
    removed = removed[:-1]
    edges = np.diff(1 - removed, prepend=0, append=0)
    kept = zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1)
    return len(words), int(removed.sum()), b" ".join(data[words[a][0] : words[b][1]] for a, b in kept).decode()


def _compressed(documents: DataFrame) -> DataFrame:
    """``key`` and the compressed text, since whole texts are sent between tasks."""

    def pack(key, text):
        compressor = zstandard.ZstdCompressor(level=3)
        return {"key": key, "packed": [compressor.compress((t or "").encode()) for t in text]}

    return map_batches(_keyed(documents), pack, "key long, packed binary")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.xxhash64("doc_id", "text").alias("key"), "text")


def _shared_anchors(documents: DataFrame) -> DataFrame:
    """``key`` of each document with anchors that occur more than once, and these:
    ``anchors``, and apart from them the ``common`` ones."""
    own = save(map_batches(_keyed(documents), _anchor_counts, "key long, anchors array<long>, times array<long>"), "anchors")
    each = own.select("key", F.explode(F.arrays_zip("anchors", "times")).alias("a")).select("key", "a.*")
    repeated = (
        each.groupBy("anchors").agg(F.sum("times").alias("n")).where("n > 1")
        .select("anchors", (F.col("n") > MOST_SEGMENTS).alias("is_common"))
    )
    return each.join(repeated, "anchors").groupBy("key").agg(
        F.collect_set(F.when(~F.col("is_common"), F.col("anchors"))).alias("anchors"),
        F.collect_set(F.when(F.col("is_common"), F.col("anchors"))).alias("common"),
    )


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``key`` (a hash of id and text) and ``windows`` of each document with a
    window of words that also starts elsewhere: pairs of first and last start."""
    known = _shared_anchors(documents)
    candidates = save(_compressed(documents).withColumnRenamed("packed", "text").join(known, "key"), "candidates")
    distinct = (
        map_batches(candidates.select("text", "anchors", "common"), _contents, "anchor long, codes binary")
        .groupBy("anchor", "codes").agg(F.count("*").alias("times"))
    )
    windows = (
        distinct.repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_index_shard, "anchor long, segment long, first long, last long")
    )
    places = map_batches(candidates, _places, "key long, anchor long, segment long, start long")
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    return places.join(windows, ["anchor", "segment"]).groupBy("key").agg(F.collect_set(span).alias("windows"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """All documents without the words of windows that occur more than once.

    A window is 35 consecutive words of one document.  Every copy of it goes,
    the first one too, and windows are judged on the texts as given.  Returns
    all columns, ``text`` cut, and adds ``n_words`` (before) and ``n_removed``.
    Texts without such a window stay as they are; null becomes empty.  Rows
    stored twice count as two documents; ids may be null or repeated.
    """
    kept = [name for name in documents.columns if name not in ("text", "n_words", "n_removed")]
    rest = documents.select(F.struct(*kept).alias("row"), F.xxhash64("doc_id", "text").alias("key"), "text")
    windows = repeated_windows(documents)

    def pack(batches):
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [compressor.compress((t or "").encode()) for t in batch.column("text").to_pylist()]
            yield batch.set_column(2, "text", pa.array(texts, pa.binary()))

    def cut(batches):
        for batch in batches:
            found = [
                _cut_text(zstandard.decompress(text), [(w["first"], w["last"]) for w in spans or ()])
                for text, spans in zip(batch.column("text").to_pylist(), batch.column("windows").to_pylist())
            ]
            words, removed, texts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                ["row", "text", "n_words", "n_removed"],
            )

    row = rest.schema["row"]
    packed = small_batches(rest).mapInArrow(pack, T.StructType([row]).add("key", "long").add("text", "binary"))
    return (
        packed.join(windows, "key", "left").select("row", "text", "windows")
        .mapInArrow(cut, T.StructType([row]).add("text", "string").add("n_words", "long").add("n_removed", "long"))
        .select("row.*", "text", "n_words", "n_removed")
    )


def clean_corpus(spark: SparkSession, source_root: str) -> DataFrame:
    """Remove repeated passages from the documents table and digest what is left."""
    cleaned = remove_repeated_passages(read_table(spark, source_root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
