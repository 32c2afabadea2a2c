"""Near-duplicate groups by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether most of a text's word
shingles have that bit set in their hash, so texts that share most shingles
differ in few bits.  Fingerprints within the allowed distance are found by
deletion variants: so few and long segments are cut from the 64 bits that two
linked fingerprints differ by at most one bit in one of them.  Every segment is
indexed once for each of its bits, with that bit blanked out; equal variants
meet in an equality join, which keeps a pair if the whole distance holds.
Segments may share bits, which keeps them half a fingerprint long: of two
billion pairs of unrelated texts, only about one meets in a given variant.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.batches import map_batches, read_table, save
from tableferry.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Fingerprints that one task turns into variants, about 200 times as many rows.
INDEXED_AT_ONCE = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 without words.

    A-Z count as lower case; words end at ASCII white space only; a text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*shifted)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(65536, len(hashes), 65536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` (tells rows with one id apart) and ``fingerprint``."""

    def compute(doc_id, text_hash, text):
        return {"doc_id": doc_id, "text_hash": text_hash, "fingerprint": [fingerprint(t, shingle_words) for t in text]}

    return map_batches(
        documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"),
        compute,
        "doc_id long, text_hash long, fingerprint long",
    )


def _segments(max_distance: int) -> list[int]:
    """Bit masks of the segments; two values within the distance differ by at
    most one bit in one of them.

    The bits are cut into two pieces more than the distance, six at least.  Two
    pieces are then equal and others differ by a single bit, so three pieces make
    a segment.  With the pieces dealt to a ring of three groups, three of one
    group, or two of one and one of the next, are enough.
    """
    count = max(6, max_distance + 2)
    cuts = [64 * i // count for i in range(count + 1)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    chosen = []
    for trio in combinations(range(count), 3):
        held = [sum(i % 3 == group for i in trio) for group in range(3)]
        if any(held[i] >= 2 and held[i] + held[(i + 1) % 3] == 3 for i in range(3)):
            chosen.append(sum(pieces[i] for i in trio))
    return chosen


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _meeting_variant(difference: Column, segments: list[int]) -> Column:
    """The number of the one variant in which a pair counts: the differing bit
    of the first segment with at most one, or that segment's lowest bit."""
    chosen = F
    for number, segment in enumerate(segments):
        part = difference.bitwiseAND(F.lit(_signed(segment)))
        lowest = (segment & -segment).bit_length() - 1
        # the binary digits of a power of two tell which bit is set
        blanked = F.when(part == 0, F.lit(lowest)).otherwise(F.length(F.bin(part)) - 1)
        chosen = chosen.when(F.bit_count(part) <= 1, 64 * number + blanked)
    return chosen


def close_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``u < v`` of distinct ``fingerprint`` values that differ in at
    most ``max_distance`` bits, each once."""
    segments = _segments(max_distance)
    masks = [
        F.struct(F.lit(64 * number + bit).alias("variant"), F.lit(_signed(segment & ~(1 << bit))).alias("mask"))
        for number, segment in enumerate(segments)
        for bit in range(64)
        if segment >> bit & 1
    ]
    tasks = 1 + distinct.count() // INDEXED_AT_ONCE
    spread = distinct.select("fingerprint").repartition(tasks, "fingerprint")
    index = spread.select("fingerprint", F.inline(F.array(*masks))).select(
        "fingerprint", "variant", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    )
    a, b = index.alias("a"), index.alias("b").hint("merge")
    difference = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    return a.join(
        b,
        (F.col("a.bits") == F.col("b.bits"))
        & (F.col("a.variant") == F.col("b.variant"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(difference) <= max_distance)
        & (F.col("a.variant") == _meeting_variant(difference, segments)),
    ).select(F.col("a.fingerprint").alias("u"), F.col("b.fingerprint").alias("v"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Reads ``doc_id`` and ``text`` and returns a row for each document:
    ``doc_id``, ``text_hash``, ``fingerprint``, ``root`` (the group's smallest
    fingerprint) and ``component_id``, the smallest id in the group.  Null and
    empty texts have fingerprint 0 and link like any other.  Rows with a null
    or repeated id are rows of their own; a group without any id has a null
    ``component_id``.  Copies share a fingerprint, so only distinct
    fingerprints are compared.  No table is broadcast, which keeps the driver's
    memory the same for any number of documents.
    """
    rows = save(fingerprints(documents, shingle_words), "fingerprints")
    distinct = save(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = connected_components(close_fingerprints(distinct, max_distance))
    rooted = distinct.join(nodes.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = rooted.join(groups.hint("merge"), "root").drop("first_id")
    return rows.join(grouped.hint("merge"), "fingerprint")


def keep_one_of_each_group(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents without near-duplicates, with all their columns.

    Of each group the row with the smallest id stays; rows without an id give
    way to others, and a row stored several times stays once.
    """
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    first = (
        near_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min(order).alias("first"))
        .select("first.id", "first.hash")
    )
    keys = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    kept = keys.join(first.hint("merge"), same, "left_semi").withColumn("id", F.col("row.doc_id"))
    return kept.dropDuplicates(["id", "text_hash"]).select("row.*")


def group_near_duplicates(spark: SparkSession, source_root: str) -> DataFrame:
    """Group the near-duplicates of the documents table."""
    groups = near_duplicate_groups(read_table(spark, source_root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
