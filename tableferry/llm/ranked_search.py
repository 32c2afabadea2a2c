"""Ranked word search with bit-sliced Bloom signatures.

Documents are gathered in blocks.  Every document sets a few bits for each of its
terms, and for each step its count of that term reaches; a block stores these
signatures crosswise, one row of document bits (a slice) for each position.  The
slices of a term, combined with AND, tell which documents may hold it, and how
often at most: never too few, sometimes too many.  Sums of these figures, weighted
by term, bound the documents' scores from above.  Documents whose bound stays
below the scores already reached are excluded; all others are scored exactly from
their texts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.llm.batches import read_table, save, small_batches

TOP = 10
# Documents per item whose exact scores set the score to reach.
FIRST_DOCUMENTS = 3 * TOP
BLOCK_DOCUMENTS = 256
# Bits that a block's signatures hold in all, and each has for one entry at least.
BLOCK_BITS = 1 << 24
BITS_PER_ENTRY = 10
HASHES = 4
# Counts of a term that have an entry of their own.
STEPS = np.array([1, 2, 3] + [s << i for i in range(40) for s in (4, 6)])
# Terms counted at once in a task, and characters of items searched for at once.
VOCABULARY_TERMS = 500_000
ITEM_CHARACTERS = 1 << 20

LOWER = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))
INDEX = "part string, term string, documents long, terms long, bits long, doc_ids binary, lengths binary, slices binary"
EMPTY_ID = np.iinfo(np.int64).min


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits; all characters beyond ASCII count as such.
    A-Z are lower-cased."""
    return (text or "").encode().translate(LOWER).split()


def _positions(hashes: np.ndarray, step: int, bits: int) -> np.ndarray:
    """The bits of each term's entry for one step, in rows of HASHES."""
    mixed = (hashes + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    jump = (mixed * np.uint64(0x94D049BB133111EB)) | np.uint64(1)
    spread = (mixed[:, None] + np.arange(HASHES, dtype=np.uint64) * jump[:, None]) >> np.uint64(32)
    return ((spread * np.uint64(bits)) >> np.uint64(32)).astype(np.int64)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of signatures, and how many documents hold each term."""
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in map(str.split, INDEX.split(", "))])
    held: dict[int, list[tuple[int, int, np.ndarray]]] = defaultdict(list)
    counts: Counter[bytes] = Counter()

    def vocabulary() -> pa.RecordBatch:
        columns = {"part": ["terms"] * len(counts), "term": pa.array(list(counts), pa.binary()).cast(pa.string()), "documents": list(counts.values())}
        return pa.RecordBatch.from_pydict({n: columns.get(n, pa.nulls(len(counts), schema.field(n).type)) for n in schema.names}, schema=schema)

    def block(bits: int) -> pa.RecordBatch:
        ids, lengths, positions = zip(*held.pop(bits))
        signatures = np.zeros((bits, -(-len(ids) // 8) * 8), bool)
        for column, own in enumerate(positions):
            signatures[own, column] = True
        row = {
            "part": "blocks", "documents": len(ids), "terms": sum(lengths), "bits": bits,
            "doc_ids": np.array(ids, "<i8").tobytes(), "lengths": np.array(lengths, "<i8").tobytes(),
            "slices": np.packbits(signatures, axis=1).tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], schema=schema)

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words = terms_of(text)
            if not words:
                continue
            found = Counter(words)
            counts.update(found.keys())
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
            times = np.fromiter(found.values(), np.int64, len(found))
            reached = [hashes[times >= step] for step in STEPS[: np.searchsorted(STEPS, times.max(), "right")]]
            # signatures of one block have one width, so that documents of like size meet
            bits = BITS_PER_ENTRY << max(sum(map(len, reached)) - 1, 15).bit_length()
            own = np.concatenate([_positions(h, step, bits).ravel() for step, h in enumerate(reached)])
            held[bits].append((EMPTY_ID if doc_id is None else doc_id, len(words), own))
            if len(held[bits]) >= max(8, min(BLOCK_DOCUMENTS, BLOCK_BITS // bits)):
                yield block(bits)
        if len(counts) >= VOCABULARY_TERMS:
            yield vocabulary()
            counts.clear()
    for bits in list(held):
        yield block(bits)
    yield vocabulary()


class Items:
    """A set of items to search for, with what scoring needs of the corpus."""

    def __init__(self, texts: list[str | None], holding: dict[bytes, int], documents: int, terms: int):
        self.documents, self.terms = documents, terms
        of_items = [sorted(set(terms_of(text)) & holding.keys()) for text in texts]
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*of_items)))}
        self.hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in self.numbers], np.uint64)
        self.weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in self.numbers], np.int64
        )
        # items with a known term, and the terms of each, one after another
        self.items = np.array([i for i, own in enumerate(of_items) if own], np.int64)
        self.members = np.array([self.numbers[t] for own in of_items for t in own], np.int64)
        self.starts = np.cumsum([0] + [len(own) for own in of_items if own])[:-1]
        self.positions: dict[tuple[int, int], np.ndarray] = {}

    def gains(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds to a score, before its weight."""
        size = 10 + 90 * lengths * self.documents // self.terms
        return 1_000_000_000 * times // np.maximum(1000 * times + 8 * size, 1)

    def sums(self, gains: np.ndarray) -> np.ndarray:
        """Scores, items by documents, from gains, terms by documents."""
        return np.add.reduceat((gains * self.weights[:, None])[self.members], self.starts, axis=0)

    def bounds(self, bits: int, lengths: np.ndarray, slices: bytes) -> np.ndarray:
        """Upper bounds of the scores, items by documents of a block."""
        rows = np.frombuffer(slices, np.uint8).reshape(bits, -1)
        reached = np.zeros((len(self.hashes), len(lengths)), np.uint8)
        alive, held = np.arange(len(self.hashes)), None
        for step in range(len(STEPS)):
            if (bits, step) not in self.positions:
                self.positions[bits, step] = _positions(self.hashes, step, bits)
            found = np.bitwise_and.reduce(rows[self.positions[bits, step][alive]], axis=1)
            held = found if held is None else held & found
            some = held.any(axis=1)
            alive, held = alive[some], held[some]
            if not len(alive):
                break
            reached[alive] += np.unpackbits(held, axis=1, count=len(lengths))
        # a count that reached one step stays below the next one
        most = np.minimum(np.concatenate([[0], STEPS[1:] - 1, [np.iinfo(np.int64).max]])[: reached.max() + 1, None], lengths)
        return self.sums(np.take_along_axis(self.gains(most, lengths), reached, axis=0))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Exact scores, items by documents."""
        times, lengths = np.zeros((len(self.numbers), len(texts)), np.int64), np.ones(len(texts), np.int64)
        for column, text in enumerate(texts):
            words = terms_of(text)
            lengths[column] = len(words)
            for term, count in Counter(words).items():
                if term in self.numbers:
                    times[self.numbers[term], column] = count
        return self.sums(self.gains(times, lengths))


def _best(values: np.ndarray, floors: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the values that reach their row's floor and, ties
    included, are among its ``top`` greatest."""
    if top and values.shape[1] > top:
        floors = np.maximum(floors, np.partition(values, -top, axis=1)[:, -top])
    return np.nonzero(values >= np.maximum(floors, 1)[:, None])


def _bounded(items: Broadcast, floors: np.ndarray, top: int):
    """Documents of each block by their bounds."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bounds = items.value.bounds(row["bits"], np.frombuffer(row["lengths"], "<i8"), row["slices"])
                item, column = _best(bounds, floors, top)
                ids = np.frombuffer(row["doc_ids"], "<i8")[column]
                yield pa.RecordBatch.from_pydict({"item": item, "doc_id": pa.array(ids, mask=ids == EMPTY_ID), "score": bounds[item, column]})

    return run


def _scored(items: Broadcast, floors: np.ndarray, top: int):
    """Documents by their exact scores."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                scores = items.value.scores(batch.column("text").to_pylist())
                item, column = _best(scores, floors, top)
                yield pa.RecordBatch.from_pydict({"item": item, "doc_id": batch.column("doc_id").take(pa.array(column)), "score": scores[item, column]})

    return run


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def build_index(documents: DataFrame) -> DataFrame:
    """Index all documents once, for any number of searches: rows of signature
    blocks and of the documents that hold each term, in a table of its own."""
    texts = small_batches(documents.select(F.col("doc_id").cast("long"), "text"))
    return save(texts.mapInArrow(_build, INDEX), "search-index", "part")


def search(index: DataFrame, documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, with equal scores by ascending ``doc_id``.

    ``documents`` are those that were indexed.  Documents that score 0 are left
    out, as are null and empty texts on either side.  Repeated document rows rank
    each; equal items count once, different texts with one ``item_id`` apiece.
    """
    blocks = index.where("part = 'blocks'")
    size = blocks.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    items = items.select("item_id", "text").where("text is not null").distinct()
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // ITEM_CHARACTERS)
    found = [
        _search_part(index, blocks, texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part), size, top)
        for part in range(parts)
    ]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _search_part(index: DataFrame, blocks: DataFrame, texts: DataFrame, items: DataFrame, size: tuple[int, int], top: int) -> DataFrame:
    spark = index.sparkSession
    rows = items.collect()
    wanted = sorted({term.decode() for row in rows for term in terms_of(row.text)})
    terms = spark.createDataFrame([(t,) for t in wanted], "term string")
    holding = index.where("part = 'terms'").join(F.broadcast(terms), "term").groupBy("term").agg(F.sum("documents").alias("n"))
    query = Items([row.text for row in rows], {r.term.encode(): r.n for r in holding.collect()}, *size)
    names = spark.createDataFrame([(n, rows[i].item_id) for n, i in enumerate(query.items)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    if not len(query.items):
        return names.selectExpr("item_id", "0 AS rank", "item AS doc_id", "item AS score")
    shared = spark.sparkContext.broadcast(query)
    columns = "item long, doc_id long, score long"

    def exact(chosen: DataFrame, floors: np.ndarray) -> DataFrame:
        # written first, so that Spark knows their size and shuffles the texts only if they are many
        ids = save(chosen.select(F.col("doc_id").alias("id")).distinct(), "candidates")
        return small_batches(texts.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")).mapInArrow(_scored(shared, floors, top), columns)

    nothing = np.zeros(len(query.items), np.int64)
    first = _ranked(blocks.mapInArrow(_bounded(shared, nothing, FIRST_DOCUMENTS), columns), FIRST_DOCUMENTS)
    # with fewer than ``top`` scores, every document that scores at all may still rank
    last = _ranked(exact(first, nothing), top).where(F.col("rank") == top)
    floors = nothing.copy()
    for row in last.collect():
        floors[row["item"]] = row.score
    open_still = blocks.mapInArrow(_bounded(shared, floors, 0), columns)
    return _ranked(exact(open_still, floors), top).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, source_root: str) -> DataFrame:
    """The ten documents closest to each item of the benchmark table."""
    documents = read_table(spark, source_root, "documents")
    return search(build_index(documents), documents, read_table(spark, source_root, "benchmark"))
