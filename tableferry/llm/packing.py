"""Pack documents into fixed-length training sequences.

Every partition keeps a fixed number of open windows.  What is left of a
document after its whole windows goes where it fits best.  If it fits nowhere,
the fullest window is topped up with its beginning and leaves.  At the end the
open windows are merged, first within each partition and then across
partitions, so that a handful of sequences at most is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.batches import read_table, save, small_batches
from tableferry.llm.tokens import text_encoder, tokenizer_path

WINDOW_TOKENS = 2048
OPEN_WINDOWS = 32
END_ID = 1
# Gaps up to this many tokens are padded instead of cutting a document.
SMALL_GAP = 8
# Partitions whose last windows meet in one task.
MERGE_PARTITIONS = 256
ID_BYTES = 4

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, full boolean"
)
ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}

# A piece: document id, first token, ids in bytes, tokens of the document.
Piece = tuple[int | None, int, bytes, int]


def _cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[: tokens * ID_BYTES], total), (doc, start + tokens, ids[tokens * ID_BYTES :], total)


class OpenWindows:
    """Best-fit packing in bounded space."""

    def __init__(self, window: int = WINDOW_TOKENS, count: int = OPEN_WINDOWS):
        self.window, self.count = window, count
        self.open: list[tuple[int, list[Piece]]] = []  # free tokens, pieces

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece in; yields the windows that leave."""
        while len(piece[2]) >= self.window * ID_BYTES:
            head, piece = _cut(piece, self.window)
            yield [head]
        size = len(piece[2]) // ID_BYTES
        if not size:
            return
        best = min((i for i, (free, _) in enumerate(self.open) if free >= size), key=lambda i: self.open[i][0], default=None)
        if best is None and len(self.open) >= self.count:
            free, pieces = self.open.pop(min(range(len(self.open)), key=lambda i: self.open[i][0]))
            if free > SMALL_GAP:
                head, piece = _cut(piece, free)
                pieces.append(head)
            yield pieces
            yield from self.place(piece)
        elif best is None:
            self.open.append((self.window - size, [piece]))
        else:
            free, pieces = self.open.pop(best)
            pieces.append(piece)
            if free - size > SMALL_GAP:
                self.open.append((free - size, pieces))
            else:
                yield pieces

    def merge(self) -> Iterator[tuple[list[Piece], bool]]:
        """Close all windows, filling the fuller ones from the emptier ones;
        yields each with whether it is full."""
        rest = sorted(self.open, key=lambda w: w[0])
        self.open = []
        low, high = 0, len(rest) - 1
        while low <= high:
            free, pieces = rest[low]
            while free > SMALL_GAP and high > low:
                left, source = rest[high]
                piece = source.pop()
                if len(piece[2]) > free * ID_BYTES:
                    head, tail = _cut(piece, free)
                    source.append(tail)
                    piece = head
                pieces.append(piece)
                free -= len(piece[2]) // ID_BYTES
                rest[high] = (left + len(piece[2]) // ID_BYTES, source)
                high -= not source
            yield pieces, free <= SMALL_GAP
            low += 1


def _rows(windows: Iterator[tuple[list[Piece], bool]], first_id: int) -> Iterator[dict]:
    for sequence, (pieces, full) in enumerate(windows, first_id):
        offset = 0
        for doc, start, ids, total in pieces:
            length = len(ids) // ID_BYTES
            yield {
                "doc_id": doc, "start": start, "length": length, "ids": ids, "doc_tokens": total,
                "sequence_id": sequence, "offset": offset, "full": full,
            }
            offset += length


def _pack_partition(pieces: Iterator[Piece], level: int) -> Iterator[pa.RecordBatch]:
    """Pack one partition; ids of sequences are unique per level and partition."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, PIECES.split(", "))])
    windows = OpenWindows()

    def closed():
        for piece in pieces:
            for window in windows.place(piece):
                yield window, True
        yield from windows.merge()

    rows: list[dict] = []
    for row in _rows(closed(), (level << 58) + (TaskContext.get().partitionId() << 32)):
        rows.append(row)
        if len(rows) == 2000:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Cut and pack the texts of all documents; one row for each piece.

    ``doc_id``; ``start`` and ``length``: which of its document's tokens the
    piece holds; ``ids``: those ids, little-endian unsigned 32-bit;
    ``doc_tokens``: the document's tokens with the end id; ``sequence_id`` and
    ``offset``: its place.  A null or empty text is its end id alone; rows with
    null or repeated ids are documents of their own.
    """
    path = tokenizer or tokenizer_path()

    def first_pass(batches):
        def pieces():
            for batch in batches:
                texts = [text or "" for text in batch.column("text").to_pylist()]
                for doc, ids in zip(batch.column("doc_id").to_pylist(), text_encoder(path).encode(texts)):
                    ids += END_ID.to_bytes(ID_BYTES, "little")
                    yield doc, 0, ids, len(ids) // ID_BYTES

        return _pack_partition(pieces(), 0)

    def merge_pass(level):
        def run(batches):
            rows = (row for batch in batches for row in batch.to_pylist())
            return _pack_partition(((r["doc_id"], r["start"], r["ids"], r["doc_tokens"]) for r in rows), level)

        return run

    texts = small_batches(documents.select(F.col("doc_id").cast("long"), "text"))
    packed = save(texts.mapInArrow(first_pass, PIECES), "packed", "full")
    done = packed.where("full")
    rest, level = packed.where(~F.col("full")), 0
    open_windows = rest.select("sequence_id").distinct().count()
    while open_windows > 1:
        level += 1
        parts = -(-open_windows // MERGE_PARTITIONS)
        merged = save(rest.drop("full").repartition(parts).mapInArrow(merge_pass(level), PIECES), "packed", "full")
        done, rest = done.union(merged.where("full")), merged.where(~F.col("full"))
        open_windows = 0 if parts == 1 else rest.select("sequence_id").distinct().count()
    return done.union(rest).drop("full")


def pack_corpus(spark: SparkSession, source_root: str) -> DataFrame:
    """Pack the documents table, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, source_root, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
