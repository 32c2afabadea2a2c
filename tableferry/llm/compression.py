"""Quality rules: word statistics and bands of compression ratios.

Repetitive text compresses far better than prose, and keys, tables of numbers
or encoded data far worse.  How well prose compresses depends on its length, so
each range of lengths has its own band, for the whole text and for the mean of
its fixed-size chunks.  The chunks show a low-grade text of any length on one
scale, and low-grade parts of a good text, while the whole text shows repeats
that lie far apart.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.batches import map_batches, read_table

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LEVEL = 3
CHUNK_BYTES = 2000
# Text bytes from which a band holds, and the lowest and highest share of its
# size that a whole text may shrink to: set around the range of good prose.
# Short texts have no chunks to tell by, so their bands are close to that range:
# 0.01 below and 0.03 above it, in narrow steps, as the ratio falls fast there.
WHOLE_BANDS = [
    (0, 0.51, 0.77),
    (400, 0.51, 0.76),
    (500, 0.51, 0.73),
    (600, 0.51, 0.71),
    (700, 0.51, 0.70),
    (800, 0.49, 0.69),
    (1_000, 0.49, 0.64),
    (1_200, 0.475, 0.61),
    (1_400, 0.47, 0.59),
    (1_600, 0.46, 0.59),
    (2_000, 0.42, 0.68),
    (4_000, 0.38, 0.66),
    (16_000, 0.30, 0.65),
    (64_000, 0.20, 0.65),
]
# The same for the mean over the text's chunks (texts from one chunk on).
CHUNK_BANDS = [(2_000, 0.46, 0.68)]
# Range of single chunks of good prose, and the share of a text's chunks that may
# lie outside: a block of encoded data hardly moves the mean of a long text.
CHUNK_RANGE = (0.45, 0.60)
MAX_ODD_SHARE = 0.1

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more, first ones included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:  # the product of three ids would not fit
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    repeated = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACE.decode())]
    return len(lines) - len(set(lines))


def compression_ratios(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float | None, list[float]]:
    """Compressed by original size: of the whole, null where there is nothing to
    compress, and of each chunk.  The last chunk is full-size too and may overlap
    the one before; texts under a chunk have none."""
    if not data:
        return None, []
    starts = list(range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES))
    if starts and len(data) % CHUNK_BYTES:
        starts.append(len(data) - CHUNK_BYTES)
    chunks = [len(compressor.compress(data[i : i + CHUNK_BYTES])) / CHUNK_BYTES for i in starts]
    return len(compressor.compress(data)) / len(data), chunks


def few_odd(chunks: list[float]) -> bool:
    low, high = CHUNK_RANGE
    return sum(not low <= ratio <= high for ratio in chunks) <= MAX_ODD_SHARE * len(chunks)


def in_band(ratio: float | None, size: int, bands: list[tuple[int, float, float]]) -> bool:
    band = bisect_right(bands, size, key=lambda b: b[0]) - 1
    return ratio is None or band < 0 or bands[band][1] <= ratio <= bands[band][2]


def _rate(doc_id, text):
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    rows = []
    for content in text:
        content = content or ""
        data = content.encode()
        words = data.split()
        whole, chunks = compression_ratios(data, compressor)
        mean = sum(chunks) / len(chunks) if chunks else None
        rows.append((
            len(words),
            len(content) - (len(data) - len(data.translate(None, SPACE))),
            len(data) - len(data.translate(None, SYMBOLS)),
            duplicate_lines(content),
            repeated_words(words),
            whole,
            mean,
            in_band(whole, len(data), WHOLE_BANDS) and in_band(mean, len(data), CHUNK_BANDS) and few_odd(chunks),
        ))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "whole_ratio", "chunk_ratio", "in_bands"]
    return {"doc_id": doc_id, **dict(zip(names, zip(*rows)))}


def screen(documents: DataFrame) -> DataFrame:
    """Rate every document by its words and how well it compresses.

    Returns ``doc_id``, the word statistics, ``whole_ratio``, ``chunk_ratio``,
    ``base_failed`` (too few words, or mostly repeated ones) and ``kept``.
    Null and empty texts have no words and fail.  Every row is rated alone, so
    null or repeated ids do no harm.
    """
    rated = map_batches(
        documents.select(F.col("doc_id").cast("long"), "text"),
        _rate,
        f"doc_id long, {STATISTICS}, whole_ratio double, chunk_ratio double, in_bands boolean",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return rated.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("in_bands")).drop("in_bands")


def screen_corpus(spark: SparkSession, source_root: str) -> DataFrame:
    """Apply the quality rules to the documents table."""
    return screen(read_table(spark, source_root, "documents"))
