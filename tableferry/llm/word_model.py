"""Scores texts with a hashed maximum-entropy model of the next word.

A word is predicted in two steps, first its class, then the word within it.  Each
step chooses one of 128 outcomes by a softmax over weights that the context's
features (the words before, pairs of them and the word before the last one) look
up in a hashed table.  Frequent words have such classes of 128; all others are
classed by their endings and told apart by their counts.

What the model learns from the corpus are counts, which Spark gathers from every
text.  The weights are then fitted in rounds: tasks add up, each for its contexts,
how often the weights expect every outcome, and the driver moves the weights along
the difference to what was counted.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.batches import read_table, save, small_batches

FOLDS, HELD_OUT_FOLD = 7, 2
OUTCOMES = 128
# Words with weights of their own, in classes of OUTCOMES by frequency; the
# remaining classes are for endings.
FREQUENT_WORDS = 32 * OUTCOMES
ENDINGS = OUTCOMES - FREQUENT_WORDS // OUTCOMES
# Words whose counts every task knows; the counts of others are joined.
COMMON_WORDS = 1 << 17
# Context words told apart, and all symbols for context words.
CONTEXT_WORDS = 224
SYMBOLS = CONTEXT_WORDS + ENDINGS + 1
START = SYMBOLS - 1
TABLE_ROWS = 1 << 15
FEATURES = 4
ROUNDS = 12
RATE = 0.5
# Added to counts before they are compared, against weights fitted to few words.
PRIOR = 2.0
# Contexts that a task looks at together, and distinct words that it counts.
CONTEXTS_AT_ONCE = 8192
COUNTED_AT_ONCE = 500_000
FIT_TASKS = 3
# Table rows that a task hands to the driver in one piece.
ROWS_PER_PIECE = 256
# No word is empty, so the end of a text goes by the empty one.
END = b""


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def _ending_of(word: Column) -> Column:
    return F.crc32(F.substring(F.encode(word, "UTF-8"), -2, 2)) % ENDINGS


def words_of(text: str | None) -> list[bytes]:
    """Words end at ASCII white space; A-Z are lower-cased; one end follows."""
    return [*(text or "").encode().lower().split(), END]


def _hashed(kind: int, *values: np.ndarray) -> np.ndarray:
    mixed = np.full(len(values[0]), kind + 1, np.uint64)
    for value in values:
        mixed = (mixed ^ value.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(TABLE_ROWS - 1)).astype(np.int64) + 1


def features(contexts: np.ndarray) -> np.ndarray:
    """The table rows of each context's features; row 0 stands for none.

    A context below SYMBOLS squared is a pair of symbols and asks for a class;
    others hold a class and the symbol before, and ask for the word in it."""
    within = contexts >= SYMBOLS**2
    first, last = np.divmod(np.where(within, contexts - SYMBOLS**2, contexts), SYMBOLS)
    by_class = [_hashed(0, 0 * last), _hashed(1, last), _hashed(2, first), _hashed(3, first, last)]
    by_word = [_hashed(4, first), _hashed(5, first, last), 0 * last, 0 * last]
    return np.where(within, by_word, by_class).T


def _own_feature(contexts: np.ndarray) -> np.ndarray:
    """The table row of each context's pair, which few other contexts share."""
    return np.where(contexts >= SYMBOLS**2, *features(contexts).T[[1, 3]])


def log_chances(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural logarithms of the chances of all outcomes in each context."""
    sums = weights[features(contexts)].sum(axis=1)
    sums -= sums.max(axis=1, keepdims=True)
    return sums - np.log(np.exp(sums).sum(axis=1, keepdims=True))


class Vocabulary:
    """The common words, by falling count, and what is known of the others."""

    def __init__(self, words: list[bytes], counts: list[int], tokens: int, types: int, endings: dict[int, tuple[int, int]]):
        self.words, self.counts, self.tokens, self.types = words, np.array(counts, np.int64), tokens, types
        rank, ending = np.arange(len(words)), np.array([_ending(w) for w in words], np.int64)
        frequent = rank < FREQUENT_WORDS
        # the last entries serve words without a rank, whose code is ~ending
        self.symbol = np.concatenate([np.where(rank < CONTEXT_WORDS, rank, CONTEXT_WORDS + ending), CONTEXT_WORDS + np.arange(ENDINGS)[::-1]])
        self.word_class = np.concatenate([np.where(frequent, rank // OUTCOMES, OUTCOMES - ENDINGS + ending), OUTCOMES - 1 - np.arange(ENDINGS)])
        totals, once = np.array([endings.get(e, (0, 0)) for e in range(ENDINGS)], np.int64).T
        totals = totals - np.bincount(ending[frequent], self.counts[frequent], ENDINGS).astype(np.int64)
        # words seen once tell how likely a new one is; a class without words has only new ones
        self.new = np.where(totals > 0, np.clip(once / np.maximum(totals, 1), 1 / (totals + 1), 0.5), 1.0)
        self.share = (1 - self.new) / np.maximum(totals, 1)
        self._codes: _Codes | None = None

    def __getstate__(self):
        return {**self.__dict__, "_codes": None}

    def codes(self, texts: list[list[bytes]]) -> np.ndarray:
        """Ranks of common words, ``~ending`` for others."""
        if self._codes is None:
            self._codes = _Codes(zip(self.words, range(len(self.words))))
        return np.fromiter(map(self._codes.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        return ~_ending(word)


def _decisions(vocabulary: Vocabulary, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the context its class is chosen in, its class, and the
    context in which a frequent word is then chosen."""
    symbols = vocabulary.symbol[codes]
    last, before = np.roll(symbols, 1), np.roll(symbols, 2)
    last[starts] = before[starts] = START
    second = starts[starts + 1 < len(codes)] + 1
    before[second] = START
    classes = vocabulary.word_class[codes]
    return before * SYMBOLS + last, classes, SYMBOLS**2 + classes * SYMBOLS + last


def _starts(texts: list[list[bytes]]) -> np.ndarray:
    return np.cumsum([0, *map(len, texts)])[:-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "count"])

    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(words_of(text))
        if len(counts) > COUNTED_AT_ONCE:
            yield counted()
            counts.clear()
    yield counted()


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def _is_training() -> Column:
    return F.coalesce(_fold(F.col("doc_id")) != HELD_OUT_FOLD, F.lit(False))


class WordModel:
    """A fitted model: weights and vocabulary for the tasks, the table of all words' counts for Spark."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray, words: DataFrame):
        self.vocabulary, self.weights, self.words = vocabulary, weights, words


def train(documents: DataFrame) -> WordModel:
    """Fit the model on all documents outside the held-out fold."""
    spark = documents.sparkSession
    texts = small_batches(documents.where(_is_training()).select("text"))
    words = save(texts.mapInArrow(_count_words, "word string, count long").groupBy("word").agg(F.sum("count").alias("count")), "words")
    tokens, types = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = _common_words(words)
    by_ending = words.groupBy(_ending_of(F.col("word")).alias("e")).agg(F.sum("count").alias("n"), F.count_if(F.col("count") == 1).alias("once"))
    vocabulary = Vocabulary(
        [word.encode() for word in common.column("word").to_pylist()], common.column("count").to_pylist(), tokens, types,
        {row.e: (row.n, row.once) for row in by_ending.collect()},
    )
    return WordModel(vocabulary, _fit(_count_decisions(spark, texts, vocabulary)), words)


def _common_words(words: DataFrame) -> pa.Table:
    """The most frequent words, at most COMMON_WORDS, by falling count.

    How many words reach a count is summed in steps of a hundredth of a power of
    two, so that only words above the right step come to the driver."""
    step = F.floor(F.log2("count") * 100)
    reached, lowest = 0, None
    for row in words.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        reached += row.n
        if reached > COMMON_WORDS:
            break
        lowest = row.step
    return words.where(step >= F.lit(lowest)).toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _count_decisions(spark: SparkSession, texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """How often each outcome was chosen in each context: a row for every
    context, of which there are at most SYMBOLS times (SYMBOLS + OUTCOMES).

    Contexts that share their own feature lie together, so that few tasks have
    sums for the same table rows."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches):
        seen = np.zeros(SYMBOLS * (SYMBOLS + FREQUENT_WORDS // OUTCOMES) * OUTCOMES, np.int32)
        for batch in batches:
            tokens = [words_of(text) for text in batch.column("text").to_pylist()]
            codes = shared.value.codes(tokens)
            context, classes, within = _decisions(shared.value, codes, _starts(tokens))
            np.add.at(seen, context * OUTCOMES + classes, 1)
            frequent = (codes >= 0) & (codes < FREQUENT_WORDS)
            np.add.at(seen, within[frequent] * OUTCOMES + codes[frequent] % OUTCOMES, 1)
        chosen = np.flatnonzero(seen)
        for part in np.split(chosen, range(100_000, len(chosen), 100_000)):
            own = _own_feature(part // OUTCOMES).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"own": own, "decision": part.astype(np.int32), "count": seen[part].astype(np.int64)})

    counted = texts.mapInArrow(run, "own int, decision int, count long").groupBy("own", "decision").agg(F.sum("count").alias("count"))
    context = F.floor(F.col("decision") / OUTCOMES).cast("int").alias("context")
    outcomes = F.collect_list(F.struct((F.col("decision") % OUTCOMES).alias("outcome"), "count"))
    return save(counted.repartition(FIT_TASKS, "own").groupBy("own", context).agg(outcomes.alias("chosen")), "decisions")


def _fit(decisions: DataFrame) -> np.ndarray:
    """Weights under which every feature meets each outcome as often as counted."""
    weights = np.zeros((TABLE_ROWS, OUTCOMES), np.float32)
    counted = _summed(decisions, None)
    for _ in range(ROUNDS):
        expected = _summed(decisions, weights)
        for first in range(0, TABLE_ROWS, ROWS_PER_PIECE):
            rows = slice(first, first + ROWS_PER_PIECE)
            had, meets = counted[rows], expected[rows]
            weights[rows] += RATE * (had - meets) / (np.maximum(had, meets) + PRIOR)
        weights[0] = 0
    return weights


def _summed(decisions: DataFrame, weights: np.ndarray | None) -> np.ndarray:
    """Per table row and outcome, the counted choices, or with ``weights`` those
    that they expect.  Tasks hand over only the rows that their contexts use."""
    shared = decisions.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        sums = np.zeros((TABLE_ROWS, OUTCOMES))
        for batch in batches:
            contexts = batch.column("context").to_numpy().astype(np.int64)
            chosen = batch.column("chosen")
            place = np.repeat(np.arange(len(contexts)), np.diff(chosen.offsets.to_numpy()))
            outcome, count = (v.to_numpy(zero_copy_only=False) for v in chosen.flatten().flatten())
            times = np.zeros((len(contexts), OUTCOMES))
            times[place, outcome] = count
            for part in np.split(np.arange(len(contexts)), range(CONTEXTS_AT_ONCE, len(contexts), CONTEXTS_AT_ONCE)):
                own = times[part]
                if shared.value is not None:
                    own = own.sum(axis=1, keepdims=True) * np.exp(log_chances(shared.value, contexts[part]))
                for row in features(contexts[part]).T:
                    np.add.at(sums, row, own)
        used = np.flatnonzero(sums.any(axis=1))
        for rows in np.split(used, range(ROWS_PER_PIECE, len(used), ROWS_PER_PIECE)):
            yield pa.RecordBatch.from_pydict({"rows": [rows.astype("<i4").tobytes()], "sums": [sums[rows].astype("<f4").tobytes()]})

    total = np.zeros((TABLE_ROWS, OUTCOMES), np.float32)
    for part in decisions.coalesce(FIT_TASKS).mapInArrow(run, "rows binary, sums binary").collect():
        total[np.frombuffer(part.rows, "<i4")] += np.frombuffer(part.sums, "<f4").reshape(-1, OUTCOMES)
    shared.destroy()
    return total


SCORED = "row long, doc_id long, n_tokens long, n_known long, plain double, chance double, rare array<string>"


def score_texts(documents: DataFrame, model: WordModel) -> DataFrame:
    """Base-10 logarithms of the chances of all texts.

    ``doc_id``; ``held_out``: not learned from (so are rows without an id);
    ``n_tokens``: words and one end; ``n_known``: those that occur in the texts
    learned from; ``train_tokens``: how many these hold; ``base_score``: by word
    counts alone, plus one each; ``score``: by the model.  All words never seen
    count as one, in both scores.  Null and empty texts are their end alone;
    repeated rows are scored each.  With nothing learned all scores are 0.
    """
    vocabulary = model.vocabulary
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model.weights))

    def run(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            if batch.num_rows:
                yield _score_batch(*shared.value, batch, row)
                row += batch.num_rows

    texts = small_batches(documents.select(F.col("doc_id").cast("long"), "text"))
    scored = save(texts.mapInArrow(run, SCORED), "scored")
    spark = documents.sparkSession
    new = spark.createDataFrame(
        [(e, float(n), float(s)) for e, (n, s) in enumerate(zip(vocabulary.new, vocabulary.share))], "ending long, new double, share double"
    )
    # words that few texts hold: their counts decide between the words of a class
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.words, "word", "left")
    rare = rare.withColumn("ending", _ending_of(F.col("word"))).join(F.broadcast(new), "ending").groupBy("row").agg(
        F.count("count").alias("more_known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("more_plain"),
        F.sum(F.log10(F.coalesce(F.col("count") * F.col("share"), F.col("new")))).alias("more_chance"),
    )
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        (~F.coalesce(_fold(F.col("doc_id")) != HELD_OUT_FOLD, F.lit(False))).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("plain") + F.coalesce("more_plain", F.lit(0.0))).alias("base_score"),
        (F.col("chance") + F.coalesce("more_chance", F.lit(0.0))).alias("score"),
    )


def _score_batch(vocabulary: Vocabulary, weights: np.ndarray, batch: pa.RecordBatch, first_row: int) -> pa.RecordBatch:
    """Scores but for what the counts of rare words add."""
    tokens = [words_of(text) for text in batch.column("text").to_pylist()]
    codes, starts, sizes = vocabulary.codes(tokens), _starts(tokens), np.array([*map(len, tokens)])
    context, classes, within = _decisions(vocabulary, codes, starts)
    common, frequent = codes >= 0, (codes >= 0) & (codes < FREQUENT_WORDS)
    plain, chance = np.zeros(len(codes)), np.zeros(len(codes))
    if vocabulary.tokens:
        plain[common] = np.log10(vocabulary.counts[codes[common]] + 1)
        chance = _chosen(weights, context, classes)
        chance[frequent] += _chosen(weights, within[frequent], codes[frequent] % OUTCOMES)
        counted = common & ~frequent
        share = vocabulary.share[classes[counted] - (OUTCOMES - ENDINGS)]
        chance[counted] += np.log10(vocabulary.counts[codes[counted]] * share)
    rare = [[w.decode() for w, known in zip(words, common[s : s + len(words)].tolist()) if not known] for words, s in zip(tokens, starts)]
    columns = {
        "row": first_row + np.arange(len(tokens)), "doc_id": batch.column("doc_id"), "n_tokens": sizes,
        "n_known": np.add.reduceat(common, starts, dtype=np.int64),
        "plain": np.add.reduceat(plain, starts) - sizes * np.log10(vocabulary.tokens + vocabulary.types + 1),
        "chance": np.add.reduceat(chance, starts), "rare": pa.array(rare, pa.list_(pa.string())),
    }
    return pa.RecordBatch.from_pydict(columns)


def _chosen(weights: np.ndarray, contexts: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """Base-10 logarithms of the chances of these outcomes, contexts that repeat computed once."""
    distinct, place = np.unique(contexts, return_inverse=True)
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], range(0, len(distinct) + CONTEXTS_AT_ONCE, CONTEXTS_AT_ONCE))
    found = np.empty(len(contexts))
    for number, (start, end) in enumerate(zip(ends, ends[1:])):
        own, first = order[start:end], number * CONTEXTS_AT_ONCE
        chances = log_chances(weights, distinct[first : first + CONTEXTS_AT_ONCE])
        found[own] = chances[place[own] - first, outcomes[own]]
    return found / np.log(10)


def score_corpus(spark: SparkSession, source_root: str) -> DataFrame:
    """Score the documents table with a model trained on most of it."""
    documents = read_table(spark, source_root, "documents")
    return score_texts(documents, train(documents))
