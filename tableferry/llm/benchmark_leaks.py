"""Find benchmark items inside documents, small edits included.

An item may differ from a passage in a share of its characters.  Cut into one
piece more than that many edits, at least one piece survives any such change,
so exact hits of the pieces lead to every possible place.  There the edit
distance is computed, a whole column of it at a time, in the bits of an
integer.  Short items, which allow no edit, are found as they are, symbols
included.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.batches import filter_texts, map_batches, read_table

# Edits allowed for each hundred characters of an item.
EDIT_PERCENT = 5
# Shorter items, as compared, must match exactly and with their symbols: without
# them, C++ would be in every text with a c.
MIN_CHARACTERS = 24
# Benchmark characters searched for in one pass over the documents; a larger
# benchmark takes more passes, so what each task holds stays bounded.
BLOCK_CHARACTERS = 2_000_000
WORD = re.compile(r"\w+")
# Next to a short item these would belong to a longer term.
TERM_CHARACTER = re.compile(r"[\w+*/=<>|^~$#%&@-]")

MATCHES = "doc_id long, item_id long, distance long, item_length long, start long, passage string"


def compared_form(text: str | None) -> str:
    """Lower-case words with single spaces, so that layout and punctuation don't count."""
    return " ".join(WORD.findall((text or "").lower()))


def exact_form(text: str | None) -> str:
    """The lower-case text with single spaces, symbols kept."""
    return " ".join((text or "").lower().split())


class Pattern:
    """One item, prepared for the bit-parallel distance."""

    def __init__(self, text: str):
        self.text, self.length = text, len(text)
        self.edits = self.length * EDIT_PERCENT // 100
        self.bits: dict[str, int] = defaultdict(int)
        for i, character in enumerate(text):
            self.bits[character] |= 1 << i

    def pieces(self) -> list[tuple[int, str]]:
        """Offset and text of each piece; one more than the edits allowed."""
        cuts = [self.length * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def best_end(self, window: str) -> tuple[int, int]:
        """The least distance to any part of the window, and where that part ends."""
        full, top = (1 << self.length) - 1, 1 << (self.length - 1)
        plus, minus, score = full, 0, self.length
        best = (score, 0)
        for end, character in enumerate(window, 1):
            equal = self.bits.get(character, 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up = minus | ~(horizontal | plus)
            down = plus & horizontal
            if up & top:
                score += 1
            elif down & top:
                score -= 1
                best = min(best, (score, end))
            up, down = up << 1, down << 1
            plus = (down | ~(vertical | up)) & full
            minus = up & vertical & full
        return best


def _automaton(places: dict[str, list]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for piece, where in places.items():
        found.add_word(piece, (len(piece), where))
    found.make_automaton()
    return found


class LeakFinder:
    def __init__(self, items: list[tuple[int | None, str | None]]):
        """``items``: ids and whole texts."""
        forms = [(item, compared_form(text), exact_form(text)) for item, text in items]
        long = [(item, form) for item, form, _ in forms if len(form) >= MIN_CHARACTERS]
        short = [(item, exact) for item, form, exact in forms if len(form) < MIN_CHARACTERS and exact]
        self.items = [(item, Pattern(text)) for item, text in long + short]
        self.reverse = [Pattern(text[::-1]) for _, text in long]
        pieces, whole = defaultdict(list), defaultdict(list)
        for number, (_, pattern) in enumerate(self.items[: len(long)]):
            for offset, piece in pattern.pieces():
                pieces[piece].append((number, offset))
        for number, (_, text) in enumerate(short, len(long)):
            whole[text].append(number)
        self.pieces, self.whole = _automaton(pieces), _automaton(whole)

    def find(self, text: str | None) -> dict[int, tuple[int, int, str]]:
        """The best match of each item: distance, start and passage."""
        found = self._short_items(exact_form(text)) if len(self.whole) else {}
        return found | self._long_items(compared_form(text)) if len(self.pieces) else found

    def _short_items(self, text: str) -> dict[int, tuple[int, int, str]]:
        found: dict[int, tuple[int, int, str]] = {}
        for last, (size, numbers) in self.whole.iter(text):
            start = last + 1 - size
            beside = text[max(start - 1, 0) : start] + text[last + 1 : last + 2]
            if numbers[0] not in found and not TERM_CHARACTER.search(beside):
                found |= dict.fromkeys(numbers, (0, start, text[start : last + 1]))
        return found

    def _long_items(self, text: str) -> dict[int, tuple[int, int, str]]:
        found: dict[int, tuple[int, int, str]] = {}
        tried = set()
        for last, (size, places) in self.pieces.iter(text):
            for number, offset in places:
                start = last + 1 - size - offset
                if (number, start) in tried or found.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                match = self._verify(number, start, text)
                if match:
                    found[number] = min(match, found.get(number, match))
        return found

    def _verify(self, number: int, start: int, text: str) -> tuple[int, int, str] | None:
        pattern = self.items[number][1]
        if text.startswith(pattern.text, max(start, 0)):
            return 0, max(start, 0), pattern.text
        if not pattern.edits:
            return None
        first = max(start - pattern.edits, 0)
        window = text[first : start + pattern.length + pattern.edits]
        distance, end = pattern.best_end(window)
        if distance > pattern.edits:
            return None
        _, size = self.reverse[number].best_end(window[:end][::-1])
        return distance, first + end - size, window[end - size : end]


def _finders(benchmark: DataFrame) -> Iterator[Callable[[], LeakFinder]]:
    """A finder for each block of the benchmark, built once in every task."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("length(text) > 0")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARACTERS + 1
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        shared = benchmark.sparkSession.sparkContext.broadcast([(row.item_id, row.text) for row in block])
        yield _built_once(shared)


def _built_once(shared: Broadcast) -> Callable[[], LeakFinder]:
    built: list[LeakFinder] = []

    def finder() -> LeakFinder:
        if not built:
            built.append(LeakFinder(shared.value))
        return built[0]

    return finder


def _search(documents: DataFrame, finder: Callable[[], LeakFinder]) -> DataFrame:
    def search(doc_id, text):
        rows = []
        for doc, content in zip(doc_id, text):
            for number, (distance, start, passage) in sorted(finder().find(content).items()):
                item, pattern = finder().items[number]
                rows.append((doc, item, distance, pattern.length, start, passage))
        names = [part.split()[0] for part in MATCHES.split(", ")]
        return dict(zip(names, zip(*rows))) if rows else {name: [] for name in names}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), search, MATCHES)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, one row for each such pair.

    ``doc_id``, ``item_id``, ``distance`` in edits, ``item_length``, ``start``
    and ``passage``: the best match, in the compared form (short items: in lower
    case with single spaces).  An item of one common word is in every text with
    that word.  Null and blank items match nothing, null and empty texts hold
    nothing, and repeated rows on either side are reported each.  Without items
    there are no rows.
    """
    return reduce(DataFrame.union, [_search(documents, finder) for finder in _finders(benchmark)])


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for finder in _finders(benchmark):
        documents = filter_texts(documents, _clean_texts(finder))
    return documents


def _clean_texts(finder: Callable[[], LeakFinder]) -> Callable[[list[str | None]], list[bool]]:
    return lambda texts: [not finder().find(text) for text in texts]


def check_corpus(spark: SparkSession, source_root: str) -> DataFrame:
    """Search the documents table for the items of the benchmark table."""
    return find_leaks(read_table(spark, source_root, "documents"), read_table(spark, source_root, "benchmark"))
