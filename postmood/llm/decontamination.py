"""Find benchmark items inside documents, small edits included.

An item may appear with a few words changed, dropped or added. If at most
``e`` words differ, then of ``e + 1`` pieces of the item at least one appears
unchanged. All pieces are looked for at once; where one is found, a
bit-parallel edit distance over words checks the text around it.

In scripts that put no spaces between words every character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of an item's words that may differ.
ERROR_SHARE = 0.1
# Items that one pass over the documents looks for, so that what is sent to
# the executors is bounded however many items there are.
ITEMS_PER_PASS = 20_000

MATCHES_TYPE = "array<struct<item_id: bigint, n_errors: int, first_word: int>>"

_WORD = re.compile(r"\w+")
# Letters, vowel signs and digits of Chinese, Japanese, Thai, Lao, Burmese and Khmer.
_UNSPACED = (
    r"\u3005\u3007\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
    r"\u3041-\u3096\u3099\u309a\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\uff66-\uff9f"
    r"\u0e01-\u0e3a\u0e40-\u0e4e\u0e50-\u0e59\u0e81-\u0ece\u0ed0-\u0edf"
    r"\u1000-\u1049\u1050-\u109d\u1780-\u17d3\u17dd\u17e0-\u17e9"
)
_UNSPACED_CHARACTER = re.compile(f"[{_UNSPACED}]")
_WORD_OR_CHARACTER = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")


class Item(NamedTuple):
    item_id: int
    words: list[str]
    budget: int


def normalized_words(text: str) -> list[str]:
    """Lower-cased runs of letters, digits and underscores; the rest separates.

    Characters of scripts without spaces are words of their own.
    """
    word = _WORD if text.isascii() or not _UNSPACED_CHARACTER.search(text) else _WORD_OR_CHARACTER
    return word.findall(text.lower())


def pieces(item: Item) -> Iterator[tuple[int, list[str]]]:
    """The item cut into one more piece than its error budget, with their offsets."""
    count, length = item.budget + 1, len(item.words)
    bounds = [length * i // count for i in range(count + 1)]
    for start, stop in zip(bounds, bounds[1:], strict=False):
        yield start, item.words[start:stop]


def best_match(item: list[str], text: list[str]) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some run of ``text``, and where it ends.

    Myers' bit-parallel scan: the bits of two integers hold the differences
    between neighbouring cells of one column of the edit-distance table, so a
    column takes a few operations on whole integers.
    """
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, errors = full, 0, len(item)
    best = (errors, 0)
    for end, word in enumerate(text, 1):
        equal = places.get(word, 0)
        vertical = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        right_up = down | ~(diagonal | up)
        right_down = up & diagonal
        errors += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1, right_down << 1
        up = (right_down | ~(vertical | right_up)) & full
        down = right_up & vertical & full
        if errors < best[0]:
            best = (errors, end)
    return best


class Finder:
    """Looks for all items of one pass in a text."""

    def __init__(self, items: list[Item]):
        import ahocorasick

        self.items = items
        found: dict[str, list[tuple[int, int, int]]] = {}
        for number, item in enumerate(items):
            for offset, words in pieces(item):
                found.setdefault(f" {' '.join(words)} ", []).append((number, offset, len(words)))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.pieces.add_word(piece, uses)
        self.pieces.make_automaton()

    def matches(self, text: str | None) -> list[dict]:
        words = normalized_words(text or "")
        joined = f" {' '.join(words)} "
        best: dict[int, tuple[int, int]] = {}
        done: set[tuple[int, int]] = set()
        counted = position = 0
        for end, uses in self.pieces.iter(joined) if len(self.pieces) else ():
            position += joined.count(" ", counted, end)
            counted = end
            for number, offset, length in uses:
                item = self.items[number]
                start = position - length - offset
                # Places come in order, so no later one is better than an exact copy.
                if (number, start) in done or best.get(number, (1,))[0] == 0:
                    continue
                done.add((number, start))
                first = max(0, start - item.budget)
                around = words[first : start + len(item.words) + item.budget]
                errors, last = best_match(item.words, around)
                if errors <= item.budget:
                    place = max(0, first + last - len(item.words))
                    best[number] = min(best.get(number, (errors, place)), (errors, place))
        return [
            {"item_id": self.items[n].item_id, "n_errors": errors, "first_word": place}
            for n, (errors, place) in sorted(best.items())
        ]


def read_items(
    benchmark: DataFrame, item_id: str, text: str, error_share: float, min_words: int
) -> Iterator[list[Item]]:
    """The items in passes of about ``ITEMS_PER_PASS``, each held by the driver in turn."""
    rows = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    passes = max(1, -(-rows.count() // ITEMS_PER_PASS))
    for number in range(passes):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number)
        split = [(row.id, normalized_words(row.text)) for row in part.collect()]
        yield [
            Item(item, words, int(len(words) * error_share))
            for item, words in split
            if len(words) >= min_words
        ]


def matches_column(spark, text: Column, items: list[Item]) -> Column:
    """Per text, the items found in it."""
    shared = spark.sparkContext.broadcast([tuple(item) for item in items])

    @F.pandas_udf(MATCHES_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder([Item(*item) for item in shared.value])
        for texts in batches:
            yield pd.Series([finder.matches(t) for t in texts], dtype=object)

    return find(text)


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    error_share: float = ERROR_SHARE,
    min_words: int = 1,
    column: str = "matches",
) -> DataFrame:
    """``docs`` with an array of the benchmark items that each text holds.

    An entry has the item's id, the number of word edits (``n_errors``, at most
    ``error_share`` of the item's words, so none in short items) and the place
    of its first word. Case and punctuation are ignored. NULL or empty texts and
    items match nothing; repeated items are listed once per row of ``benchmark``.
    Ordinary text holds items of a word or two by chance: ``min_words`` leaves
    out shorter items on request. A column that already has the name is replaced.
    """
    parts = [
        matches_column(docs.sparkSession, F.col(text), items)
        for items in read_items(benchmark, item_id, item_text, error_share, min_words)
    ]
    return docs.withColumn(column, F.concat(*parts) if len(parts) > 1 else parts[0])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """One row per document and benchmark item found in it, with errors and place."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = with_benchmark_matches(texts, benchmark, **options)
    # Spark would run the search again in a filter below a plain inline().
    matches = found.select("key", F.inline_outer("matches")).where("n_errors IS NOT NULL")
    return matches.withColumnRenamed("key", key)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    found = with_benchmark_matches(docs, benchmark, column="_benchmark_matches", **options)
    return found.where(F.size("_benchmark_matches") == 0).select(*docs.columns)
