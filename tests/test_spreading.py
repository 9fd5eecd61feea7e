"""Values of words without labelled posts, against a dense solution of the same equations."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from postmood.functions.text import add_post_tokens
from postmood.operators.spreading import spread_lexicon
from postmood.plans import table_jobs as jobs

POSTS = "sentiment double, tokens array<string>, tweet_id bigint"


def spread_by_hand(posts, texts):
    """``word -> (count, value)`` from lists of (label, words) and of words."""
    total, used, seen = defaultdict(list), Counter(), Counter()
    for label, words in posts:
        for word in words or []:
            used[word] += 1
            total[word] += [] if label is None else [label]
    known = {word: sum(labels) / used[word] for word, labels in total.items() if labels}
    held = [Counter(words or []) for words in [words for _, words in posts] + texts]
    for words in held:
        seen.update(words)
    unknown = sorted(set(seen) - set(known))
    place = {word: i for i, word in enumerate(unknown)}
    matrix, right = np.zeros((len(unknown),) * 2), np.zeros(len(unknown))
    links = defaultdict(set)
    for words in held:
        for word in set(words) & set(place):
            for other, times in words.items():
                if other == word:
                    continue
                weight = words[word] * times
                links[word].add(other)
                matrix[place[word], place[word]] += weight
                if other in known:
                    right[place[word]] += weight * known[other]
                else:
                    matrix[place[word], place[other]] -= weight
    joined, new = set(), {word for word in unknown if links[word] & set(known)}
    while new:
        joined |= new
        new = {word for word in unknown if word not in joined and links[word] & joined}
    rows = [place[word] for word in sorted(joined)]
    values = dict(zip(sorted(joined), np.linalg.solve(matrix[np.ix_(rows, rows)], right[rows]))) if rows else {}
    return {word: (seen[word], values.get(word)) for word in unknown}


def agree(got, want):
    assert {row.word: row["count"] for row in got} == {word: count for word, (count, _) in want.items()}
    for row in got:
        value = want[row.word][1]
        if value is None or row.avg_sentiment is None:
            assert value is None and row.avg_sentiment is None, row
        else:
            assert row.avg_sentiment == pytest.approx(0.0 if abs(value) < 1e-5 else value, abs=1e-8)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_dir, folder):
    posts, texts = jobs.posts_table(spark, f"{data_dir}/{folder}"), jobs.probe_texts(spark, f"{data_dir}/{folder}")
    words = [row.tokens for row in add_post_tokens(texts.select("text")).collect()]
    want = spread_by_hand([(row.sentiment, row.tokens) for row in posts.collect()], words)
    agree(spread_lexicon(posts, texts).collect(), want)


def test_chains_and_words_without_a_known_partner(spark):
    posts = [(1.0, ["sun"], 1), (-1.0, ["rain"], 2), (None, ["fog", "mist"], 3), (None, None, 4), (None, ["alone", "alone"], 5)]
    # A chain of words leads from a good word to a bad one; two others meet only each other.
    texts = ["sun a1", "a1 a2", "a2 a3 a3", "a3 rain", "b1 b2", "", None]
    rows = spread_lexicon(spark.createDataFrame(posts, POSTS), spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    want = spread_by_hand([(label, words) for label, words, _ in posts], [t.split() if t else ([""] if t == "" else []) for t in texts])
    agree(rows, want)
    assert {row.word for row in rows if row.avg_sentiment is None} == {"fog", "mist", "alone", "b1", "b2", ""}


def test_empty_tables(spark):
    assert spread_lexicon(spark.createDataFrame([], POSTS), spark.createDataFrame([], "text string")).collect() == []
