"""Influence, audiences and sessions of accounts, against plain Python on whole tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from postmood.operators.influence import influential_accounts
from postmood.operators.timelines import author_sessions
from postmood.plans import table_jobs as jobs

POSTS = "tweet_id bigint, user string, timestamp timestamp, sentiment double"


def influence_by_hand(rows):
    links = defaultdict(set)
    for user, text in rows:
        for name in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text or ""):
            if user is not None and name != user:
                links[user].add(name)
    names = sorted(set(links) | {name for targets in links.values() for name in targets})
    share = dict.fromkeys(names, 1 / len(names)) if names else {}
    for _ in range(200):
        idle = sum(share[name] for name in names if not links.get(name))
        new = dict.fromkeys(names, (0.15 + 0.85 * idle) / len(names) if names else 0)
        for source, targets in links.items():
            for target in targets:
                new[target] += 0.85 * share[source] / len(targets)
        share = new
    return share, links


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_influence_solves_its_equation(spark, data_dir, folder):
    raw = jobs.raw_posts(spark, f"{data_dir}/{folder}")
    want, links = influence_by_hand([(row.user, row.text) for row in raw.select("user", "text").collect()])
    got = {row.user: row for row in influential_accounts(raw).collect()}
    assert got.keys() == want.keys() and want
    for name, row in got.items():
        assert row.influence == pytest.approx(want[name], rel=1e-3)
        assert row.mentioned_by == sum(name in targets for targets in links.values())
    assert sum(row.influence for row in got.values()) == pytest.approx(1)


def test_influence_in_a_ring_and_without_links(spark):
    ring = [("a", "@b @b"), ("b", "hi @c"), ("c", "@a @c"), ("d", "RT @a: x"), (None, "@e"), ("f", None)]
    raw = spark.createDataFrame(ring, "user string, text string")
    want, _ = influence_by_hand(ring)
    got = {row.user: row.influence for row in influential_accounts(raw).collect()}
    assert got == pytest.approx(want, rel=1e-3)
    assert influential_accounts(raw.where("user = 'f'")).count() == 0


def test_audience_is_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    authors = defaultdict(set)
    for row in jobs.posts_table(spark, folder).select("user", "timestamp").collect():
        if row.user is not None and row.timestamp is not None:
            authors[row.timestamp.date().replace(day=1)].add(row.user)
    got = {(row.first_month, row.last_month): row.authors for row in jobs.monthly_audiences(spark, folder).collect()}
    assert got.keys() == {(a, b) for a in authors for b in authors if a <= b}
    for (first, last), estimate in got.items():
        exact = set().union(*(names for month, names in authors.items() if first <= month <= last))
        assert estimate == pytest.approx(len(exact), rel=0.05)


def test_sessions_across_stretch_borders(spark):
    start = dt.datetime(2010, 5, 1, 23, 0)
    # The third post is exactly the pause after the second, the fourth a second later than that.
    minutes = [0, 29, 59, 89 + 1 / 60, 89 + 1 / 60]
    labels = [1.0, -1.0, None, 1.0, 0.0]
    rows = [(i, "a", start + dt.timedelta(minutes=m), s) for i, (m, s) in enumerate(zip(minutes, labels, strict=True))]
    got = author_sessions(spark.createDataFrame(rows[::-1], POSTS)).orderBy("started").collect()
    assert [(row.posts, row.avg_sentiment, row.change) for row in got] == [(3, 0.0, None), (2, 0.5, None)]
