"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from postmood.llm import decontamination, near_duplicates, repeated_passages


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_force(rows, size, percent):
    group = {i: i for i, _ in rows}
    sets = {i: shingles(text, size) for i, text in rows}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i, _ in rows}


def test_groups_equal_brute_force(docs, prose):
    text, edited = prose
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two")]
    for start, edits in ((10, 1), (40, 3), (70, 6)):
        source = text(150)
        rows += [(start + i, edited(source, i % (edits + 1))) for i in range(20)]
    chain = text(120)
    for i in range(12):
        rows.append((200 - i, chain))
        chain = edited(chain, 2)
    rows += [(300 + i, text(30)) for i in range(20)]
    found = near_duplicates.group_near_duplicates(docs(rows), shingle_words=4, percent=85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == groups_by_force(rows, 4, 85)


def test_large_sets_of_nearly_equal_size_are_grouped(docs, prose):
    text, edited = prose
    rows = []
    # Around 1,024 shingles the width of the sketch doubles.
    for start, edits in ((10, 4), (30, 30)):
        source = text(1_020)
        rows += [(start + i, f"{edited(source, edits)} {text(i * 2)}") for i in range(8)]
    found = near_duplicates.group_near_duplicates(docs(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_force(rows, 5, 80)


def test_linked_sets_share_a_signature():
    pick = np.random.default_rng(3)
    for percent in (80, 85):
        for size in [*range(2, 60), 100, 317, 1_000]:
            # As many differences as a link allows, dealt to both sides.
            least = -(-percent * size // 100)
            shared = pick.choice(2**62, least, replace=False).astype(np.uint64)
            extra = pick.choice(2**62, size - least, replace=False).astype(np.uint64)
            cut = pick.integers(0, len(extra) + 1)
            a, b = (np.unique(np.concatenate([shared, part])) for part in (extra[:cut], extra[cut:]))
            found = [near_duplicates.signatures(x, percent) for x in (a, b)]
            assert len(extra) == 0 or len(np.intersect1d(*found)), (percent, size)


def test_folded_sketch_is_the_sketch_of_half_the_width(spark):
    shingles = np.unique(near_duplicates.mix(np.arange(1_500, dtype=np.uint64)))
    wide, narrow = (near_duplicates.parity(shingles, bits).tolist() for bits in (2_048, 1_024))
    row = spark.createDataFrame([(wide, narrow)], "wide array<bigint>, narrow array<bigint>")
    halved = near_duplicates.folded(F.col("wide"), F.array_size("narrow"))
    same = near_duplicates.folded(F.col("narrow"), F.array_size("wide"))
    assert tuple(row.select(halved, same).first()) == (narrow, narrow)


def test_groups_of_odd_tables(docs):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None)]
    found = near_duplicates.group_near_duplicates(docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 0, 0), (0, 2, 7), (7, 2, 7), (7, 2, 7)]
    assert near_duplicates.group_near_duplicates(docs([])).count() == 0


def test_missing_and_repeated_ids_hide_no_copies(docs, prose, spark):
    text, edited = prose
    first, second, other = text(150), text(150), text(150)
    rows = [(1, first), (2, second), (2, edited(first, 1)), (3, other), (3, other), (None, edited(second, 1)), (4, ""), (4, "")]
    found = near_duplicates.group_near_duplicates(docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.n_shingles) == [(0, 2), (1, 1), (2, 1), (2, 2), (3, 3), (3, 3)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs(rows), "")
    assert kept.schema == docs(rows).schema
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, first), (2, second), (3, other), (4, ""), (4, "")])


def cut_by_force(rows, window):
    first, out = {}, {}
    split = {i: (text or "").encode().split() for i, text in rows}
    for i in sorted(split):
        for j in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][j : j + window]), i)
    for i, words in split.items():
        gone = set()
        for j in range(len(words) - window + 1):
            if first[tuple(words[j : j + window])] < i:
                gone |= set(range(j, j + window))
        out[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    return out


def test_repeated_passages_equal_brute_force(docs, prose):
    text, _ = prose
    shared = text(30)
    rows = [(i, f"{text(i * 3)}  {shared}\n{text(5)}") for i in range(1, 12)]
    rows += [(20, shared), (21, None), (22, ""), (23, text(4)), (24, f"{shared} {shared}"), (25, "same " * 40)]
    for window in (7, 10):
        found = repeated_passages.remove_repeated_passages(docs(rows), window=window, cells=2**16).collect()
        cut = {r.doc_id: (r.n_words, r.n_removed, " ".join((r.kept or "").split())) for r in found}
        assert cut == cut_by_force(rows, window)


def test_a_full_sketch_changes_nothing(docs, prose):
    text, _ = prose
    shared = text(12)
    rows = [(i, f"{text(40)} {shared}") for i in range(8)]
    found = repeated_passages.remove_repeated_passages(docs(rows), window=10, cells=64).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 0} | dict.fromkeys(range(1, 8), 12)


def test_passages_cut_from_documents_keep_the_columns(docs, prose):
    text, _ = prose
    shared = text(12)
    table = docs([(2, f"{shared} end"), (1, shared), (3, shared), (None, shared), (4, None)])
    cut = repeated_passages.with_passages_removed(table, window=10, cells=2**12)
    assert cut.schema == table.schema
    assert sorted((r.doc_id or 0, r.text) for r in cut.collect() if r.text) == [(0, shared), (1, shared), (2, "end")]
    assert repeated_passages.with_passages_removed(table.limit(0), window=10, cells=2**12).count() == 0


def test_candidate_passages_are_hashed_once(docs, prose):
    text, _ = prose
    found = repeated_passages.remove_repeated_passages(docs([(1, text(20)), (2, text(20))]), window=10, cells=2**12)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # One pass finds the candidates and one cuts the texts.
    assert plan.count("MapInArrow") == 2


def test_passages_of_missing_and_repeated_ids(docs, prose):
    text, _ = prose
    shared, own = text(12), text(15)
    rows = [(None, shared), (2, shared), (2, f"{own} {shared}"), (2, shared), (3, f"{shared} {own}"), (3, None), (None, None)]
    found = repeated_passages.remove_repeated_passages(docs(rows), window=10, cells=2**12).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 0, 0), (0, 12, 0), (2, 12, 0), (2, 12, 0), (2, 27, 0), (3, 0, 0), (3, 27, 27)
    ]


def fewest_edits(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for word in text:
        new = [0]
        for i, other in enumerate(item):
            new.append(min(row[i] + (other != word), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_benchmark_items_are_found_with_small_edits(docs, prose, spark):
    text, edited = prose
    items = [(i, text(30)) for i in range(6)] + [(6, None), (7, ""), (8, "too short")]
    rows = [(i, f"{text(20)} {edited(items[i % 6][1], i // 6)} {text(20)}") for i in range(36)]
    rows += [(100, None), (101, ""), (102, items[0][1].upper().replace(" ", ", "))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_contamination(docs(rows), benchmark).collect()
    words = {i: decontamination.normalized_words(t or "") for i, t in rows}
    expected = {
        (i, item, edits)
        for i, _ in rows
        for item, t in items[:6]
        if (edits := fewest_edits(t.split(), words[i])) <= 3
    }
    assert {(r.doc_id, r.item_id, r.n_errors) for r in found} == expected
    clean = decontamination.drop_contaminated(docs(rows), benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in rows} - {i for i, _, _ in expected}
    assert clean.columns == docs(rows).columns
    assert decontamination.find_contamination(docs(rows), benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces_are_found(docs, prose, spark):
    text, _ = prose
    # Made-up questions.
    short, chinese = "Who built the red bridge?", "请问哪一座城市在去年夏天举办了最大的风筝节"
    benchmark = spark.createDataFrame([(1, short), (2, chinese), (3, "茶")], "item_id int, text string")
    rows = [
        (1, f"{text(20)} {short.lower()} {text(20)} {short}"),
        (2, f"{text(20)} who built the blue bridge {text(20)}"),
        (3, f"他说:{chinese}?没有人知道。"),
        (4, f"他说{chinese.replace('夏', '冬')}没有人知道"),
        (5, "没有人知道"),
        (6, "Tea 茶!"),
    ]
    found = decontamination.find_contamination(docs(rows), benchmark).collect()
    assert {tuple(r) for r in found} == {(1, 1, 0, 20), (3, 2, 0, 2), (4, 2, 1, 2), (6, 3, 0, 1)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs(rows), benchmark).collect()} == {2, 5}
