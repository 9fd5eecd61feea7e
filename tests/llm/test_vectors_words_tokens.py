"""Near vectors, spelling variants and token alignment against brute force on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from postmood.llm import near_vectors, spelling_variants, token_alignment

VECTORS = "vec_id bigint, embedding array<float>, label int, node string, h1 string, first string"


def components(ids, links):
    """The smallest id that links lead to, by repeated passes over all links."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.fixture(scope="module")
def vectors():
    """Groups of near and exact copies of random vectors under three labels, and odd vectors."""
    pick, rows = np.random.default_rng(3), []
    for _ in range(60):
        centre = pick.standard_normal(32)
        for _ in range(pick.integers(1, 12)):
            rows.append(centre * pick.uniform(0.1, 9) + pick.normal(0, 0.02, 32) * np.linalg.norm(centre) / 6)
    rows = [[float(np.float32(x)) for x in row] for row in rows]
    rows += rows[:15] * 4
    labels = [[None, 1, 1, 2, 3, 1][i % 6] for i in range(len(rows))]
    odd = [None, [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [], [1.0], [2.0], [-1.0]]
    rows, labels = rows + odd, labels + [1] * len(odd)
    ids = list(range(10, 10 + len(rows)))
    random.Random(1).shuffle(ids)
    return [(i, row, label, "x", "y", "z") for i, row, label in zip(ids, rows, labels, strict=True)]


def brute_force_links(rows):
    sound = {}
    for i, row, label, *_ in rows:
        if label is not None and row and all(x is not None and math.isfinite(x) for x in row) and any(row):
            full = np.array(row + [0.0] * (32 - len(row)))
            sound[i] = label, full / np.linalg.norm(full)
    return [
        (a, b)
        for a, (label, v) in sound.items()
        for b, (other, w) in sound.items()
        if a < b and label == other and v @ w >= near_vectors.COSINE
    ]


@pytest.mark.parametrize("block", [near_vectors.BLOCK, 5])
def test_near_vectors_match_brute_force(spark, vectors, block, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    links = brute_force_links(vectors)
    group = components([row[0] for row in vectors], links)
    counts = Counter(i for link in links for i in link)
    found = near_vectors.link_near_vectors(spark.createDataFrame(vectors, VECTORS)).collect()
    assert len(found) == len(vectors)
    assert {tuple(row) for row in found} == {(i, counts[i], group[i], group[i] == i) for i in group}
    assert max(counts.values()) > 8


def test_near_vectors_of_repeated_keys_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0], 1, "", "", "")] * 3 + [(None, [2.0, 4.0], 1, "", "", ""), (None, None, 1, "", "", "")]
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert Counter(map(tuple, found)) == {
        (1, 3, 1, True): 3, (None, 3, 1, False): 1, (None, 0, None, False): 1,
    }
    assert near_vectors.link_near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    useless = spark.createDataFrame([(1, None, 1, "", "", ""), (2, [1.0], None, "", "", "")], VECTORS)
    assert {tuple(row) for row in near_vectors.link_near_vectors(useless).collect()} == {
        (1, 0, 1, True), (2, 0, 2, True),
    }


def one_edit(a, b):
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = len(a) == len(b)
    return a != b and any(a[:i] + (b[i : i + 1]) + a[i + same :] == b for i in range(len(a) + 1))


def brute_force_variants(counts):
    rows = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_edit(word, other)]
        best = min(near, default=(0, None))
        has_form = -best[0] >= 5 * n
        rows[word] = [word, best[1] if has_form else None, word, n, len(near), -best[0] if has_form else None]
    for row in rows.values():
        while rows[row[2]][1]:
            row[2] = rows[row[2]][1]
    return {tuple(row) for row in rows.values()}


def test_spelling_variants_match_brute_force(spark, docs):
    pick = random.Random(8)
    counts = {}
    for stem in ("mañana", "garden", "gardens", "straße", "Äpfeln", "éléphant", "banane"):
        counts[stem] = pick.choice([5, 30, 900])
        for _ in range(25):
            at, letter = pick.randrange(len(stem)), pick.choice("aeñöz")
            near = pick.choice([stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]])
            counts[near] = pick.choice([3, 5, 6, 25, 27, 150])
    words = [word for word, n in counts.items() for _ in range(n)]
    pick.shuffle(words)
    texts = [" 1".join(words[i::7]) for i in range(7)] + [None, "", "...", "short"]
    wanted = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    found = spelling_variants.spelling_variants(docs(enumerate(texts))).collect()
    assert {tuple(row) for row in found} == brute_force_variants(wanted)
    assert len(found) == len(wanted)
    assert any(row.form and row.root != row.form for row in found)


def test_words_are_whole_runs_of_letters(spark, docs):
    text = "GARDEN garden-garden garden2 gardeñ ÀÉÎÕÜß àéîõüß xgardenx жgardenж " * 5
    found = {row.word: row.n for row in spelling_variants.word_counts(docs([(1, text), (1, None)])).collect()}
    assert found == {"garden": 25, "gardeñ": 5, "ÀÉÎÕÜß": 5, "àéîõüß": 5, "xgardenx": 5}
    assert spelling_variants.spelling_variants(docs([])).count() == 0


TEXTS = [
    "The gardener's 3 cats don't sleep, they jump!", "  two  spaces\n\n and\ttabs ", "日本語のテキスト と emoji 👩‍🌾🌱", "a",
    "<|endoftext|> <s> is plain text", "a mark ▁ that stands for a space", "", None, "x" * 3_000, " ", "naïve Straße",
    "The gardener's 3 cats don't sleep, they jump!", "zero\x00byte", "- " * 500,
]


def brute_force_alignment(texts):
    """All columns by the tokenizers' own libraries and plain loops over bytes."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = token_alignment.default_tokenizers()
    first, letters = Tokenizer.from_str(files.first.decode()), token_alignment.byte_letters()
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=files.second)

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows = []
    for text in texts:
        whole = f" {text or ''}".encode()
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = list(map(second_bytes, b))
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            rows.append(([], [], []))
            continue
        groups, at = defaultdict(lambda: ([], [])), 0
        ends_b = set(np.cumsum(list(map(len, bytes_b))).tolist())
        shared = sorted(ends_b & set(np.cumsum(list(map(len, bytes_a))).tolist()))
        for side, (ids, tokens) in enumerate([(a, bytes_a), (b, bytes_b)]):
            at = 0
            for i, token in zip(ids, tokens, strict=True):
                at += len(token)
                groups[next(end for end in shared if at <= end)][side].append(i)
        rows.append((a, b, [groups[end] for end in shared]))
    return rows


def test_token_links_match_brute_force(spark, docs):
    expected = brute_force_alignment(TEXTS)
    links = [Counter(pair for a, b in groups for pair in product(a, b)) for _, _, groups in expected]
    counts = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    files = token_alignment.default_tokenizers()
    table = docs(enumerate(TEXTS))
    found = {row.doc_id: row for row in token_alignment.token_links(table, files).collect()}
    groups = {row.doc_id: row.groups for row in token_alignment.align_tokens(table, files).collect()}
    assert len(found) == len(TEXTS)
    for i, ((a, b, cut), linked) in enumerate(zip(expected, links, strict=True)):
        assert groups[i] == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in cut)
        assert found[i][1:7] == (
            len(a), len(b), len(cut), sum(linked.values()),
            sum(times for pair, times in linked.items() if counts[pair] == best[pair[0]]),
            sum(times * counts[pair] for pair, times in linked.items()),
        )
        assert len(found[i].groups_sha256) == (64 if a else 0)
    assert not groups[5] and not groups[6] and groups[2]


def test_rare_pairs_are_counted_like_common_ones(spark, docs, monkeypatch):
    files, table = token_alignment.default_tokenizers(), docs(enumerate(TEXTS))
    expected = sorted(map(str, token_alignment.token_links(table, files).collect()))
    monkeypatch.setattr(token_alignment, "COMMON", 20)
    assert sorted(map(str, token_alignment.token_links(table, files).collect())) == expected
    assert token_alignment.token_links(docs([]), files).count() == 0
