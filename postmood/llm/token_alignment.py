"""Which tokens of one tokenizer stand for which tokens of another.

Every text is encoded by a byte-level BPE (the first tokenizer) and by a
SentencePiece model (the second). Places where tokens of both end cut a text
into groups, and all tokens of a group are linked with each other.

Both tokenizers mark the start of a word with a space, so a place where both
end and both go on with such a token is an anchor. Anchors split a text into
windows of about a word, and as words repeat, windows are aligned once and
remembered by their token ids.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.bpe import PATTERN
from postmood.llm.scratch import stored

# Windows that a task remembers; the least recently used one is forgotten.
REMEMBERED = 200_000
# The groups of a text are longer than the text, so only so many rows are held at a time.
ROWS_AT_ONCE = 256
# A pair found in at least one of so many links is common. There are never
# more common pairs than this, so they can be sent to every task.
COMMON = 500_000
# A pair of ids is kept in one number: the first id times this, plus the second.
SECOND = 1 << 32
# How a SentencePiece model writes a space.
SPACE_MARK = "\u2581"

ALIGNED_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
)


class Tokenizers(NamedTuple):
    """The vocabulary file of the first tokenizer and the model file of the second."""

    first: bytes
    second: bytes


def read_tokenizers(first: str, second: str) -> Tokenizers:
    """Read a ``tokenizers`` JSON file of a byte-level BPE and a SentencePiece ``.model`` file."""
    with open(first, "rb") as vocabulary, open(second, "rb") as model:
        return Tokenizers(vocabulary.read(), model.read())


def default_tokenizers() -> Tokenizers:
    folder = os.environ["TOKENIZER_DIR"]
    return read_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, have the letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Window(NamedTuple):
    """The groups of one window, written out, and its links as packed 64-bit numbers."""

    groups: str
    n_groups: int
    pairs: bytes


class Aligner:
    """Encodes texts by both tokenizers and aligns the tokens."""

    def __init__(self, tokenizers: Tokenizers):
        import sentencepiece
        import tiktoken

        vocabulary, letters = json.loads(tokenizers.first), byte_letters()
        special = {token["id"] for token in vocabulary["added_tokens"]}
        ranks = {
            bytes(map(letters.__getitem__, token)): rank
            for token, rank in vocabulary["model"]["vocab"].items()
            if rank not in special
        }
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.second)
        pieces = list(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            first_bytes[rank] = token
        second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.tokens = first_bytes, second_bytes
        self.sizes = tuple(list(map(len, tokens)) for tokens in self.tokens)
        self.lengths = tuple(map(np.array, self.sizes))
        self.opens = tuple(np.array([x.startswith(b" ") for x in tokens]) for tokens in self.tokens)
        self.window = lru_cache(REMEMBERED)(self.align_window)

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """The packed ids of both tokenizers, or none if the tokens do not give back the text's bytes."""
        if not text:
            return b"", b""
        first, second = self.first.encode_ordinary(" " + text), self.second.encode(text)
        whole = (" " + text).encode()
        same = self.first.decode_bytes(first) == whole == b"".join(map(self.tokens[1].__getitem__, second))
        return (packed(first), packed(second)) if same else (b"", b"")

    def align(self, first: bytes, second: bytes) -> list[Window]:
        """The windows of a text, in order, from its packed ids."""
        if not first:
            return []
        a, b = np.frombuffer(first, np.uint32), np.frombuffer(second, np.uint32)
        ends_a, ends_b = self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum()
        at = np.searchsorted(ends_b, ends_a[:-1])
        anchors = np.flatnonzero((ends_b[at] == ends_a[:-1]) & self.opens[0][a[1:]])
        anchors = anchors[self.opens[1][b[at[anchors] + 1]]]
        cuts_a = [0, *(4 * anchors + 4).tolist(), len(first)]
        cuts_b = [0, *(4 * at[anchors] + 4).tolist(), len(second)]
        window = self.window
        return [
            window(first[i:j], second[k:m])
            for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:], strict=False)
        ]

    def align_window(self, first: bytes, second: bytes) -> Window:
        """Cut a window wherever tokens of both tokenizers end."""
        size_a, size_b = self.sizes
        rest = iter(array("I", second))
        groups, pairs, a, b, ahead = [], [], [], [], 0
        for token in array("I", first):
            ahead += size_a[token]
            if not a:
                other = next(rest)
                ahead -= size_b[other]
                if not ahead:
                    # Most groups are one token on either side.
                    groups.append(f"{token}|{other}")
                    pairs.append(token * SECOND + other)
                    continue
                b = [other]
            a.append(token)
            while ahead > 0:
                b.append(next(rest))
                ahead -= size_b[b[-1]]
            if not ahead:
                groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
                pairs += [x * SECOND + y for x in a for y in b]
                a = []
        return Window(";".join(groups), len(groups), array("q", pairs).tobytes())


def align_tokens(docs: DataFrame, tokenizers: Tokenizers, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``key`` and the tokens of both tokenizers, aligned.

    ``n_a`` and ``n_b`` are the numbers of tokens, ``groups`` the groups in
    order as ``a1,a2|b1;a3|b2,b3``, ``n_groups`` and ``n_links`` the numbers of
    groups and links, ``pairs`` the different linked pairs of ids (first id
    times 2^32, plus the second) and ``times`` how often each is linked. No
    special tokens are made from text that spells them. Texts that are NULL or
    empty, or that a tokenizer cannot give back byte by byte, have no tokens.
    """
    everywhere = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(everywhere.value)
        for batch in batches:
            for part in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(part, ROWS_AT_ONCE)
                aligned = [aligned_row(aligner, text.as_py()) for text in rows.column("text")]
                columns = [pa.array(c, f.type) for c, f in zip(zip(*aligned, strict=True), ALIGNED_SCHEMA, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("key"), *columns], ["key", *ALIGNED_SCHEMA.names])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(
        align_rows,
        f"key {rows.schema['key'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, "
        "n_links bigint, groups string, pairs array<bigint>, times array<int>",
    ).withColumnRenamed("key", key)


def aligned_row(aligner: Aligner, text: str | None) -> tuple:
    """The columns of ``ALIGNED_SCHEMA`` for one text."""
    first, second = aligner.encode(text)
    windows = aligner.align(first, second)
    links = np.frombuffer(b"".join([w.pairs for w in windows]), np.int64)
    pairs, times = np.unique(links, return_counts=True)
    n_groups, groups = sum([w.n_groups for w in windows]), ";".join([w.groups for w in windows])
    return len(first) // 4, len(second) // 4, n_groups, len(links), groups, pairs, times.astype(np.int32)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each pair is linked, and whether its first id has no more frequent one.

    Columns: ``pair, n, is_best``.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    return counts.withColumn("first", F.shiftright("pair", 32)).selectExpr(
        "pair", "n", "n = max(n) OVER (PARTITION BY first) AS is_best"
    )


def link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """How well the corpus supports the links of each row: ``row, n_best, count_sum``.

    ``count_sum`` adds up, over a row's links, in how many rows their pair is
    linked; ``n_best`` is the number of links that are the most frequent ones
    of their first id. Rows without links are left out. ``aligned`` and
    ``counts`` should be stored tables, since they are read more than once.
    """
    total = counts.agg(F.sum("n").alias("total"))
    # One row, so the broadcast has a fixed size.
    shared = counts.join(F.broadcast(total)).withColumn("common", F.col("n") * COMMON >= F.col("total")).drop("total")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    common = F.broadcast(shared.where("common"))
    counted = links.join(common, "pair").unionByName(
        links.join(common, "pair", "left_anti").join(shared.where("NOT common"), "pair")
    )
    return counted.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("times")).alias("count_sum"),
    )


def token_links(docs: DataFrame, tokenizers: Tokenizers, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document how its tokens align and how usual its links are in the whole corpus.

    One row per row of ``docs``: ``key, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``, as :func:`align_tokens` and
    :func:`link_support` define them; the last is the hex SHA-256 of
    ``groups``, or empty without tokens. Repeated rows and keys each give a row
    and count as documents of their own.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    # Rows are numbered in the run that stores them, so the numbers never change.
    aligned = stored(
        align_tokens(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), tokenizers, "key").select(
            F.monotonically_increasing_id().alias("row"),
            "key", "n_a", "n_b", "n_groups", "n_links", "pairs", "times", digest.alias("groups_sha256"),
        ),
        "aligned-tokens",
    )
    support = link_support(aligned, stored(pair_counts(aligned), "pair-counts"))
    zero = F.lit(0).cast("bigint")
    return aligned.drop("pairs", "times").join(support, "row", "left").select(
        F.col("key").alias(key),
        "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )
