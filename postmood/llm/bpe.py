"""Byte-level BPE token ids of whole texts, and texts back from ids.

A text is first split by the tokenizer's pattern into pre-tokens, each encoded
on its own. Long texts are cut into overlapping chunks that are split in
parallel. A chunk may start inside a pre-token, but its boundaries soon agree
with those of the chunk before; the two are joined at the first boundary they
share, which gives exactly the pre-tokens of the uncut text. Decoding
concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

# The split pattern of the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Codec:
    """Encodes texts to packed ids and decodes packed ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        import tiktoken

        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        # The regex module's \s has more characters than the Unicode white space meant here.
        spelled_out = PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self.pattern = regex.compile(spelled_out)
        self.tokens = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def encode_pieces(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Where each pre-token ends in the text and in the ids, and the ids."""
        pieces = self.pattern.findall(text)
        packed = [self.encode(piece) for piece in pieces]
        ends = np.cumsum(np.fromiter(map(len, pieces), dtype=np.int64))
        return ends, np.cumsum(np.fromiter(map(len, packed), dtype=np.int64)), b"".join(packed)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    key: str = "doc_id",
    text: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """One row per input row: ``key`` and ``ids``, its token ids as packed 32-bit integers.

    The ids are little-endian and unsigned. No special tokens are made from
    text that spells them. NULL and empty texts have empty ids; repeated rows
    give repeated rows. Texts of up to ``chunk_chars`` are encoded where they
    are; longer ones are spread over tasks in overlapping chunks, each
    distinct text once however many rows hold it.
    """
    ranks_everywhere = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks_everywhere.value)
        for batch in batches:
            ids = [codec.encode(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(ids, pa.binary())], ["key", "ids"]
            )

    key_type = rows.schema["key"].dataType.simpleString()
    short = rows.where(~is_long).mapInArrow(encode_rows, f"key {key_type}, ids binary")

    def encode_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks_everywhere.value)
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends, id_ends, ids = codec.encode_pieces(row.chunk)
                yield pd.DataFrame(
                    {
                        "hash": [row.hash],
                        "start": [row.start],
                        "chunk": [row.chunk],
                        "ends": [row.start + ends],
                        "id_ends": [id_ends],
                        "ids": [ids],
                    }
                )

    def join_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("start")
        codec = Codec(ranks_everywhere.value)
        return pd.DataFrame(
            {
                "hash": [chunks["hash"].iloc[0]],
                "ids": [stitch(list(chunks.itertuples(index=False)), codec)],
            }
        )

    long_rows = rows.where(is_long).withColumn("hash", F.sha2("text", 256))
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    encoded = (
        long_rows.select("hash", "text")
        .dropDuplicates(["hash"])
        .select("hash", "text", F.explode(starts).alias("start"))
        .select(
            "hash",
            F.col("start").cast("bigint").alias("start"),
            F.substring("text", F.col("start") + 1, F.lit(chunk_chars + overlap_chars)).alias("chunk"),
        )
        .repartition("hash", "start")
        .mapInPandas(
            encode_chunks,
            "hash string, start bigint, chunk string, ends array<bigint>, id_ends array<bigint>, ids binary",
        )
        .groupBy("hash")
        .applyInPandas(join_chunks, "hash string, ids binary")
    )
    long = long_rows.select("key", "hash").join(encoded, "hash").select("key", "ids")
    return short.unionByName(long).withColumnRenamed("key", key)


def stitch(chunks: Iterable, codec: Codec) -> bytes:
    """The ids of a text from the ids of its overlapping chunks, in order.

    Each chunk has ``start``, its text ``chunk``, and per pre-token where it
    ends in the text (``ends``) and in the chunk's ``ids`` (``id_ends``). The
    last pre-token of a chunk may be cut off and the one before it may be white
    space that looked ahead, so their ends prove nothing. Where two chunks
    share no boundary (one endless word), the pre-tokens of the first are
    carried on through the text of the next.
    """
    done: list[bytes] = []
    ends = id_ends = np.empty(0, dtype=np.int64)
    ids, text, start, taken, position = b"", "", 0, 0, 0
    for chunk in chunks:
        own_ends, own_id_ends = np.asarray(chunk.ends), np.asarray(chunk.id_ends)
        if not text:
            ends, id_ends, ids, text, start = own_ends, own_id_ends, chunk.ids, chunk.chunk, chunk.start
            continue
        shared, at, own_at = np.intersect1d(ends[:-2], own_ends[:-2], return_indices=True)
        if len(shared) and shared[-1] > position:
            first = int(np.searchsorted(shared, position, side="right"))
            done.append(ids[taken : id_ends[at[first]]])
            position, taken = int(shared[first]), int(own_id_ends[own_at[first]])
            ends, id_ends, ids, text, start = own_ends, own_id_ends, chunk.ids, chunk.chunk, chunk.start
        else:
            # Go on from the last certain boundary with the next chunk's text.
            sure = int(np.searchsorted(ends, position, side="right"))
            last = max(sure, len(ends) - 2)
            if last > sure:
                done.append(ids[taken : id_ends[last - 1]])
                position = int(ends[last - 1])
            text = text[position - start :] + chunk.chunk[start + len(text) - chunk.start :]
            start, taken = position, 0
            ends, id_ends, ids = codec.encode_pieces(text)
            ends = start + ends
    done.append(ids[taken:])
    return b"".join(done)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``tokens`` with a column ``decoded``: the bytes that its packed ``ids`` stand for.

    Bytes, not text, since ids cut out of a longer list may end inside a
    character. NULL ids decode to no bytes.
    """
    ranks_everywhere = tokens.sparkSession.sparkContext.broadcast(ranks)
    others = [c for c in tokens.columns if c != "decoded"]

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks_everywhere.value)
        for batch in batches:
            decoded = [codec.decode(x or b"") for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"]
            )

    kept = tokens.select(*others)
    return kept.mapInArrow(decode_rows, StructType([*kept.schema, StructField("decoded", BinaryType())]))
