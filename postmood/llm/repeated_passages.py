"""Remove passages that already stand in an earlier document.

Every run of ``window`` words is compared with those of all other documents.
Most runs occur once, and a count-min sketch finds them cheaply: runs are
counted in a fixed number of cells, first by every task for its own documents,
then merged. A cell's count is never below that of a run in it, so runs in
cells counted once can be set aside and only the others are grouped exactly.

A run is counted under its mark, the smallest hash among the shorter runs
inside it. Equal runs have equal marks, and neighbouring runs mostly share
one, so there is about one count for every dozen words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postmood.llm.shingles import mix, run_hashes, word_hashes, words_of

WINDOW = 50
# Two rows of cells, one bit for each cell counted twice or more: 64 MB in all
# for every executor, whatever the size of the corpus. With many more marks
# than cells most runs pass, which costs time but loses nothing.
SKETCH_ROWS = 2
SKETCH_CELLS = 2**28
# Bits that one value of Spark's bitmap functions holds.
BITMAP_BITS = 32_768
# A run's place also carries part of its text's hash, so that rows with one id
# but different texts are told apart.
PLACE_BITS = np.uint64(40)


def window_marks(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of the half-length runs inside each run of ``window`` words."""
    part = max(1, window // 2)
    lowest, width, reach = run_hashes(hashes, part), 1, window - part + 1
    while width * 2 <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:]) if len(lowest) > width else lowest[:0]
        width *= 2
    rest = reach - width
    if rest:
        lowest = np.minimum(lowest[:-rest], lowest[rest:]) if len(lowest) > rest else lowest[:0]
    return lowest


def sketch_cells(marks: np.ndarray, row: int, cells: int) -> np.ndarray:
    """The cell of each mark in one row of the sketch, numbered through all rows."""
    return (mix(marks + np.uint64(row)) % np.uint64(cells)).astype(np.int64) + row * cells


def text_tag(hashes: np.ndarray) -> np.uint64:
    return mix(hashes.sum(dtype=np.uint64)[None])[0] >> PLACE_BITS << PLACE_BITS >> np.uint64(1)


def repeated_cells(docs: DataFrame, window: int, cells: int) -> np.ndarray:
    """One bit per sketch cell: set if runs of two or more documents fell into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, dtype=np.int64)]
            for text in batch.column("text"):
                marks = np.unique(window_marks(word_hashes(words_of(text.as_py())), window))
                found += [np.unique(sketch_cells(marks, row, cells)) for row in range(SKETCH_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["cell"])

    bitmaps = (
        docs.select("text")
        .mapInArrow(count, "cell bigint")
        .groupBy("cell")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .groupBy(F.expr(f"cell div {BITMAP_BITS}").alias("part"))
        .agg(F.bitmap_construct_agg(F.col("cell") % BITMAP_BITS).alias("bits"))
    )
    bits = np.zeros(-(-SKETCH_ROWS * cells // BITMAP_BITS) * BITMAP_BITS // 8, dtype=np.uint8)
    for row in bitmaps.toLocalIterator():
        start = row.part * BITMAP_BITS // 8
        bits[start : start + BITMAP_BITS // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits


def remove_repeated_passages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    cells: int = SKETCH_CELLS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed`` and the text ``kept``.

    A word is removed when it lies in a run of ``window`` words that also
    stands in a document with a smaller ``key``. Runs are judged on the texts
    as given. The remaining words are joined by single spaces; a text that
    loses nothing keeps its white space. NULL and short texts lose nothing.
    Documents without a key are never the earlier one and keep their text;
    rows with one key count as one document and do not repeat each other.
    Columns named in ``keep`` come back as a struct ``others``.
    """
    spark = docs.sparkSession
    others = F.struct(*[F.col(c) for c in keep]) if keep else F.lit(None).cast("boolean")
    rows = docs.select(
        F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"), others.alias("others")
    )
    known = rows.where("id IS NOT NULL AND text IS NOT NULL")
    sketch = spark.sparkContext.broadcast(repeated_cells(known, window, cells))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("id").to_numpy(), batch.column("text"), strict=True):
                hashes = word_hashes(words_of(text.as_py()))
                marks = window_marks(hashes, window)
                if not len(marks):
                    continue
                passed = np.ones(len(marks), dtype=bool)
                for row in range(SKETCH_ROWS):
                    cell = sketch_cells(marks, row, cells)
                    passed &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
                places = np.flatnonzero(passed)
                if len(places):
                    runs = run_hashes(hashes, window)[places]
                    more = mix(run_hashes(hashes[::-1], window)[::-1][places]) >> np.uint64(33)
                    tagged = places.astype(np.uint64) | text_tag(hashes)
                    out.append((runs.view(np.int64), more.astype(np.int32), np.full(len(places), doc), tagged.view(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*out, strict=True)],
                    ["run", "more", "id", "place"],
                )

    runs = known.mapInArrow(candidates, "run bigint, more int, id bigint, place bigint")
    # A join with the first document of every run would read and hash all texts once more.
    first = F.min("id").over(Window.partitionBy("run", "more"))
    removed = (
        runs.withColumn("first", first)
        .where("id > first")
        .groupBy("id")
        .agg(F.collect_list("place").alias("places"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                keep_rest(text.as_py(), places.values.to_numpy() if places.is_valid else None, window)
                for text, places in zip(batch.column("text"), batch.column("places"), strict=True)
            ]
            n_words, n_removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(kept, pa.string()),
                    batch.column("others"),
                ],
                ["id", "n_words", "n_removed", "kept", "others"],
            )

    kind = rows.schema["others"].dataType
    schema = (
        StructType()
        .add("id", "long")
        .add("n_words", "long")
        .add("n_removed", "long")
        .add("kept", "string")
        .add("others", kind)
    )

    cut_rows = rows.join(removed, "id", "left").mapInArrow(cut, schema).withColumnRenamed("id", key)
    return cut_rows if keep else cut_rows.drop("others")


def with_passages_removed(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with the same columns and repeated passages cut out of ``text``.

    A column ``n_chars`` is set to the new length. Documents of which nothing
    is left are dropped; those that were empty before stay.
    """
    columns = tuple(c for c in docs.columns if c not in (key, text))
    cut = remove_repeated_passages(docs, key, text, keep=columns or (key,), **options)
    rest = {c: F.col(f"others.`{c}`") for c in columns}
    if "n_chars" in rest:
        changed = F.length("kept").cast(docs.schema["n_chars"].dataType)
        rest["n_chars"] = F.when(F.col("n_removed") > 0, changed).otherwise(rest["n_chars"])
    values = {key: F.col(key).cast(docs.schema[key].dataType), text: F.col("kept"), **rest}
    return cut.where("n_removed = 0 OR n_removed < n_words").select(*[values[c].alias(c) for c in docs.columns])


def keep_rest(text: str | None, places: np.ndarray | None, window: int) -> tuple[int, int, str | None]:
    """Number of words, of removed words, and the text without the runs at ``places``."""
    words = words_of(text)
    if places is None:
        return len(words), 0, text
    tagged = places.view(np.uint64)
    tag = text_tag(word_hashes(words)) if words else np.uint64(0)
    starts = (tagged[(tagged ^ tag) < np.uint64(2**32)] ^ tag).astype(np.int64)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        starts + window, minlength=len(words) + 1
    )
    covered = np.cumsum(edges)[: len(words)] > 0
    removed = int(covered.sum())
    if not removed:
        return len(words), 0, text
    kept = b" ".join(word for word, gone in zip(words, covered.tolist(), strict=True) if not gone)
    return len(words), removed, kept.decode()
