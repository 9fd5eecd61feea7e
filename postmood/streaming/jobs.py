"""Structured Streaming versions of the batch jobs.

Sources are folders that new files arrive in, read with a declared schema.
Every job keeps its progress (and, for aggregates, its running state) in a
checkpoint folder, so a stopped job restarts where it left off. Sinks are
exactly-once: the Parquet file sink commits each batch through its own log,
and the keyed tables use per-batch folders that a replayed batch overwrites.

The ``start_*`` functions return the running ``StreamingQuery``; pass
``available_now=True`` (the default) to process what has arrived and stop,
or a ``processing_time`` such as ``"1 minute"`` to keep running. An optional
``query_name`` names the query; names must be unique among the session's
active queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postmood.operators.alerts import MIN_DECLINE, MIN_POSTS, WEEK, compared_weeks, daily_totals
from postmood.operators.posts import explode_words, prepare_posts
from postmood.operators.rankings import words_by_sentiment
from postmood.operators.scoring import sentiment_of_tweets
from postmood.operators.summaries import sentiment_measures, with_mean
from postmood.functions.time import utc_hour
from postmood.sources.posts import PROBE_TEXTS_DDL, POSTS_CSV_OPTIONS, RAW_POSTS_DDL
from postmood.streaming.tables import BATCH_COLUMN, batch_writer

POSTS_COLUMNS = ("tweet_id", "user", "text", "timestamp", "sentiment", "tokens")
LEXICON_COLUMNS = ("word", "count", "total_sentiment", "avg_sentiment")
USER_COLUMNS = ("user", "count", "total_sentiment", "avg_sentiment")
HOUR_COLUMNS = ("hour", "count", "total_sentiment", "avg_sentiment")
RANKING_COLUMNS = ("rank", "word", "count", "total_sentiment", "avg_sentiment")
SCORE_COLUMNS = ("text_id", "pos", "word", "found", "avg_sentiment", "count")
ALERT_COLUMNS = ("user", "date", "posts", "avg_sentiment", "decline", "alert")
WINDOW_COLUMNS = ("window_start", "window_end", "count", "total_sentiment", "avg_sentiment")


def raw_posts_stream(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw labelled posts arriving as files in ``source_dir``, six declared columns.

    Files are taken oldest first, so arrival order is file order.
    """
    reader = spark.readStream.schema(RAW_POSTS_DDL).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.options(**POSTS_CSV_OPTIONS)
    return reader.format(fmt).load(source_dir)


def probe_texts_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Probe texts (``text_id, text``) arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(PROBE_TEXTS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(
    writer: DataStreamWriter,
    checkpoint_dir: str,
    available_now: bool,
    processing_time: str | None,
    query_name: str | None,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest_posts(
    raw_stream: DataFrame,
    posts_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every arriving raw row, converted as in ``prepare_posts``, to ``posts_dir``.

    The file sink records each committed batch in its own log and readers
    of ``posts_dir`` only see committed files, so a restart neither loses
    nor duplicates a row.
    """
    posts = prepare_posts(raw_stream).select(*POSTS_COLUMNS)
    writer = posts.writeStream.format("parquet").outputMode("append").option("path", posts_dir)
    return _start(writer, checkpoint_dir, available_now, processing_time, query_name)


def start_word_sentiments(
    raw_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep the word lexicon up to date; read it with ``read_latest_rows(.., ["word"], ..)``.

    Running per-word counts and sums live in the checkpointed state store.
    After each batch the words whose figures changed are written to the
    table with their new running values.
    """
    words = explode_words(prepare_posts(raw_stream)).select("word", "sentiment")
    running = words.groupBy("word").agg(*sentiment_measures())
    writer = running.writeStream.outputMode("update").foreachBatch(
        batch_writer(table_dir, lambda df: with_mean(df).select(*LEXICON_COLUMNS))
    )
    return _start(writer, checkpoint_dir, available_now, processing_time, query_name)


def start_user_sentiments(
    raw_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep per-author counts and means up to date (NULL authors left out)."""
    posts = prepare_posts(raw_stream).where(F.col("user").isNotNull())
    running = posts.groupBy("user").agg(*sentiment_measures())
    writer = running.writeStream.outputMode("update").foreachBatch(
        batch_writer(table_dir, lambda df: with_mean(df).select(*USER_COLUMNS))
    )
    return _start(writer, checkpoint_dir, available_now, processing_time, query_name)


def start_sentiment_by_hour(
    raw_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep the UTC hour-of-day means up to date.

    Hours of the day never close, so a late post simply updates its hour;
    nothing is dropped for lateness.
    """
    posts = prepare_posts(raw_stream).where(F.col("timestamp").isNotNull())
    hourly = posts.select(utc_hour("timestamp").alias("hour"), "sentiment")
    running = hourly.groupBy("hour").agg(*sentiment_measures())
    writer = running.writeStream.outputMode("update").foreachBatch(
        batch_writer(table_dir, lambda df: with_mean(df).select(*HOUR_COLUMNS))
    )
    return _start(writer, checkpoint_dir, available_now, processing_time, query_name)


def start_top_words(
    raw_stream: DataFrame,
    ranking_dir: str,
    checkpoint_dir: str,
    min_samples: int = 2,
    limit: int = 20,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Publish the most positive words after every batch.

    The running lexicon is emitted whole each batch (complete mode; one row
    per word of a bounded vocabulary) and ranked with the batch
    ``words_by_sentiment``; read the newest ranking with
    ``read_latest_batch``.
    """
    words = explode_words(prepare_posts(raw_stream)).select("word", "sentiment")
    running = words.groupBy("word").agg(*sentiment_measures())

    def rank(lexicon: DataFrame) -> DataFrame:
        ranked = words_by_sentiment(
            with_mean(lexicon), positive=True, min_samples=min_samples, limit=limit
        )
        return ranked.select(*RANKING_COLUMNS)

    writer = running.writeStream.outputMode("complete").foreachBatch(
        batch_writer(ranking_dir, rank)
    )
    return _start(writer, checkpoint_dir, available_now, processing_time, query_name)


def start_mood_alerts(
    raw_stream: DataFrame,
    alerts_dir: str,
    checkpoint_dir: str,
    min_posts: int = MIN_POSTS,
    min_decline: float = MIN_DECLINE,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Report authors whose mood over the last week has dropped against the week before.

    After each batch the dates whose figures changed are written, with
    ``alert`` false where late posts refute an earlier alert. The standing
    alerts are the rows of ``read_latest_rows(.., ["user", "date"], ..)``
    with ``alert`` true. No post is too late to count.

    What the job remembers are totals per author and date. Every batch adds
    its own to ``daily_totals`` in the checkpoint folder, where a replayed
    batch overwrites them, and reads only the dates within two weeks of its
    posts.
    """
    days_dir = f"{checkpoint_dir.rstrip('/')}/daily_totals"
    write_days = batch_writer(days_dir, daily_totals)

    def report(batch: DataFrame, batch_id: int) -> None:
        write_days(batch, batch_id)
        days = batch.sparkSession.read.parquet(days_dir).where(F.col(BATCH_COLUMN) <= batch_id)
        first, last = days.where(F.col(BATCH_COLUMN) == batch_id).agg(F.min("date"), F.max("date")).first()
        reach = 2 * WEEK - 1
        near = days.where(
            F.col("date").between(
                F.date_sub(F.lit(first).cast("date"), reach), F.date_add(F.lit(last).cast("date"), reach)
            )
        )
        compared = compared_weeks(near, min_posts, min_decline, newest=BATCH_COLUMN)
        changed = compared.where(F.col(BATCH_COLUMN) == batch_id).select(*ALERT_COLUMNS)
        batch_writer(alerts_dir)(changed, batch_id)

    posts = prepare_posts(raw_stream).select("user", "timestamp", "sentiment")
    writer = posts.writeStream.foreachBatch(report)
    return _start(writer, checkpoint_dir, available_now, processing_time, query_name)


def start_score_texts(
    lexicon: DataFrame,
    texts_stream: DataFrame,
    scores_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Score arriving texts word by word against a lexicon built beforehand.

    ``lexicon`` is a static DataFrame, typically read from a stored table.
    A static side is otherwise evaluated again for every micro-batch, so it
    is persisted once here and every batch joins the same copy; Spark
    re-reads it from its source only if executors lose it. Over-long and
    NULL texts give no rows. Scored rows are appended to ``scores_dir``
    exactly once.
    """
    loaded = lexicon.select("word", "count", "avg_sentiment").persist()
    scored = sentiment_of_tweets(loaded, texts_stream).select(*SCORE_COLUMNS)
    writer = scored.writeStream.format("parquet").outputMode("append").option("path", scores_dir)
    return _start(writer, checkpoint_dir, available_now, processing_time, query_name)


def start_event_time_windows(
    raw_stream: DataFrame,
    windows_dir: str,
    checkpoint_dir: str,
    window: str = "1 hour",
    allowed_lateness: str = "6 hours",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Mean label per calendar window of event time, closed by a watermark.

    A window is written once, when the watermark (the latest event time seen
    minus ``allowed_lateness``) passes its end; posts arriving after their
    window closed are dropped. Posts without an instant are left out.
    Columns: ``window_start, window_end, count, total_sentiment,
    avg_sentiment``.
    """
    posts = prepare_posts(raw_stream).where(F.col("timestamp").isNotNull())
    windows = (
        posts.withWatermark("timestamp", allowed_lateness)
        .groupBy(F.window("timestamp", window).alias("window"))
        .agg(*sentiment_measures())
    )
    out = with_mean(windows).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "count",
        "total_sentiment",
        "avg_sentiment",
    )
    writer = out.writeStream.format("parquet").outputMode("append").option("path", windows_dir)
    return _start(writer, checkpoint_dir, available_now, processing_time, query_name)
