"""Streaming jobs over order messages and landed lines.

Each function takes a streaming DataFrame and returns the streaming result;
the same functions run unchanged on a batch DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import messages as M
from quarry.operators.wordcount import space_words
from quarry.functions.text import whitespace_words


def running_totals(messages: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Cumulative exact sales and order count per province. In ``complete`` mode
    every province seen so far is emitted each batch; in ``update`` mode only
    the provinces the batch changed."""
    orders = M.parse_orders(M.dedupe_messages(messages, dedupe_within))
    return M.province_totals(orders)


def _with_lateness(messages: DataFrame, lateness: str | None) -> DataFrame:
    return messages if lateness is None else messages.withWatermark("timestamp", lateness)


def sliding_counts(messages: DataFrame, size: str = "6 seconds", slide: str = "4 seconds",
                   dedupe_within: str | None = None, lateness: str | None = None) -> DataFrame:
    """Orders per province in event-time sliding windows.

    Without ``lateness`` every window stays in state and late messages still
    update their windows; with it (e.g. ``"2 hours"``) windows the watermark
    has passed leave the state and later messages for them are dropped.
    """
    # The watermark is set after deduplication, whose output carries no
    # event-time metadata of its own.
    orders = M.parse_orders(_with_lateness(M.dedupe_messages(messages, dedupe_within), lateness))
    return M.sliding_windows(orders, size, slide).drop("sales")


WINDOW_SQL = """
SELECT window.start AS window_start, window.end AS window_end, province_id,
       count(*) AS orders, CAST(sum(CAST(order_price AS DECIMAL(38,2))) AS DECIMAL(18,2)) AS sales
FROM {view}
GROUP BY window(timestamp, '{size}', '{slide}'), province_id
"""


def window_sql(spark: SparkSession, messages: DataFrame, view: str | None = None,
               size: str = "6 seconds", slide: str = "4 seconds",
               lateness: str | None = None) -> DataFrame:
    """Orders and sales per province and sliding window, as SQL over a named
    streaming view of the parsed orders (``lateness`` as in :func:`sliding_counts`).
    The view is named per call unless ``view`` is given."""
    view = view or f"order_stream_{uuid.uuid4().hex[:8]}"
    M.parse_orders(_with_lateness(M.dedupe_messages(messages), lateness)).createOrReplaceTempView(view)
    return spark.sql(WINDOW_SQL.format(view=view, size=size, slide=slide))


def hourly_sales(messages: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Sales per province and hour of message time. The watermark trails the
    latest message time by ``lateness``; hours it has passed leave the state
    and later messages for them are dropped, which bounds the state. In
    append mode an hour is emitted once the watermark passes its end; in
    update mode every change is emitted."""
    orders = M.parse_orders(messages.withWatermark("timestamp", lateness)
                            .dropDuplicatesWithinWatermark(M.MESSAGE_ID))
    return M.sliding_windows(orders, "1 hour", "1 hour")


def batch_word_counts(batch: DataFrame, batch_id: int, per_path: bool = False,
                      line: str = "line") -> DataFrame:
    """Whitespace-word counts of one micro-batch only (``foreachBatch`` body)."""
    keys = ["path"] if per_path else []
    words = batch.select(*keys, F.explode(whitespace_words(F.col(line))).alias("word"))
    return (words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint")))


def batch_space_word_counts(batch: DataFrame, batch_id: int, line: str = "line") -> DataFrame:
    """Single-space word counts of one micro-batch only."""
    return (batch.select(F.explode(space_words(line)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def labelled_union(**streams: DataFrame) -> DataFrame:
    """The bag union of several line streams, each row labelled with its source."""
    out = None
    for source, df in streams.items():
        part = df.select(F.lit(source).alias("source"), F.col("line"))
        out = part if out is None else out.unionByName(part)
    return out


def console_report(batch: DataFrame, batch_id: int) -> None:
    """Print the batch time and every row, fetched one partition at a time."""
    print(f"-------- batch {batch_id} at {_dt.datetime.now(_dt.timezone.utc).isoformat()} --------")
    header = " | ".join(batch.columns)
    for n, row in enumerate(batch.toLocalIterator()):
        if n == 0:
            print(header)
        print(" | ".join(str(value) for value in row))


def event_bodies(events: DataFrame, body: str = "body", keep: Sequence[str] = ("headers",)) -> DataFrame:
    """Landed log-agent events (headers and ``body`` bytes) as text lines: the columns
    ``keep`` and ``line``, the body read as UTF-8 (invalid sequences as U+FFFD)."""
    return events.select(*keep, F.make_valid_utf8(F.col(body).cast("string")).alias("line"))


LOG_LEVELS = ["DEBUG", "INFO", "WARN", "ERROR"]


def log_entries(events: DataFrame) -> DataFrame:
    """``at, level, app`` of the log agents' events that are log entries, copies left out.

    An entry's text is ``time level app ...``. Its instant is the event's first header
    ``timestamp`` if that is 13 digits of epoch milliseconds, else when it was received.
    Events equal in all columns are copies. A stream remembers an entry by digests of its
    text and headers, not by the texts themselves.
    """
    words = whitespace_words(F.make_valid_utf8(F.col("body").cast("string")))
    stamp = F.get(F.filter("headers", lambda h: h["name"] == "timestamp"), F.lit(0))["value"]
    sent = F.when(stamp.rlike(r"^[0-9]{13}\z"), F.timestamp_millis(stamp.try_cast("bigint")))
    entries = events.select(
        "received_at", F.sha2("body", 256).alias("_body"), F.sha2(F.to_json("headers"), 256).alias("_headers"),
        F.coalesce(sent, F.col("received_at")).alias("at"),
        F.get(words, F.lit(1)).alias("level"), F.get(words, F.lit(2)).alias("app"))
    return (entries.where(F.col("level").isin(LOG_LEVELS) & F.col("app").isNotNull())
            .dropDuplicates(["received_at", "_body", "_headers"]).select("at", "level", "app"))


def hourly_log_levels(events: DataFrame) -> DataFrame:
    """``hour, app, entries, warnings, errors`` per UTC hour and application. Late events
    still count in their hour."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600)
    return (log_entries(events).groupBy(hour.alias("hour"), "app")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.col("level") == "WARN").alias("warnings"),
                 F.count_if(F.col("level") == "ERROR").alias("errors")))
