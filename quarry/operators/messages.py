"""Broker messages (Kafka source columns) and the order records they carry.

A message is identified by ``(topic, partition, offset)``; redelivered copies
share it and count once. Order values are ``orderId,provinceId,orderPrice``
text. Parsing is a set of column expressions, so the same functions serve
batch DataFrames and streaming ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import double_or_null, int_or_null, split_drop_trailing, trim_control, utf8_or_null

MESSAGE_ID = ["topic", "partition", "offset"]
MESSAGE_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                  "timestamp TIMESTAMP, timestampType INT")


def dedupe_messages(messages: DataFrame, within: str | None = None) -> DataFrame:
    """One row per message id.

    A batch DataFrame drops duplicates directly. A stream keeps, per topic
    partition, the ranges of offsets already seen (exact, with state that
    grows with offset gaps, not messages); with ``within`` (a delay such as
    ``"3 hours"``) it instead forgets ids once the event-time watermark passes
    them, and copies arriving later than that are no longer recognised.
    """
    if within is not None:
        return messages.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(MESSAGE_ID)
    if messages.isStreaming:
        from quarry.streaming.dedupe import dedupe_offset_ranges
        return dedupe_offset_ranges(messages)
    return messages.dropDuplicates(MESSAGE_ID)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text (null when absent or invalid), one row per id."""
    return dedupe_messages(messages).select(
        *MESSAGE_ID, "timestamp",
        utf8_or_null(F.col("key")).alias("key_text"),
        utf8_or_null(F.col("value")).alias("value_text"))


def _order_fields(messages: DataFrame) -> DataFrame:
    text = utf8_or_null(F.col("value"))
    fields = F.transform(split_drop_trailing(trim_control(text), ","), trim_control)
    with_f = messages.select("*", fields.alias("_f"))
    f = F.col("_f")
    ok_shape = f.isNotNull() & (F.size(f) == 3)
    province = int_or_null(F.get(f, 1), "int")
    price = double_or_null(F.get(f, 2))
    return with_f.select(
        "*",
        F.when(ok_shape, F.get(f, 0)).alias("order_id"),
        F.when(ok_shape, province).alias("province_id"),
        F.when(ok_shape, price).alias("order_price"),
        (ok_shape & province.isNotNull() & price.isNotNull()).alias("_valid"))


def parse_orders(messages: DataFrame) -> DataFrame:
    """Valid order messages: ``topic, partition, offset, timestamp, order_id,
    province_id, order_price``.

    Valid means UTF-8 text that, trimmed of U+0000-U+0020 and split on
    ``,`` (trailing empty fields dropped, each field trimmed), has exactly
    three fields with an INT province and a finite decimal price.
    """
    return (_order_fields(messages).where("_valid")
            .select(*MESSAGE_ID, "timestamp", "order_id", "province_id", "order_price"))


def order_rejects(messages: DataFrame) -> DataFrame:
    """The messages :func:`parse_orders` rejects, with their raw value."""
    return (_order_fields(messages).where(~F.col("_valid"))
            .select(*MESSAGE_ID, "timestamp", "value"))


# What may not stand in a line of a text file, with its code; the percent sign comes first.
LINE_CODES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]


def money(c) -> F.Column:
    """A price as an exact decimal, rounded half-up to cents. It is wider than the totals
    made of it, so a total that is too large for its column fails and none is left out."""
    return c.cast("decimal(38,2)")


def province_totals(orders: DataFrame) -> DataFrame:
    """``province_id, total, orders``: exact decimal sales and count per province."""
    return (orders.groupBy("province_id")
            .agg(F.sum(money(F.col("order_price"))).cast("decimal(18,2)").alias("total"),
                 F.count(F.lit(1)).alias("orders")))


def sliding_windows(orders: DataFrame, size: str, slide: str) -> DataFrame:
    """``window_start, window_end, province_id, orders, sales`` over event-time
    windows ``[start, start+size)`` starting every ``slide`` since the epoch."""
    return (orders.groupBy(F.window("timestamp", size, slide), "province_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(money(F.col("order_price"))).cast("decimal(18,2)").alias("sales"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "province_id", "orders", "sales"))


def price_quantiles(orders: DataFrame, quantiles=(0.5, 0.9, 0.99),
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate price quantiles per province with bounded-memory sketches.

    ``percentile_approx`` keeps a mergeable summary per task, returns actual
    prices, and its rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("order_price", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (orders.groupBy("province_id").agg(q.alias("_q"))
            .select("province_id", *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)]))


def partition_accounting(messages: DataFrame) -> DataFrame:
    """``partition, messages, first_offset, last_offset`` per partition of one
    topic. Input must hold each message once (see :func:`dedupe_messages`), so
    a plain count is the number of distinct offsets and works on streams."""
    return (messages.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def escape_breaks(text: Column) -> Column:
    """Text on one line: line breaks, and the percent sign itself, as ``%`` and two digits."""
    for plain, code in LINE_CODES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape_breaks(text: Column) -> Column:
    """The text that :func:`escape_breaks` was given."""
    for plain, code in reversed(LINE_CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def archive_lines(messages: DataFrame) -> DataFrame:
    """``day, line`` of each message with valid UTF-8 text: the text without
    trailing CR/LF, and the UTC date of the message timestamp."""
    text = utf8_or_null(F.col("value"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return (messages.select(utc_day.alias("day"),
                            F.regexp_replace(text, "[\\r\\n]+$", "").alias("line"))
            .where(F.col("line").isNotNull()))
