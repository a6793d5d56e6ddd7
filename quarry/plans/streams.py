"""Order-message and line streams, run over the stored tables as file streams.

Each job reads a table of the data folder as a stream (a broker topic or a
landing folder in production), runs the streaming query until the available
input is consumed, and returns the final result read back from its sink. The
checkpoint and sink live in a new folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import messages as M
from quarry.operators.lines import landed
from quarry.session import fresh_dir, hadoop_path, read_table
from quarry.streaming import jobs as J
from quarry.streaming.runner import (batch_folder_writer, last_batch, latest_per_key,
                                     file_stream, read_batches, run_to_end, start_to_end, table_stream)
from quarry.streaming.stored import current_table_writer, read_current

ORDER_TOPIC_TABLE = "order_msgs"
WINDOW_KEY = ["window_start", "window_end", "province_id"]
TOTALS_SCHEMA = "province_id INT, total DECIMAL(18,2), orders BIGINT"


def state_partitions(spark: SparkSession) -> int:
    """Shuffle and state partitions for the streams here: one per core."""
    return spark.sparkContext.defaultParallelism


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_dir(spark, name)
    return f"{root}/checkpoint", f"{root}/out"


def _batches(spark: SparkSession, name: str, result: DataFrame, mode: str) -> DataFrame:
    """What a streaming result emits in each batch until the available input is read."""
    ckpt, out = _work(spark, name)
    run_to_end(result, ckpt, mode, foreach_batch=batch_folder_writer(out),
               state_partitions=state_partitions(spark))
    return read_batches(spark, out, result.schema)


def order_msgs_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows; the rejected messages go to a second output folder."""
    msgs = M.dedupe_messages(read_table(spark, data_dir, ORDER_TOPIC_TABLE))
    M.order_rejects(msgs).write.parquet(f"{fresh_dir(spark, 'order-rejects')}/rejects")
    return M.parse_orders(msgs).drop("timestamp")


def order_msgs_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages that fail parsing (bad UTF-8, wrong field count, bad
    province or price), each once, with the raw value for inspection."""
    return M.order_rejects(M.dedupe_messages(read_table(spark, data_dir, ORDER_TOPIC_TABLE)))


def order_msgs_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message keys and values decoded as UTF-8 text."""
    return M.decode_messages(read_table(spark, data_dir, ORDER_TOPIC_TABLE))


def approx_order_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per province."""
    orders = M.parse_orders(M.dedupe_messages(read_table(spark, data_dir, ORDER_TOPIC_TABLE)))
    return M.price_quantiles(orders)


def stream_province_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals emitting every province each batch (complete mode)."""
    totals = J.running_totals(table_stream(spark, data_dir, ORDER_TOPIC_TABLE))
    return last_batch(_batches(spark, "running-totals", totals, "complete"))


def stream_province_changed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals emitting only changed provinces (update mode); the final
    result is each province's last emitted row."""
    totals = J.running_totals(table_stream(spark, data_dir, ORDER_TOPIC_TABLE))
    return latest_per_key(_batches(spark, "changed-totals", totals, "update"), ["province_id"])


def stream_province_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per province in 6-second windows sliding every 4 seconds."""
    counts = J.sliding_counts(table_stream(spark, data_dir, ORDER_TOPIC_TABLE))
    return latest_per_key(_batches(spark, "sliding-counts", counts, "update"), WINDOW_KEY)


def stream_window_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales per province and sliding window, aggregated in SQL."""
    sales = J.window_sql(spark, table_stream(spark, data_dir, ORDER_TOPIC_TABLE))
    return latest_per_key(_batches(spark, "window-sql", sales, "update"), WINDOW_KEY)


def stream_hourly_sales_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales per province by message time, with a 2-hour watermark.

    Update mode emits every hour a batch changes, and the watermark still
    evicts hours it has passed from state (later messages for them are
    dropped); the result is each hour's last emitted row. Unlike append
    mode, the hours at the end of the input are not held back for a
    watermark that no further input will move.
    """
    sales = J.hourly_sales(table_stream(spark, data_dir, ORDER_TOPIC_TABLE))
    return latest_per_key(_batches(spark, "hourly-sales", sales, "update"), WINDOW_KEY)


def capped_ingest(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Per-partition accounting of every message read by a stream with capped intake.

    ``folder`` holds order messages landed in files of a limited number of records
    (``maxRecordsPerFile``), so a batch reads at most that many times ``files_per_batch``.
    From a broker, :func:`quarry.streaming.runner.kafka_stream` caps the records itself.
    Either way the accounting covers each message once.
    """
    messages = file_stream(spark, folder, M.MESSAGE_SCHEMA, max_files=files_per_batch)
    accounting = M.partition_accounting(M.dedupe_messages(messages))
    return last_batch(_batches(spark, "capped-ingest", accounting, "complete"))


def stream_dated_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts archived as text files in one folder ``yyyy-MM-dd`` per UTC day;
    returns the archive read back. Messages without a timestamp are in the folder
    ``undated`` and have no day. Line breaks inside a message are escaped.

    A batch writes all its days at once beside the archive and its folders then move
    there by name. What a retried batch has moved before stays as it is.
    """
    ckpt, staged = _work(spark, "archive")
    out = fresh_dir(spark, "archived-days")
    lines = M.archive_lines(M.dedupe_messages(table_stream(spark, data_dir, ORDER_TOPIC_TABLE)))

    def write(batch: DataFrame, batch_id: int) -> None:
        written = f"{staged}/batch-{batch_id}"
        (batch.select(F.coalesce(F.col("day").cast("string"), F.lit("undated")).alias("day"),
                      M.escape_breaks(F.col("line")).alias("value"))
         .write.mode("overwrite").partitionBy("day").text(written))
        place, system = hadoop_path(spark, written)
        for folder in system.listStatus(place):
            if folder.isDirectory():
                day, _ = hadoop_path(spark, f"{out}/{folder.getPath().getName().removeprefix('day=')}")
                system.mkdirs(day)
                system.rename(folder.getPath(), hadoop_path(spark, f"{day}/batch-{batch_id}")[0])

    run_to_end(lines, ckpt, "append", foreach_batch=write,
               state_partitions=state_partitions(spark))
    day = F.regexp_extract("_metadata.file_path", "/([0-9-]+)/batch-[0-9]+/[^/]*$", 1)
    return (spark.read.option("recursiveFileLookup", "true").text(out)
            .select(day.try_cast("date").alias("day"), M.unescape_breaks(F.col("value")).alias("line")))


def stream_console_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every batch of running totals; returns the rows printed per batch."""
    ckpt, out = _work(spark, "console")

    def report(batch: DataFrame, batch_id: int) -> None:
        J.console_report(batch, batch_id)
        batch.groupBy().count().withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_to_end(J.running_totals(table_stream(spark, data_dir, ORDER_TOPIC_TABLE)), ckpt,
               "complete", foreach_batch=report,
               state_partitions=state_partitions(spark))
    return spark.read.parquet(out).select("batch_id", F.col("count").alias("rows"))


def file_word_counts(spark: SparkSession, *lines: DataFrame) -> DataFrame:
    """Whitespace-word counts per ``path`` of line streams, each batch on its own. Streams
    that take one file a batch count every file apart.

    A batch takes a while however small its file is, so many files are best dealt to
    several streams, which run side by side.
    """
    ckpt, out = _work(spark, "file-words")
    queries = [start_to_end(stream, f"{ckpt}/{n}", state_partitions=state_partitions(spark),
                            foreach_batch=batch_folder_writer(
                                f"{out}/stream={n}", lambda b, i: J.batch_word_counts(b, i, per_path=True), skip_empty=False))
               for n, stream in enumerate(lines)]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()  # the others too, if one fails
    return read_batches(spark, out, "path STRING, word STRING, count BIGINT").select("path", "word", "count")


def socket_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch word counts of a line stream, as the socket job computes them,
    fed here by the landed word lines."""
    ckpt, out = _work(spark, "batch-words")
    lines = landed(table_stream(spark, data_dir, "landing_lines"), "landing/words/")
    per_batch = batch_folder_writer(out, lambda b, i: J.batch_word_counts(b, i))
    run_to_end(lines, ckpt, "append", foreach_batch=per_batch,
               state_partitions=state_partitions(spark))
    return read_batches(spark, out, "word STRING, count BIGINT").select("batch_id", "word", "count")


def agent_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log agents' events, repeats included, as text lines with their landing time."""
    ckpt, out = _work(spark, "event-lines")
    events = table_stream(spark, data_dir, "agent_events")
    run_to_end(J.event_bodies(events, keep=["received_at"]), ckpt, "append", sink_path=out)
    return spark.read.schema("received_at TIMESTAMP, line STRING").parquet(out)


def agent_log_hourly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log entries, warnings and errors per application and hour, each batch emitting the
    hours it changes; the result is their last state."""
    levels = J.hourly_log_levels(table_stream(spark, data_dir, "agent_events"))
    return latest_per_key(_batches(spark, "log-levels", levels, "update"), ["hour", "app"])


def keep_current_orders(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Merge a stream of order messages into the table of current orders in ``folder`` and
    return the table. A later call with the same folder goes on where this one stopped.

    An order that its producer sends again replaces its earlier message, by the
    messages' time and not by their arrival. Messages without an order id are left out.
    """
    orders = M.parse_orders(messages).where("order_id <> ''")
    run_to_end(orders, f"{folder}/checkpoint", "append", state_partitions=state_partitions(spark),
               foreach_batch=current_table_writer(f"{folder}/orders", ["order_id"],
                                                  ["timestamp", "partition", "offset", "topic"]))
    return read_current(spark, f"{folder}/orders", orders.schema).select(
        "order_id", "province_id", "order_price", F.col("timestamp").alias("sent_at"))


def stream_orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per order of the order stream."""
    messages = table_stream(spark, data_dir, ORDER_TOPIC_TABLE)
    return keep_current_orders(spark, messages, fresh_dir(spark, "current-orders"))


def stream_union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both log tables as one labelled line stream; returns every line written."""
    ckpt, out = _work(spark, "union-logs")
    union = J.labelled_union(access_log=table_stream(spark, data_dir, "access_log"),
                             http_hits=table_stream(spark, data_dir, "http_hits"))
    run_to_end(union, ckpt, "append", sink_path=out,
               state_partitions=state_partitions(spark))
    return spark.read.schema("source STRING, line STRING").parquet(out)


# Reference SQL (DuckDB dialect) for the final results of the jobs above.

_MSGS = "SELECT DISTINCT ON (topic, partition, \"offset\") * FROM order_msgs"
_CTL = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"
_ORDERS = f"""
WITH m AS ({_MSGS}),
t AS (SELECT *, regexp_replace(try(decode(value)), {_CTL}, '', 'g') AS t FROM m),
f AS (SELECT *, CASE WHEN t IS NULL THEN NULL WHEN rtrim(t, ',') = '' THEN []::VARCHAR[]
                ELSE list_transform(string_split(rtrim(t, ','), ','),
                                    lambda x: regexp_replace(x, {_CTL}, '', 'g')) END AS f FROM t)
SELECT topic, partition, "offset", timestamp, f[1] AS order_id,
       TRY_CAST(f[2] AS INTEGER) AS province_id, TRY_CAST(f[3] AS DOUBLE) AS order_price
FROM f
WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(f[3] AS DOUBLE))
"""

ORDER_MSGS_PARSE_SQL = f"""
SELECT topic, partition, "offset", order_id, province_id, order_price FROM ({_ORDERS})
"""

ORDER_MSGS_REJECTS_SQL = f"""
SELECT topic, partition, "offset", timestamp, value FROM ({_MSGS}) m
WHERE NOT EXISTS (SELECT 1 FROM ({_ORDERS}) o
                  WHERE o.topic = m.topic AND o.partition = m.partition AND o."offset" = m."offset")
"""

ORDER_MSGS_DECODE_SQL = f"""
SELECT topic, partition, "offset", timestamp, try(decode(key)) AS key_text,
       try(decode(value)) AS value_text FROM ({_MSGS})
"""

STREAM_ORDERS_CURRENT_SQL = f"""
SELECT order_id, province_id, order_price, timestamp AS sent_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY timestamp DESC, partition DESC, "offset" DESC, topic DESC) AS n
  FROM ({_ORDERS}) WHERE order_id <> '')
WHERE n = 1
"""

# A body that is not UTF-8 is read with its bytes escaped, which leaves its first words as they are.
AGENT_LOG_HOURLY_ERRORS_SQL = """
WITH e AS (SELECT DISTINCT received_at, headers, body FROM agent_events),
w AS (SELECT received_at, list_filter(headers, lambda h: h.name = 'timestamp')[1].value AS stamp,
             regexp_extract_all(coalesce(try(decode(body)), body::VARCHAR),
                                '[^ \\t\\n\\x0B\\f\\r]+') AS w FROM e),
t AS (SELECT w[2] AS level, w[3] AS app, floor(CASE WHEN regexp_full_match(stamp, '[0-9]{13}')
        THEN TRY_CAST(stamp AS BIGINT) / 1000 ELSE epoch_us(received_at) / 1000000 END / 3600) AS h
      FROM w WHERE len(w) >= 3 AND w[2] IN ('DEBUG', 'INFO', 'WARN', 'ERROR'))
SELECT to_timestamp(h * 3600) AS hour, app, count(*) AS entries,
       count(*) FILTER (level = 'WARN') AS warnings, count(*) FILTER (level = 'ERROR') AS errors
FROM t GROUP BY h, app
"""

_TOTALS = f"""
SELECT province_id, CAST(sum(CAST(order_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total,
       count(*) AS orders
FROM ({_ORDERS}) GROUP BY province_id
"""
STREAM_PROVINCE_RUNNING_TOTALS_SQL = _TOTALS
STREAM_PROVINCE_CHANGED_TOTALS_SQL = _TOTALS

_WINDOWS = f"""
WITH o AS (SELECT *, epoch_us(timestamp) AS us FROM ({_ORDERS})),
w AS (SELECT *, (floor(us / 4000000) - j)::BIGINT AS k FROM o, (SELECT unnest([0, 1]) AS j))
SELECT to_timestamp(k * 4) AS window_start, to_timestamp(k * 4 + 6) AS window_end, province_id,
       count(*) AS orders, CAST(sum(CAST(order_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales
FROM w WHERE k * 4000000 <= us AND us < k * 4000000 + 6000000
GROUP BY k, province_id
"""

STREAM_PROVINCE_SLIDING_COUNTS_SQL = f"""
SELECT window_start, window_end, province_id, orders FROM ({_WINDOWS})
"""
STREAM_WINDOW_SQL_SQL = _WINDOWS

STREAM_DATED_TEXT_ARCHIVE_SQL = f"""
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day,
       regexp_replace(try(decode(value)), '[\\r\\n]+$', '') AS line
FROM ({_MSGS}) WHERE try(decode(value)) IS NOT NULL
"""

STREAM_UNION_LOGS_SQL = """
SELECT 'access_log' AS source, line FROM access_log
UNION ALL SELECT 'http_hits', line FROM http_hits
"""

