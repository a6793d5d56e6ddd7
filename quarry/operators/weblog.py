"""Web server access logs: parsing, page views, visitors, referrers, repeats.

Lines are in combined log format. After trimming U+0000-U+0020 and splitting
on whitespace runs, field 0 is the client IP, 3 the ``[dd/Mon/yyyy:HH:mm:ss``
time, 5 the quoted method, 6 the path and 10 the quoted referrer. Lines with
fewer than 11 fields cannot hold a referrer and are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import split_whitespace, trim_control
from quarry.session import reliable_checkpoint

MIN_FIELDS = 11


def _fields(lines: DataFrame, line_col: str) -> DataFrame:
    """The whitespace-separated fields ``f`` of every line that has enough of them.

    Lines are chosen by a pattern over their text. A test of the split fields would be
    moved below the split, so every line would be split once more for it.
    """
    text = trim_control(F.col(line_col))
    enough = text.rlike(rf"^(?:\S++\s++){{{MIN_FIELDS - 1}}}")
    return lines.where(enough).select(split_whitespace(text).alias("f"))


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per line with at least 11 fields: ip, method, url, referrer, time_field.

    ``method`` loses one leading double quote; the referrer keeps its quotes
    and ``"-"``. A referrer containing a space shifts later fields and the
    row takes them by position anyway, as the format's readers do.
    """
    return (_fields(lines, line_col)
            .select(F.get(F.col("f"), 0).alias("ip"),
                    F.regexp_replace(F.get(F.col("f"), 5), '^"', "").alias("method"),
                    F.get(F.col("f"), 6).alias("url"),
                    F.get(F.col("f"), 10).alias("referrer"),
                    F.get(F.col("f"), 3).alias("time_field")))


def access_log_report(lines: DataFrame, top_k: int = 10) -> DataFrame:
    """Page views, unique visitor IPs and the ``top_k`` referrers in one pass.

    One grouping-sets aggregate over the parsed log counts lines per IP and
    per referrer with map-side partial aggregation, so a crawler IP that sends
    a large share of all lines collapses to one partial row per task. PV is
    the sum of the per-IP counts and UV their number. The counts (one row per
    distinct IP or referrer, far fewer than log lines) are checkpointed to the
    shared folder, so the log is scanned once for both results.
    """
    parsed = parse_access_log(lines).select("ip", "referrer")
    counts = reliable_checkpoint(
        parsed.groupingSets([["ip"], ["referrer"]], "ip", "referrer")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")))
    per_ip = counts.where(F.col("gid") == 1)
    per_ref = counts.where(F.col("gid") == 2)
    totals = per_ip.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("pv"),
                        F.count(F.lit(1)).alias("uv"))
    pv_uv = totals.select(F.explode(F.array(
        F.struct(F.lit("pv").alias("metric"), F.col("pv").alias("value")),
        F.struct(F.lit("uv").alias("metric"), F.col("uv").alias("value")))).alias("m")
    ).select(F.col("m.metric").alias("metric"), F.lit(1).alias("rank"),
             F.lit(None).cast("string").alias("item"), F.col("m.value").alias("value"))
    top = per_ref.orderBy(F.desc("n"), F.asc("referrer")).limit(top_k)
    ranked = top.select(
        F.lit("referrer").alias("metric"),
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("referrer"))).alias("rank"),
        F.col("referrer").alias("item"), F.col("n").alias("value"))
    return pv_uv.unionByName(ranked)


def page_views(lines: DataFrame) -> DataFrame:
    """Number of valid log lines, repeats included."""
    return parse_access_log(lines).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(lines: DataFrame) -> DataFrame:
    """Exact number of distinct client IP texts."""
    return parse_access_log(lines).agg(F.count_distinct("ip").alias("uv"))


def top_referrers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent referrers, ties by referrer text."""
    return (parse_access_log(lines).groupBy("referrer").count()
            .orderBy(F.desc("count"), F.asc("referrer")).limit(k))


# English month abbreviations as the log's time field writes them, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# A well-formed time field: day, month name, year, hour 00-23, minute and second 00-59.
_TIME_SHAPE = (r"^\[[0-9]{2}/(" + "|".join(MONTH_ABBREVIATIONS) + r")/[0-9]{4}"
               r":([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")


def _key(time_field: Column, length: int) -> Column:
    """The leading ``length`` characters after ``[`` of a well-formed field."""
    return F.when(time_field.rlike(_TIME_SHAPE), F.substring(time_field, 2, length))


def hour_key(time_field: Column) -> Column:
    """``dd/Mon/yyyy:HH`` of a well-formed time field, else null. A cheap per-line
    grouping key: the calendar checks run later, on the grouped keys only."""
    return _key(time_field, 14)


def day_key(time_field: Column) -> Column:
    """``dd/Mon/yyyy`` of a well-formed time field, else null."""
    return _key(time_field, 11)


def _key_date_text(key: Column) -> Column:
    """``yyyy-MM-dd`` text of a key that starts with ``dd/Mon/yyyy``."""
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, 1)
                            for x in (F.lit(m), F.lit(f"{i:02d}"))])
    return F.concat_ws("-", F.substring(key, 8, 4), F.try_element_at(months, F.substring(key, 4, 3)),
                       F.substring(key, 1, 2))


def key_to_hour(key: Column) -> Column:
    """The wall-clock hour of an :func:`hour_key` as ``TIMESTAMP_NTZ``; null for
    impossible dates such as 31 February. No time zone applies."""
    text = F.concat(_key_date_text(key), F.lit(" "), F.substring(key, 13, 2), F.lit(":00:00"))
    return text.try_cast("timestamp_ntz")


def key_to_day(key: Column) -> Column:
    """The calendar day of a :func:`day_key`; null for impossible dates."""
    return _key_date_text(key).try_cast("date")


def _keep_keyed(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose converted key is not null. The test also reads the aggregated
    value, so the optimizer keeps it after the aggregate (on the grouped keys)
    instead of pushing the key conversion down to every log line."""
    return df.where(F.when(F.col(value) > F.lit(-1), F.col(key)).isNotNull())


def daily_unique_visitors_estimate(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct visitor IPs per local log day, with HyperLogLog++.

    ``relative_error`` is the sketch's standard error; 0.01 keeps estimates
    well inside 5% of the exact count. Each task keeps one small sketch per
    day, so memory does not grow with the number of visitors. Lines are
    grouped by their day text; only the grouped keys are turned into dates.
    """
    per_key = (parse_access_log(lines).select(day_key(F.col("time_field")).alias("k"), "ip")
               .groupBy("k")
               .agg(F.approx_count_distinct("ip", relative_error).cast("double").alias("visitors_est")))
    return _keep_keyed(per_key.select(key_to_day(F.col("k")).alias("day"), "visitors_est"),
                       "day", "visitors_est")


def local_hour(time_field: Column) -> Column:
    """The wall-clock hour of a ``[dd/Mon/yyyy:HH:mm:ss`` field as a
    ``TIMESTAMP_NTZ``; null when the field does not parse. Built from the
    field's own digits, so no time zone (and no daylight-saving gap) applies."""
    return key_to_hour(hour_key(time_field))


def hourly_page_views(lines: DataFrame) -> DataFrame:
    """``hour, pv``: valid lines per hour of the log's own local time; lines whose
    time field does not parse are left out. ``hour`` is a wall-clock
    ``TIMESTAMP_NTZ``, the same whatever the session time zone. Lines are
    counted per hour text first; only those keys become timestamps."""
    per_key = (parse_access_log(lines).select(hour_key(F.col("time_field")).alias("k"))
               .groupBy("k").agg(F.count(F.lit(1)).alias("pv")))
    return _keep_keyed(per_key.select(key_to_hour(F.col("k")).alias("hour"), "pv"), "hour", "pv")


def line_instant(time_field: Column, zone_field: Column) -> Column:
    """The instant of ``[dd/Mon/yyyy:HH:mm:ss`` and ``+hhmm]``; null when either is
    malformed or the date is impossible."""
    text = F.concat(_key_date_text(F.substring(time_field, 2, 11)), F.lit(" "), F.substring(time_field, 14, 8),
                    F.substring(zone_field, 1, 3), F.lit(":"), F.substring(zone_field, 4, 2))
    # A time of day without a date would be read as one of today, so the whole field must fit.
    return F.when(time_field.rlike(_TIME_SHAPE) & zone_field.rlike(r"^[+-][0-9]{4}\]\z"), text.try_cast("timestamp"))


def _join_visits(parts: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Parts of visits joined where no more than ``gap`` lies between them, per ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("started")
    apart = F.col("started") > F.lag("ended").over(in_order) + F.expr(f"INTERVAL {gap}")
    numbered = (parts.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int"))
                .withColumn("_visit", F.sum("_new").over(in_order)))
    return (numbered.groupBy(*keys, "_visit")
            .agg(F.min_by("entry_referrer", "started").alias("entry_referrer"),
                 F.max("ended").alias("ended"), F.sum("page_views").alias("page_views"),
                 F.min("started").alias("started")).drop("_visit"))


def visits(lines: DataFrame, gap: str = "30 minutes", line_col: str = "line") -> DataFrame:
    """``ip, started, ended, page_views, entry_referrer`` of every visit.

    A visit ends where more than ``gap`` passes before the visitor's next line. Its
    entry referrer is that of its first line (of several in that second, the
    smallest). Lines without a valid time are left out; repeated lines count.

    Lines are first merged per visitor and second, then into visits within each day,
    and only those are joined across days, so a crawler that sends a large share of
    all lines never has them gathered in one task.
    """
    f = F.col("f")
    timed = _fields(lines, line_col).select(
        F.get(f, 0).alias("ip"), F.get(f, 10).alias("referrer"),
        line_instant(F.get(f, 3), F.get(f, 4)).alias("started"))
    seconds = (timed.groupBy("ip", "started")
               .agg(F.count(F.lit(1)).alias("page_views"), F.min("referrer").alias("entry_referrer"))
               .withColumn("ended", F.col("started"))
               .withColumn("_day", F.floor(F.unix_seconds("started") / 86400)))
    # Lines without a valid time have become parts without a start. They are left out here
    # and not at the top, where Spark would parse every line again and again for the test.
    daily = _join_visits(seconds, ["ip", "_day"], gap).drop("_day").where(F.col("started").isNotNull())
    return _join_visits(daily, ["ip"], gap).select("ip", "started", "ended", "page_views", "entry_referrer")


def visitor_retention(lines: DataFrame) -> DataFrame:
    """``first_day, day, visitors, share``: how many visitors (client IPs) whose first line is
    of ``first_day`` also have a line on ``day``, and their share of that group.

    Days are those of the log's own local time; lines without a valid time are left out.
    Lines are reduced to one row per visitor and day before any visitor is looked at as a
    whole, so a crawler's rows are as few as the days of the log.
    """
    keyed = (parse_access_log(lines).select("ip", day_key(F.col("time_field")).alias("k"))
             .groupBy("ip", "k").agg(F.count(F.lit(1)).alias("n")))
    days = _keep_keyed(keyed.select("ip", key_to_day(F.col("k")).alias("day"), "n"), "day", "n")
    counts = (days.withColumn("first_day", F.min("day").over(Window.partitionBy("ip")))
              .groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("visitors")))
    # The whole group is there on its first day, and on no day are there more.
    group = F.max("visitors").over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / group)


def distinct_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each distinct line, compared as exact text, with its number of copies."""
    return (lines.groupBy(F.col(line_col).alias("line"))
            .agg(F.count(F.lit(1)).alias("copies")))
