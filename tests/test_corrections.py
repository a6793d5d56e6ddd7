"""Input that earlier broke or bent a job: odd lines, folder tables and large rankings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quarry.functions.numbers import double_text
from quarry.operators import cells
from quarry.operators.ranking import global_rank
from quarry.streaming import jobs
from quarry.streaming.runner import table_stream


def test_ranks_of_many_rows_are_gapless(spark):
    df = spark.range(0, 250_000, 1, 13).withColumn("extra", F.hash("id") % 50)
    ranked = global_rank(df, [F.col("extra"), F.col("id")])
    assert ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first() == (
        250_000, 250_000, 1, 250_000)


@pytest.mark.parametrize("files", [1, 3])
def test_table_stream_reads_files_and_folders(spark, tmp_path, files):
    if files == 1:
        spark.range(30).toPandas().to_parquet(f"{tmp_path}/numbers.parquet")
    else:
        spark.range(30).repartition(files).write.parquet(f"{tmp_path}/numbers.parquet")
    query = (table_stream(spark, str(tmp_path), "numbers").writeStream.format("memory")
             .queryName(f"numbers{files}").trigger(availableNow=True).start())
    query.awaitTermination(60)
    assert spark.table(f"numbers{files}").count() == 30


def test_console_report_prints_every_row(spark, capsys):
    jobs.console_report(spark.range(45), 1)
    assert len(capsys.readouterr().out.splitlines()) == 47


def test_the_highest_version_of_a_put_wins(spark):
    def rows(*versions):
        return spark.createDataFrame([("r", "f", "q", bytearray(v), n) for v, n in versions], cells.CELL_SCHEMA)
    assert cells.put_cells(rows((b"a", 5)), rows((b"a", 10), (b"b", 7))).first().version == 10


def test_doubles_as_plain_text(spark):
    values = [1e26, 1e-13, -1.25e-5, 12345678.9, 3319.98, 4000.0, 1.5e300, None]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(double_text(F.col("v"))).collect()]
    assert [t and float(t) for t in texts] == values and not any("E" in t for t in texts if t)
    assert texts[3:6] == ["12345678.9", "3319.98", "4000.0"]
