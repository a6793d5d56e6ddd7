"""Sources and a batch-per-folder sink for running streams to completion.

Every query has its own checkpoint folder, so a stopped query resumes from
its last committed offsets and state. The sink writes each micro-batch with
``foreachBatch`` to ``<sink>/batch_id=<n>`` in overwrite mode: a batch that is
retried after a failure replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from quarry.session import hadoop_path, table_path


def file_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                glob: str | None = None, max_files: int | None = None,
                max_bytes: str | None = None) -> DataFrame:
    """Files arriving in ``folder`` as a stream, existing files included.

    ``max_files`` / ``max_bytes`` cap the intake of one micro-batch.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.load(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """A named Parquet table of a data folder read as a stream (schema from its footer).

    Without ``max_files`` a run over available input takes all of it in as few
    micro-batches as the source allows; a cap splits it into more, smaller ones.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    place, system = hadoop_path(spark, path)
    if system.getFileStatus(place).isDirectory():
        return file_stream(spark, path, schema, max_files=max_files)
    # A stream reads folders only: of the folder around a single file, just that file.
    return file_stream(spark, data_dir, schema, glob=f"{name}.parquet", max_files=max_files)


def max_offsets_per_trigger(records_per_second: int, partitions: int, batch_seconds: float) -> int:
    """Kafka intake cap for one micro-batch: rate x partitions x batch interval."""
    return int(records_per_second * partitions * batch_seconds)


def kafka_stream(spark: SparkSession, servers: str, topics: str, starting: str = "latest",
                 records_per_second: int | None = None, partitions: int | None = None,
                 batch_seconds: float | None = None) -> DataFrame:
    """Messages of Kafka topics (``key, value, topic, partition, offset, timestamp, ...``),
    optionally capped per partition and second of batch interval.

    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting))
    if records_per_second and partitions and batch_seconds:
        reader = reader.option("maxOffsetsPerTrigger",
                               max_offsets_per_trigger(records_per_second, partitions, batch_seconds))
    return reader.load()


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines (``value``) received on a TCP socket; for development only, as the
    socket source keeps no offsets and cannot recover after a failure."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def batch_folder_writer(sink: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                        skip_empty: bool = True):
    """A ``foreachBatch`` function writing each batch to ``<sink>/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        if not skip_empty:
            out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
            return
        # Two actions (emptiness test, write) read the batch; keep it between them.
        out.persist()
        try:
            if not out.isEmpty():
                out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        finally:
            out.unpersist()
    return write


def start_to_end(df: DataFrame, checkpoint: str, output_mode: str = "append",
                 foreach_batch=None, sink_path: str | None = None, fmt: str = "parquet",
                 name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query that takes all input available now and then stops.

    Either ``foreach_batch`` or a file ``sink_path`` receives the output.
    ``state_partitions`` sets the number of shuffle (and state) partitions of
    a query's first run; its checkpoint keeps that number on every restart.
    The session setting is changed only while the query starts, since a
    query takes its own copy of the settings then.
    """
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", sink_path)
    key = "spark.sql.shuffle.partitions"
    previous = df.sparkSession.conf.get(key)
    if state_partitions:
        df.sparkSession.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        df.sparkSession.conf.set(key, previous)


def run_to_end(df: DataFrame, checkpoint: str, output_mode: str = "append", **options) -> StreamingQuery:
    """Run a query as ``start_to_end`` starts it, and wait until it has stopped."""
    query = start_to_end(df, checkpoint, output_mode, **options)
    query.awaitTermination()
    return query


def read_batches(spark: SparkSession, sink: str, schema: StructType | str) -> DataFrame:
    """All batch outputs of a batch-folder sink, with their ``batch_id``; no rows if no
    batch had any."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = StructType([*(f for f in schema if f.name != "batch_id"), StructField("batch_id", LongType())])
    place, system = hadoop_path(spark, sink)
    if not system.exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


def last_batch(batches: DataFrame) -> DataFrame:
    """Rows of the latest batch (the final state of a complete-mode query)."""
    latest = batches.select(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == latest).drop("batch_id")


def latest_per_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, its row from the latest batch that emitted it (the final
    state of an update-mode query)."""
    others = [c for c in batches.columns if c not in keys and c != "batch_id"]
    agg = batches.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
