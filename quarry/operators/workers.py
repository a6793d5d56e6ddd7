"""Worker liveness from registration and heartbeat messages.

A worker is registered by its first ``register`` message (earliest arrival,
then smallest id), which fixes its memory and cores; heartbeats from ids that
never registered are ignored. A worker is alive at ``as_of`` when its last
message is at most ``timeout`` old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_rank


def worker_liveness(msgs: DataFrame, timeout_seconds: int = 10,
                    as_of: DataFrame | None = None) -> DataFrame:
    """``worker_id, memory, cores, last_seen, alive, alive_rank``.

    ``as_of`` is a one-row DataFrame with column ``as_of``; by default the
    latest arrival in ``msgs``. The living are ranked by memory descending,
    then worker id.
    """
    per_worker = (msgs.groupBy("worker_id")
                  .agg(F.min(F.when(F.col("kind") == "register",
                                    F.struct("received_at", "msg_id", "memory", "cores"))).alias("r"),
                       F.max(F.when(F.col("kind") == "heartbeat", F.col("received_at"))).alias("last_beat")))
    # The time of judgement as a scalar subquery; by default the latest arrival.
    when = (as_of.select("as_of") if as_of is not None
            else msgs.select(F.max("received_at"))).scalar()
    state = (per_worker.where(F.col("r").isNotNull())
             .select("worker_id", F.col("r.memory").alias("memory"), F.col("r.cores").alias("cores"),
                     F.greatest(F.col("r.received_at"), F.col("last_beat")).alias("last_seen"))
             .withColumn("alive", (F.unix_micros(when) - F.unix_micros("last_seen"))
                         <= F.lit(timeout_seconds * 1_000_000)))
    # One gapless rank over all workers, the living first: the living get
    # 1..k in order of memory, the rest lose their rank.
    ranked = global_rank(state, [F.desc("alive"), F.desc("memory"), F.asc("worker_id")], "_rank")
    return ranked.select("worker_id", "memory", "cores", "last_seen", "alive",
                         F.when(F.col("alive"), F.col("_rank")).cast("int").alias("alive_rank"))
