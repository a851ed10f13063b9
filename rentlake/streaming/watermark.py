"""Hourly rental starts per branch from the order stream, with a lateness limit.

Orders are counted in one-hour event-time windows of ``dt_locacao``, each order
number once however often it is exported.  The watermark trails the latest start seen by
``lateness``; a row that starts before it is dropped, and the state of hours
that it has passed is freed.  Every micro-batch emits the counts that it
changed, so the last hours are there when the input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.sources.lake import exported_files
from rentlake.streaming.current_versions import order_stream


def hourly_starts(orders: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Streaming count of rental starts per (branch, hour) with a watermark."""
    return (orders.where(F.col("dt_locacao").isNotNull())
            .withWatermark("dt_locacao", lateness)
            .dropDuplicatesWithinWatermark(["nr_pedido"])
            .groupBy("cd_agencia", F.window("dt_locacao", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("starts"))
            .select("cd_agencia", F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                    "starts"))


def run_hourly_starts(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                      glob: str = "*.parquet", lateness: str = "2 days",
                      files_per_batch: int | None = 1) -> DataFrame:
    """Run the windowed count over the files present; return the last count of each window."""
    counts = hourly_starts(order_stream(spark, landing_dir, glob, files_per_batch), lateness)

    def emit(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch={batch}")

    query = (counts.writeStream.outputMode("update").foreachBatch(emit)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    # Counts only grow, so the greatest is the last.
    return (spark.read.schema(counts.schema).parquet(target)
            .groupBy("cd_agencia", "hour_start", "hour_end").agg(F.max("starts").alias("starts")))


def run_streaming_hourly_starts_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order export; rental starts per branch and hour, late rows dropped."""
    from rentlake.session import new_work_dir
    root = new_work_dir(spark, "stream")
    landing_dir, glob = exported_files(spark, source_dir, "loc_pedido_locacao")
    # The parts of one export arrive together, so none of them makes another late.
    return run_hourly_starts(spark, landing_dir, f"{root}/hourly_starts", f"{root}/_checkpoint", glob,
                             files_per_batch=None)
