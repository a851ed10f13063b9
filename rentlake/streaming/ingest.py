"""Exactly-once landing of the order export, read as a stream of Parquet files.

The stream lists files (``binaryFile`` without reading their content);
each micro-batch checks every new file's footer schema against the declared
order schema, lands the rows of matching files and records the others as
rejected.  Each micro-batch writes to its own ``batch=<id>`` folder in
overwrite mode, so a batch replayed after a restart replaces its own output
instead of adding to it, and the checkpoint ensures no file is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentlake.plans.quality import schema_differences
from rentlake.session import use_utc
from rentlake.sources.lake import exported_files
from rentlake.sources.schemas import DECLARED_COLUMNS, declared_schema

REJECT_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                              T.StructField("problems", T.StringType())])


def file_problems(spark: SparkSession, path: str, table: str) -> str | None:
    """Why a file does not match the declared schema of ``table`` (None when it matches)."""
    try:
        found = spark.read.parquet(path).schema
    except Exception as exc:
        return f"unreadable: {type(exc).__name__}"
    diffs = schema_differences(table, found, DECLARED_COLUMNS[table])
    if not diffs:
        return None
    return "; ".join(f"{d[1]} {d[2]}" for d in diffs)


def land_batch(spark: SparkSession, files: DataFrame, batch_id: int, table: str,
               target: str, rejected: str) -> None:
    """Check and land the files of one micro-batch (the list of paths is bounded per batch)."""
    paths = [r.path for r in files.select("path").collect()]
    good, bad = [], []
    for path in sorted(paths):
        problem = file_problems(spark, path, table)
        if problem is None:
            good.append(path)
        else:
            bad.append((path, problem))
    schema = declared_schema(table)
    if good:
        rows = spark.read.schema(schema).parquet(*good)
    else:
        rows = spark.createDataFrame([], schema)
    rows.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    spark.createDataFrame(bad, REJECT_SCHEMA).write.mode("overwrite").parquet(f"{rejected}/batch={batch_id}")


def start_landing(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                  table: str = "loc_pedido_locacao", glob: str = "*.parquet",
                  files_per_batch: int = 10, available_now: bool = True):
    """Start the landing stream; returns the ``StreamingQuery``."""
    use_utc(spark)
    listing = T.StructType([T.StructField("path", T.StringType()),
                            T.StructField("modificationTime", T.TimestampType()),
                            T.StructField("length", T.LongType()),
                            T.StructField("content", T.BinaryType())])
    files = (spark.readStream.format("binaryFile").schema(listing)
             .option("pathGlobFilter", glob)
             .option("maxFilesPerTrigger", files_per_batch)
             .load(landing_dir)
             .select("path"))
    rejected = f"{target}_rejected"
    writer = (files.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: land_batch(spark, df, batch_id, table, target, rejected)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landed(spark: SparkSession, target: str, table: str = "loc_pedido_locacao") -> DataFrame:
    """All landed rows, in the declared columns."""
    return spark.read.parquet(target).select(*[c for c, _ in DECLARED_COLUMNS[table]])


def read_rejected(spark: SparkSession, target: str) -> DataFrame:
    """Files set aside with their schema problems."""
    return spark.read.parquet(f"{target}_rejected").select("path", "problems")


def land_order_stream(spark: SparkSession, landing_dir: str, lake_root: str, glob: str = "*.parquet",
                      files_per_batch: int = 10) -> DataFrame:
    """Run the landing stream until the files present are processed; return the landed rows."""
    target = f"{lake_root.rstrip('/')}/ingestion/loc_pedido_locacao_stream"
    query = start_landing(spark, landing_dir, target, f"{lake_root.rstrip('/')}/_checkpoints/landing",
                          glob=glob, files_per_batch=files_per_batch)
    query.awaitTermination()
    return read_landed(spark, target)


def run_streaming_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the export's order files through the stream into a fresh lake."""
    from rentlake.session import new_work_dir
    landing_dir, glob = exported_files(spark, source_dir, "loc_pedido_locacao")
    return land_order_stream(spark, landing_dir, new_work_dir(spark, "lake"), glob=glob)


#: DuckDB statement of the landed rows: every raw order row, repeats kept.
STREAMING_ORDER_INGEST_SQL = "SELECT * FROM loc_pedido_locacao"
