"""Per-order state over the order stream: changes of each order's current version.

Each micro-batch (``foreachBatch``) reduces its rows to the latest version
per order, joins them with the stored state (the current version of every
order seen so far, keyed by order number) and keeps the rows that win the
latest-version rule.  For each winner it emits a ``-1`` change retracting
the order's previous contribution (if any) and a ``+1`` change for the new
one.  Summing changes over any grouping gives that aggregate over the
current versions, so totals per branch and day, or open orders per branch,
follow directly, and a late version moves its order's contribution
wherever it now belongs.

Everything runs as JVM joins and aggregates.  The batch writes its changes
and the new state under its own batch id, then moves a pointer; a batch
replayed after a restart either finds itself committed (no-op) or rewrites
its own folders, so every change is recorded exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators.versions import latest_versions, version_struct
from rentlake.session import use_utc
from rentlake.sources.lake import exported_files, latest_commit, write_commit
from rentlake.sources.schemas import declared_schema

#: Columns of a change row after ``nr_pedido`` and ``sign``.
CONTRIBUTION = ["cd_agencia", "dt_locacao", "vl_total", "status", "dt_entrega"]


def committed_batch(spark: SparkSession, root: str) -> int:
    """The last committed micro-batch id (-1 before the first)."""
    commit = latest_commit(spark, f"{root}/_commits")
    return commit["batch"] if commit else -1


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch of raw order rows into the state and the change log."""
    done = committed_batch(spark, root)
    if batch_id <= done:
        return
    latest = latest_versions(batch)
    incoming = latest.select("nr_pedido", version_struct(latest, "nr_pedido", "dt_atualizacao").alias("__v"),
                             *CONTRIBUTION).alias("n")
    if done < 0:
        winners = incoming
        retract = None
        state = incoming
    else:
        previous = spark.read.parquet(f"{root}/state/v={done}").alias("c")
        joined = incoming.join(previous, F.col("n.nr_pedido") == F.col("c.nr_pedido"), "full_outer")
        wins = F.col("n.nr_pedido").isNotNull() & (F.col("c.nr_pedido").isNull()
                                                    | (F.col("n.__v") > F.col("c.__v")))
        cols = ["nr_pedido", "__v"] + CONTRIBUTION
        state = joined.select([F.when(wins, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
                               for c in cols])
        winners = joined.where(wins).select([F.col(f"n.{c}").alias(c) for c in cols])
        retract = (joined.where(wins & F.col("c.nr_pedido").isNotNull())
                   .select(F.col("c.nr_pedido").alias("nr_pedido"), F.lit(-1).alias("sign"),
                           *[F.col(f"c.{c}").alias(c) for c in CONTRIBUTION]))
    insert = winners.select("nr_pedido", F.lit(1).alias("sign"), *CONTRIBUTION)
    changes = insert if retract is None else retract.unionByName(insert)
    changes.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
    state.write.mode("overwrite").parquet(f"{root}/state/v={batch_id}")
    write_commit(spark, f"{root}/_commits", batch_id, {"batch": batch_id})


def order_stream(spark: SparkSession, landing_dir: str, glob: str = "*.parquet",
                 files_per_batch: int | None = 1) -> DataFrame:
    """The order export read as a stream of rows with the declared schema.

    Without ``files_per_batch``, all files that are there come in one micro-batch.
    """
    use_utc(spark)
    reader = spark.readStream.schema(declared_schema("loc_pedido_locacao")).option("pathGlobFilter", glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_change_log(spark: SparkSession, landing_dir: str, root: str, glob: str = "*.parquet",
                   files_per_batch: int | None = 1) -> None:
    """Process the files present into the state and change log under ``root``, then stop."""
    query = (order_stream(spark, landing_dir, glob, files_per_batch).writeStream
             .option("checkpointLocation", f"{root}/_checkpoint")
             .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, root))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The committed change rows."""
    done = committed_batch(spark, root)
    return spark.read.parquet(f"{root}/changes").where(F.col("batch") <= done).drop("batch")


def branch_daily_revenue_from_changes(changes: DataFrame) -> DataFrame:
    """Rentals and revenue per (branch, UTC day of start) over the current versions."""
    counted = changes.where(F.col("cd_agencia").isNotNull() & F.col("dt_locacao").isNotNull())
    totals = (counted.groupBy("cd_agencia", F.to_date("dt_locacao").alias("dia"))
              .agg(F.sum("sign").alias("rentals"),
                   F.sum(F.col("vl_total") * F.col("sign")).alias("__revenue"),
                   F.sum(F.when(F.col("vl_total").isNotNull(), F.col("sign"))).alias("__amounts")))
    revenue = F.when(F.col("__amounts") > 0, F.col("__revenue").cast("decimal(22,2)"))
    return (totals.where(F.col("rentals") > 0)
            .select("cd_agencia", "dia", F.col("rentals").cast("bigint"), revenue.alias("revenue")))


def open_rentals_from_changes(changes: DataFrame) -> DataFrame:
    """Open orders (status A, no return) per branch, with the earliest start among them."""
    is_open = (F.upper(F.trim(F.col("status"))) == "A") & F.col("dt_entrega").isNull()
    net = (changes.where(is_open)
           .groupBy("nr_pedido", "cd_agencia", "dt_locacao").agg(F.sum("sign").alias("n"))
           .where(F.col("n") > 0))
    return (net.groupBy("cd_agencia")
            .agg(F.count(F.lit(1)).alias("open_rentals"), F.min("dt_locacao").alias("oldest_start")))


def _fresh_log(spark: SparkSession, source_dir: str) -> str:
    from rentlake.session import new_work_dir
    root = new_work_dir(spark, "stream")
    # The parts of one export arrive together, and every micro-batch writes the whole state.
    landing_dir, glob = exported_files(spark, source_dir, "loc_pedido_locacao")
    run_change_log(spark, landing_dir, root, glob, files_per_batch=None)
    return root


def run_streaming_branch_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order export through per-order state; rentals and revenue per branch and day."""
    return branch_daily_revenue_from_changes(read_change_log(spark, _fresh_log(spark, source_dir)))


def run_streaming_open_rentals_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order export through per-order state; open rentals per branch."""
    return open_rentals_from_changes(read_change_log(spark, _fresh_log(spark, source_dir)))


def _sql(body: str) -> str:
    from rentlake.plans.inputs import LATEST_ORDERS_SQL
    return body.format(latest=LATEST_ORDERS_SQL)


#: DuckDB statement of rentals and revenue per branch and day over the current versions.
STREAMING_BRANCH_DAILY_REVENUE_SQL = _sql(
    "SELECT cd_agencia, CAST(timezone('UTC', dt_locacao) AS DATE) AS dia, count(*) AS rentals, "
    "CAST(sum(vl_total) AS DECIMAL(22,2)) AS revenue FROM ({latest}) "
    "WHERE cd_agencia IS NOT NULL AND dt_locacao IS NOT NULL GROUP BY ALL")

#: DuckDB statement of the open current versions per branch.
STREAMING_OPEN_RENTALS_STATE_SQL = _sql(
    "SELECT cd_agencia, count(*) AS open_rentals, min(dt_locacao) AS oldest_start FROM ({latest}) "
    "WHERE upper(trim(status, ' ')) = 'A' AND dt_entrega IS NULL GROUP BY cd_agencia")
