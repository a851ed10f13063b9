"""The chance that a customer rents again, learnt from how customers behaved before.

Time is cut into periods of 90 days that end at the instant in question.  A
customer's behaviour is one small row for each period, and what was known at the
start of a period is a sum over the earlier ones.  The model learns from the
starts of all periods that have ended, and is asked about the instant itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions.columns import SECONDS_PER_DAY, epoch_seconds
from rentlake.plans import inputs
from rentlake.plans.learning import fit_and_store
from rentlake.session import shared_dir

AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
PERIOD_DAYS = 90

#: Customers' periods with events that one task takes.
_ROWS_PER_TASK = 50_000

_FEATURES = ["rentals", "rentals_1", "rentals_2", "rentals_4", "rate", "days_since_rental", "rented_lately", "days_known",
             "quotes_1", "quotes_4", "days_since_quote", "has_new_quote", "is_out", "season_sin", "season_cos"]


def behaviour(current: DataFrame, quotes: DataFrame, as_of: dt.datetime = AS_OF, days: int = PERIOD_DAYS) -> DataFrame:
    """What was known about every customer at the start of each period, and whether they rented in it.

    Returns ``cd_cliente``, ``period`` (0 starts at ``as_of``, 1 a period earlier, and so on), ``rented_again`` and
    the features.  A customer's rows begin with the first period after their first rental.
    """
    spark = current.sparkSession
    shared_dir(spark)
    instant, length = F.lit(int(as_of.timestamp())), F.lit(days * SECONDS_PER_DAY)

    def events(rows: DataFrame, kind: str, at: Column) -> DataFrame:
        return rows.where(F.col("cd_cliente").isNotNull() & at.isNotNull()).select(
            "cd_cliente", F.lit(kind).alias("kind"), epoch_seconds(at).alias("at"))

    happened = (events(current, "rental", F.col("dt_locacao")).unionByName(events(current, "return", F.col("dt_entrega")))
                .unionByName(events(quotes, "quote", F.col("dt_cotacao"))))
    # Period p begins p lengths before the instant; what follows period 0 is of no concern.
    period = F.ceil((instant - F.col("at")) / length).cast("int")

    def only(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    by_period = (happened.withColumn("period", period).where("period >= 0").groupBy("cd_cliente", "period").agg(
        F.count(only("rental", F.lit(1))).alias("started"), F.min(only("rental", F.col("at"))).alias("first_rental"),
        F.max(only("rental", F.col("at"))).alias("last_rental"), F.count(only("return", F.lit(1))).alias("returned"),
        F.count(only("quote", F.lit(1))).alias("asked"), F.max(only("quote", F.col("at"))).alias("last_quote")))
    by_period = by_period.checkpoint()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-by_period.count() // _ROWS_PER_TASK))
    # An event just at the start of a period belongs to it, so it is rounded into the period before.
    since = by_period.where("started > 0").groupBy("cd_cliente").agg(F.max("period").alias("first"))
    every = since.where("first > 0").select("cd_cliente", F.explode(F.sequence(F.lit(0), F.col("first"))).alias("period"))
    rows = every.join(by_period, ["cd_cliente", "period"], "left").fillna(0, ["started", "returned", "asked"])
    # Tasks get no larger with more customers; the features of a part are read by one task.
    rows = rows.repartition(parts, "cd_cliente")

    before = Window.partitionBy("cd_cliente").orderBy(F.desc("period"))

    def known(column: str, periods: int | None = None, how=F.sum) -> Column:
        return how(column).over(before.rowsBetween(Window.unboundedPreceding if periods is None else -periods, -1))

    start = instant - F.col("period") * length
    elapsed = [(start - F.col(c)) / float(SECONDS_PER_DAY) for c in ("known_rental", "known_first", "known_quote")]
    turn = 2 * 3.141592653589793 * F.dayofyear(F.timestamp_seconds(start)) / 365.25
    rows = rows.select(
        "cd_cliente", "period", (F.col("started") > 0).alias("rented_again"), known("started").alias("all_rentals"),
        known("started", 1).alias("n1"), known("started", 2).alias("n2"), known("started", 4).alias("n4"),
        known("asked", 1).alias("q1"), known("asked", 4).alias("q4"), known("returned").alias("all_returns"),
        known("last_rental", how=F.max).alias("known_rental"), known("first_rental", how=F.min).alias("known_first"),
        known("last_quote", how=F.max).alias("known_quote")).where("all_rentals > 0")
    return rows.select(
        "cd_cliente", "period", "rented_again", F.log1p("all_rentals").alias("rentals"), F.log1p("n1").alias("rentals_1"),
        F.log1p("n2").alias("rentals_2"), F.log1p("n4").alias("rentals_4"),
        F.log1p(F.col("all_rentals") * days / (elapsed[1] + days)).alias("rate"), F.log1p(elapsed[0]).alias("days_since_rental"),
        (elapsed[0] < 30).cast("double").alias("rented_lately"), F.log1p(elapsed[1]).alias("days_known"),
        F.log1p("q1").alias("quotes_1"), F.log1p("q4").alias("quotes_4"),
        F.log1p(F.coalesce(elapsed[2], F.lit(3650.0))).alias("days_since_quote"),
        F.coalesce(F.col("known_quote") > F.col("known_rental"), F.lit(False)).cast("double").alias("has_new_quote"),
        F.log1p(F.greatest(F.lit(0), F.col("all_rentals") - F.col("all_returns"))).alias("is_out"),
        F.sin(turn).alias("season_sin"), F.cos(turn).alias("season_cos"))


def customer_churn_risk(current: DataFrame, quotes: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """For every customer who rented before ``as_of``: whether they rented within the next 90 days, and the learnt chance.

    What happens from ``as_of`` on shows in ``rented_again`` alone.
    """
    spark = current.sparkSession
    shared_dir(spark)
    rows = behaviour(current, quotes, as_of).withColumn("label", F.col("rented_again").cast("double")).checkpoint()
    asked = rows.where("period = 0")
    past = rows.where("period > 0")
    if past.select("rented_again").distinct().count() < 2:  # nothing to learn from: the share seen so far
        share = past.agg(F.coalesce(F.avg("label"), F.lit(0.5)).alias("p")).first()["p"]
        return asked.select("cd_cliente", "rented_again", F.lit(share).alias("p_rent_again"))
    model = fit_and_store(spark, Pipeline(stages=[
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001)]), past, "churn-model")
    return model.transform(asked).select("cd_cliente", "rented_again", vector_to_array("probability")[1].alias("p_rent_again"))


def run_customer_churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_churn_risk(inputs.current_orders(spark, source_dir), inputs.cleansed(spark, source_dir, "loc_cotacao"))
