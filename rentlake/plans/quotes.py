"""Price quotes and the rentals that came of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.columns import SECONDS_PER_DAY, seconds_between
from rentlake.operators.ordered import bracket_levels, neighbours_in_key
from rentlake.plans import inputs


def matched_quotes(quotes: DataFrame, current: DataFrame) -> DataFrame:
    """Quotes with the start of the rental that each led to, as ``rented_at``, or null.

    Nothing links a rental to a quote, so every rental takes the customer's latest quote before it that no
    earlier rental took.  In order of time, quotes and rentals then pair up like opening and
    closing brackets, which needs no loop over a customer's rows: a frequent customer is split over tasks.
    """
    asked = quotes.where(F.col("cd_cliente").isNotNull() & F.col("dt_cotacao").isNotNull())
    events = asked.select("cd_cliente", F.col("dt_cotacao").alias("at"), F.lit(False).alias("is_rental"),
                          F.col("nr_cotacao").alias("number"), "ds_canal").unionByName(
        current.where(F.col("cd_cliente").isNotNull() & F.col("dt_locacao").isNotNull()).select(
            "cd_cliente", F.col("dt_locacao").alias("at"), F.lit(True).alias("is_rental"), F.col("nr_pedido").alias("number"),
            F.lit(None).cast("string").alias("ds_canal")))
    order = ["at", "is_rental", "number"]
    levels = bracket_levels(events.withColumn("opens", ~F.col("is_rental")), "cd_cliente", order, "opens")
    pairs = neighbours_in_key(levels.where(F.col("level").isNotNull()).select(
        F.struct("cd_cliente", "level").alias("place"), *order, "ds_canal"), "place", order, ["at", "is_rental"])
    found = pairs.where(~F.col("is_rental")).select(
        "ds_canal", F.col("at").alias("dt_cotacao"), F.when(F.col("next_is_rental"), F.col("next_at")).alias("rented_at"))
    never = quotes.where(F.col("cd_cliente").isNull() | F.col("dt_cotacao").isNull())
    return found.unionByName(never.select("ds_canal", "dt_cotacao", F.lit(None).cast("timestamp").alias("rented_at")))


def quote_conversion(quotes: DataFrame, current: DataFrame) -> DataFrame:
    """Quotes, rentals that came of them and the mean days in between, by channel and month of the quote."""
    days = seconds_between(F.col("dt_cotacao"), F.col("rented_at")) / float(SECONDS_PER_DAY)
    return (matched_quotes(quotes, current)
            .groupBy("ds_canal", F.year("dt_cotacao").alias("ano"), F.month("dt_cotacao").alias("mes"))
            .agg(F.count(F.lit(1)).alias("quotes"), F.count("rented_at").alias("converted"),
                 (F.count("rented_at") / F.count(F.lit(1))).alias("conversion_rate"), F.avg(days).alias("mean_days")))


def run_quote_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return quote_conversion(inputs.cleansed(spark, source_dir, "loc_cotacao"), inputs.current_orders(spark, source_dir))
