"""Ranked search in the free-text remarks of orders, through an inverted index.

Matches are ranked by BM25 with k1 = 1.2 and b = 0.75: words that few remarks hold count
more, and so do short remarks.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.plans import inputs
from rentlake.session import new_work_dir, ship_package

SEARCHES = ("avaria para-choque", "multa pedagio", "atraso voo", "cadeira infantil")
K1, B = 1.2, 0.75


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def words(text: Column) -> Column:
    """The words of a text: runs of letters, combining marks and digits, in lower case and composed form."""
    return F.regexp_extract_all(_composed(F.lower(text)), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))


def write_index(orders: DataFrame, folder: str) -> None:
    """Write the inverted index of ``ds_observacao`` below ``folder``.

    ``postings`` has a row for each word of each remark, with how often it occurs and the number of words of the
    remark.  It is sorted by word, so that a search reads little of it.
    ``totals`` has the number of remarks and of their words.
    """
    ship_package(orders.sparkSession)
    listed = orders.where("ds_observacao IS NOT NULL").select("nr_pedido", words(F.col("ds_observacao")).alias("words"))
    (listed.select("nr_pedido", F.size("words").alias("length"), F.explode("words").alias("word"))
     .groupBy("word", "nr_pedido", "length").agg(F.count(F.lit(1)).alias("times"))
     .repartitionByRange("word", "nr_pedido").sortWithinPartitions("word", "nr_pedido").write.parquet(f"{folder}/postings"))
    postings = orders.sparkSession.read.parquet(f"{folder}/postings")
    (postings.groupBy("nr_pedido").agg(F.first("length").alias("length"))
     .agg(F.count(F.lit(1)).alias("remarks"), F.sum("length").alias("words")).write.parquet(f"{folder}/totals"))


def search(spark: SparkSession, folder: str, searches: tuple[str, ...] = SEARCHES, top: int = 10) -> DataFrame:
    """The ``top`` remarks for each search, best first, from the index below ``folder``."""
    ship_package(spark)
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    found = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(wanted))
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    totals = spark.read.parquet(f"{folder}/totals").first()
    rare = F.log(1 + (F.lit(totals["remarks"]) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    mean = (totals["words"] or 0) / max(totals["remarks"], 1)
    weight = rare * (K1 + 1) * F.col("times") / (F.col("times") + K1 * (1 - B) + K1 * B * F.col("length") / F.lit(mean or 1.0))
    # There are as many words and searches here as were asked for.
    terms = F.broadcast(asked.join(holders, "word"))
    scores = found.join(terms, "word").groupBy("search", "nr_pedido").agg(F.round(F.sum(weight), 6).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "nr_pedido")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("search", "rank", "nr_pedido", "score"))


def run_remark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index the remarks of current orders and answer the usual searches."""
    folder = new_work_dir(spark, "remarks")
    write_index(inputs.current_orders(spark, source_dir, remarks=True).select("nr_pedido", "ds_observacao"), folder)
    return search(spark, folder)


#: DuckDB statement that scores every remark for every search.
REMARK_SEARCH_SQL = f"""
WITH d AS (SELECT nr_pedido, regexp_extract_all(nfc_normalize(lower(ds_observacao)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS words
           FROM ({inputs.CURRENT_ORDERS_SQL})),
r AS (SELECT nr_pedido, words, len(words) AS length, count(*) OVER () AS remarks, avg(len(words)) OVER () AS mean
      FROM d WHERE len(words) > 0),
q AS (SELECT search, unnest(list_distinct(regexp_extract_all(search, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS word
      FROM (VALUES {', '.join(f"('{s}')" for s in SEARCHES)}) AS s(search)),
f AS (SELECT search, word, nr_pedido, length, remarks, mean, len(list_filter(words, lambda x: x = word)) AS times
      FROM q JOIN r ON list_contains(words, word)),
n AS (SELECT *, count(*) OVER (PARTITION BY search, word) AS holders FROM f),
s AS (SELECT search, nr_pedido, round(sum(ln(1 + (remarks - holders + 0.5) / (holders + 0.5)) * 2.2 * times
                                          / (times + 0.3 + 0.9 * length / mean)), 6) AS score FROM n GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, nr_pedido) AS INTEGER) AS rank, nr_pedido, score
FROM s QUALIFY rank <= 10"""
