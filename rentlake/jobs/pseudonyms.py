"""A copy of the lake for analysts in which no person is named.

Codes and addresses of people become keyed digests (HMAC-SHA256).  Equal values have equal
digests in every table, so joins and counts stay as they were, and without the
secret nobody can find a value by trying all codes.  The digests are computed in Python
workers: an expression of Spark's own would show the secret in plans and event logs.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.jobs.layers import TableReader, parquet_export_reader
from rentlake.jobs.report import FAILED, OK, Outcome, describe_error, report_frame
from rentlake.session import new_work_dir, ship_package, use_utc
from rentlake.sources.lake import overwrite_table, table_path
from rentlake.sources.schemas import SOURCE_TABLES

ANALYTICS = "analytics"
TABLES = [*SOURCE_TABLES, "loc_transferencia_veiculo", "loc_cotacao"]

#: Columns that identify a person, in any table.
CODES = ("cd_cliente", "cd_funcionario", "nr_habilitacao")
ADDRESSES = ("ds_email",)
BLANKED = ("nm_cliente", "nm_funcionario", "ds_observacao")
BIRTH_DATES = ("data_nascimento",)

#: Environment variable with the secret for scheduled runs.
SECRET_VARIABLE = "RENTLAKE_PSEUDONYM_SECRET"


def pseudonym(secret: str):
    """A function of a text column that returns 32 hexadecimal digits, or null for null."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()

    def digests(values: pd.Series) -> pd.Series:
        # A batch repeats its values, such as the code of a frequent customer.
        known = {v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest()[:32] for v in values.dropna().unique()}
        return values.map(known).astype(object).where(values.notna(), None)

    return F.pandas_udf(digests, T.StringType())


def pseudonymize(table: DataFrame, secret: str) -> DataFrame:
    """``table`` with the columns that name a person replaced, and all other columns and rows as they are."""
    ship_package(table.sparkSession)
    replace = pseudonym(secret)

    def changed(field: T.StructField) -> Column:
        name, column = field.name.lower(), F.col(f"`{field.name}`")
        if name in CODES:
            column = replace(column.cast("string"))
        elif name in ADDRESSES:
            column = replace(F.trim(F.lower(column)))
        elif name in BLANKED:
            column = F.lit(None).cast(field.dataType)
        elif name in BIRTH_DATES:
            column = F.trunc(column, "year").cast(field.dataType)
        return column.alias(field.name)

    return table.select(*map(changed, table.schema))


def publish_pseudonymized(spark: SparkSession, read_source: TableReader, lake_root: str, secret: str,
                          tables: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Write a pseudonymized copy of every table to ``analytics/<table>``; return the report.

    A table that fails is reported, with the secret masked, and the others are still written.
    """
    use_utc(spark)
    outcomes = []
    for table in tables or TABLES:
        try:
            rows = overwrite_table(pseudonymize(read_source(table), secret), table_path(lake_root, ANALYTICS, table))
            outcomes.append(Outcome(table, OK, rows))
        except Exception as error:
            message = describe_error(error, (secret,))
            if strict:
                raise RuntimeError(f"{table}: {message}") from None
            outcomes.append(Outcome(table, FAILED, None, message))
    return report_frame(spark, outcomes)


def run_pseudonymized_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all tables of an export; return the customers as written.

    The secret comes from ``RENTLAKE_PSEUDONYM_SECRET``; without it, a random one holds for this copy alone.
    """
    root = new_work_dir(spark, "lake")
    secret = os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)
    publish_pseudonymized(spark, parquet_export_reader(spark, source_dir), root, secret, strict=True)
    return spark.read.parquet(table_path(root, ANALYTICS, "loc_cliente"))
