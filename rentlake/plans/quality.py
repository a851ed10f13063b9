"""Source monitoring: schema checks, duplicate keys, referential integrity, column profiles.

Every report is one aggregation per table (or link) combined with
``unionByName``; no step brings table rows to the driver.  Only table
schemas, which are footer metadata, are compared on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.plans import inputs
from rentlake.sources.lake import exists
from rentlake.sources.schemas import DECLARED_COLUMNS, NATURAL_KEYS, SOURCE_TABLES

SCHEMA_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("problem", T.StringType()), T.StructField("expected_type", T.StringType()),
    T.StructField("found_type", T.StringType())])


def schema_differences(table: str, found: T.StructType | None,
                       declared: list[tuple[str, str]]) -> list[tuple]:
    """Differences between a found schema and a declaration (names compare case-insensitively)."""
    if found is None:
        return [(table, None, "table_missing", None, None)]
    present = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in found.fields}
    expected = {name.lower(): (name, dtype) for name, dtype in declared}
    rows = []
    for key, (name, dtype) in expected.items():
        if key not in present:
            rows.append((table, name, "missing", dtype, None))
        elif present[key][1] != dtype:
            rows.append((table, name, "type", dtype, present[key][1]))
    for key, (name, dtype) in present.items():
        if key not in expected:
            rows.append((table, name, "extra", None, dtype))
    return rows


def validate_source_schemas(spark: SparkSession, source_dir: str,
                            tables: list[str] | None = None,
                            declared: dict[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """One row per difference between each raw table and its declared schema."""
    declared = declared or DECLARED_COLUMNS
    rows = []
    for table in tables or SOURCE_TABLES:
        path = f"{source_dir.rstrip('/')}/{table}.parquet"
        found = inputs.raw(spark, source_dir, table).schema if exists(spark, path) else None
        rows.extend(schema_differences(table, found, declared[table]))
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def duplicate_key_summary(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Exact repeats, conflicting keys and null keys of one table, as one row."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = (distinct.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("__rows"), F.sum("__copies").alias("__copies"))
               .withColumn("__null", any_null))
    conflicting = (~F.col("__null")) & (F.col("__rows") >= 2)
    return per_key.agg(
        F.sum("__copies").alias("total_rows"),
        (F.sum("__copies") - F.sum("__rows")).alias("exact_repeats"),
        F.count(F.when(conflicting, 1)).alias("conflicting_keys"),
        F.coalesce(F.sum(F.when(conflicting, F.col("__rows"))), F.lit(0)).alias("conflicting_rows"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__copies"))), F.lit(0)).alias("null_keys"),
    ).select(F.lit(table).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("total_rows", "exact_repeats", "conflicting_keys", "conflicting_rows",
                         "null_keys")])


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table with a natural key: repeats, conflicting keys and rows, null keys."""
    parts = [duplicate_key_summary(t, inputs.raw(spark, source_dir, t), NATURAL_KEYS[t])
             for t in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


#: Foreign-key links checked between cleansed tables: (child, column, parent, column).
FOREIGN_KEYS = [
    ("loc_pedido_locacao", "cd_cliente", "loc_cliente", "cd_cliente"),
    ("loc_pedido_locacao", "cd_agencia", "loc_agencia", "cd_agencia"),
    ("loc_pedido_locacao", "cd_agencia_devolucao", "loc_agencia", "cd_agencia"),
    ("loc_pedido_locacao", "cd_funcionario", "loc_funcionario", "cd_funcionario"),
    ("loc_item_locacao", "nr_pedido", "loc_pedido_locacao", "nr_pedido"),
    ("loc_item_locacao", "nr_placa", "loc_veiculo", "nr_placa"),
    ("loc_veiculo", "cd_modelo", "loc_modelo", "cd_modelo"),
    ("loc_modelo", "cd_fabricante", "loc_fabricante", "cd_fabricante"),
    ("loc_cliente", "cd_tp_cliente", "loc_tp_cliente", "cd_tp_cliente"),
    ("loc_agencia", "cd_cidade", "loc_cidade", "cd_cidade"),
    ("loc_cidade", "cd_estado", "loc_estado", "cd_estado"),
]


def link_integrity(child_name: str, child: DataFrame, child_col: str,
                   parent_name: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Null and orphan counts of one link, from child keys counted before the join."""
    per_key = child.groupBy(F.col(child_col).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    known = parent.select(F.col(parent_col).alias("__p")).distinct()
    joined = per_key.join(known, F.col("__k") == F.col("__p"), "left")
    orphan = F.col("__k").isNotNull() & F.col("__p").isNull()
    return joined.agg(
        F.sum("__n").alias("child_rows"),
        F.sum(F.when(F.col("__k").isNull(), F.col("__n"))).alias("null_keys"),
        F.sum(F.when(orphan, F.col("__n"))).alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
    ).select(F.lit(f"{child_name}.{child_col}").alias("child"),
             F.lit(f"{parent_name}.{parent_col}").alias("parent"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("child_rows", "null_keys", "orphan_rows", "orphan_keys")])


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each foreign-key link between cleansed tables: null keys and orphans."""
    tables = {t: inputs.cleansed(spark, source_dir, t) for t in SOURCE_TABLES}
    parts = [link_integrity(c, tables[c], cc, p, tables[p], pc) for c, cc, p, pc in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)


def table_profile(table: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: type, counts, extremes as text, longest text.

    Counts, extremes and lengths come from one aggregation, exploded into
    one row per column.  Exact distinct counts come from a second pass over
    (column, value) pairs, deduplicated map-side before the shuffle; values
    are compared by their text form, which is exact for these types.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"__n{i}"),
                 F.min(c).cast("string").alias(f"__min{i}"), F.max(c).cast("string").alias(f"__max{i}"),
                 (F.max(F.length(c)) if isinstance(f.dataType, T.StringType)
                  else F.lit(None).cast("int")).alias(f"__len{i}")]
    entries = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        (F.col("__total") - F.col(f"__n{i}")).alias("null_count"),
                        F.col(f"__min{i}").alias("min_value"), F.col(f"__max{i}").alias("max_value"),
                        F.col(f"__len{i}").cast("int").alias("max_length"))
               for i, f in enumerate(fields)]
    measures = (df.agg(*aggs)
                .select(F.col("__total").alias("total_rows"), F.explode(F.array(*entries)).alias("e"))
                .select("total_rows", "e.*"))
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("position"),
                                         F.col(f"`{f.name}`").cast("string").alias("value"))
                                for i, f in enumerate(fields)]))
    distinct = (df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())
                .distinct().groupBy("position").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (measures.join(distinct, "position", "left")
            .select(F.lit(table).alias("table_name"), "column_name", "data_type", "total_rows",
                    "null_count", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
                    "min_value", "max_value", "max_length"))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of every raw source table."""
    return reduce(DataFrame.unionByName,
                  [table_profile(t, inputs.raw(spark, source_dir, t)) for t in SOURCE_TABLES])


def run_validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_source_schemas(spark, source_dir)


def run_duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_key_report(spark, source_dir)


def run_referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return referential_integrity_report(spark, source_dir)


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(spark, source_dir)


def _duplicate_sql(table: str, keys: list[str]) -> str:
    cols = ", ".join(c for c, _ in DECLARED_COLUMNS[table])
    key = ", ".join(keys)
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, CAST(sum(copies) AS BIGINT) AS total_rows, "
            f"CAST(sum(copies) - sum(rows) AS BIGINT) AS exact_repeats, "
            f"CAST(count(*) FILTER (WHERE NOT is_null AND rows >= 2) AS BIGINT) AS conflicting_keys, "
            f"CAST(coalesce(sum(rows) FILTER (WHERE NOT is_null AND rows >= 2), 0) AS BIGINT) AS conflicting_rows, "
            f"CAST(coalesce(sum(copies) FILTER (WHERE is_null), 0) AS BIGINT) AS null_keys "
            f"FROM (SELECT {key}, count(*) AS rows, sum(n) AS copies, bool_or({null}) AS is_null "
            f"FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {key})")


#: DuckDB statement of the duplicate-key report.
DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(_duplicate_sql(t, NATURAL_KEYS[t]) for t in SOURCE_TABLES)


def _link_sql(child: str, child_col: str, parent: str, parent_col: str) -> str:
    from rentlake.plans.inputs import CLEANSED_SQL
    return (f"SELECT '{child}.{child_col}' AS child, '{parent}.{parent_col}' AS parent, "
            f"count(*) AS child_rows, count(*) FILTER (WHERE c.{child_col} IS NULL) AS null_keys, "
            f"count(*) FILTER (WHERE c.{child_col} IS NOT NULL AND p.k IS NULL) AS orphan_rows, "
            f"count(DISTINCT c.{child_col}) FILTER (WHERE c.{child_col} IS NOT NULL AND p.k IS NULL) AS orphan_keys "
            f"FROM ({CLEANSED_SQL[child]}) c LEFT JOIN (SELECT DISTINCT {parent_col} AS k "
            f"FROM ({CLEANSED_SQL[parent]})) p ON c.{child_col} = p.k")


#: DuckDB statement of the referential-integrity report.
REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(_link_sql(*link) for link in FOREIGN_KEYS)
