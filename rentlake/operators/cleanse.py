"""Schema-driven cleansing of raw tables.

The generic rules, applied in this order to any table:

1. rows equal in every column (nulls equal) are kept once;
2. every string column is lower-cased and stripped of outer spaces;
3. every string, date or timestamp column whose name contains ``data``
   (any case) becomes a date;
4. a column named ``status`` (any case) is decoded to Ativo / Inativo /
   Desconhecido.

Repeats are removed before text is normalised, so rows that differ only in
case or padding both survive.  Column names and order are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.functions.columns import (decode_status, duration_days, normalize_text,
                                        parse_iso_date)

FieldSelector = Callable[[T.StructField], bool]
FieldRewrite = Callable[[Column, T.StructField], Column]


def is_string(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def is_date_named(field: T.StructField) -> bool:
    """A string, date or timestamp column whose name contains ``data``."""
    return ("data" in field.name.lower()
            and isinstance(field.dataType, (T.StringType, T.DateType,
                                            T.TimestampType, T.TimestampNTZType)))


def is_status(field: T.StructField) -> bool:
    return field.name.lower() == "status"


def map_matching_columns(df: DataFrame, selector: FieldSelector, rewrite: FieldRewrite) -> DataFrame:
    """Rewrite every column chosen by ``selector`` in one projection.

    Columns keep their names and positions; with no match the table is unchanged.
    """
    fields = df.schema.fields
    if not any(selector(f) for f in fields):
        return df
    return df.select([
        rewrite(F.col(f"`{f.name}`"), f).alias(f.name) if selector(f) else F.col(f"`{f.name}`")
        for f in fields
    ])


def to_date_rule(c: Column, field: T.StructField) -> Column:
    """The date rule: strict ``yyyy-MM-dd`` text, or the UTC day of an instant."""
    if isinstance(field.dataType, T.StringType):
        return parse_iso_date(c)
    return F.to_date(c)


def cleanse_columns(df: DataFrame) -> DataFrame:
    """Rules 2-4 of the module docstring, as a single projection.

    Only apply to raw data: a second pass would turn ``Ativo`` into
    ``Desconhecido``.
    """
    columns = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if is_string(f):
            c = normalize_text(c)
        if is_date_named(f):
            c = to_date_rule(c, f)
        if is_status(f):
            c = decode_status(c)
        columns.append(c.alias(f.name))
    return df.select(columns)


def clean_table(raw: DataFrame) -> DataFrame:
    """Apply all generic cleansing rules to a raw table."""
    return cleanse_columns(raw.dropDuplicates())


def with_rental_length(orders: DataFrame) -> DataFrame:
    """Append ``qt_dias`` and ``valor_total_calculado`` to cleansed orders.

    ``qt_dias`` is the rental length in days from ``dt_locacao`` to
    ``dt_entrega``; ``valor_total_calculado`` multiplies it by ``vl_total``
    (unrounded), as the published reports expect.
    """
    return orders.withColumns({
        "qt_dias": duration_days(F.col("dt_locacao"), F.col("dt_entrega")),
    }).withColumns({
        "valor_total_calculado": F.col("qt_dias") * F.col("vl_total").cast("double"),
    })


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Cleanse raw rental orders and add the rental length and its product with the total."""
    return with_rental_length(clean_table(raw_orders))


def attach_models(vehicles: DataFrame, models: DataFrame, key: str = "cd_modelo",
                  clash_prefix: str = "modelo_") -> DataFrame:
    """Left-join cleansed vehicles to cleansed models on ``key``.

    Output: every vehicle column in order, then the model's columns except
    its key; a model column named like a vehicle column gets ``clash_prefix``.
    Vehicles with a null or unknown model keep null model columns; several
    model rows for one code each give a row.
    """
    vehicle_cols = {c.lower() for c in vehicles.columns}
    model_key = next(c for c in models.columns if c.lower() == key.lower())
    renamed = {}
    for c in models.columns:
        if c == model_key:
            continue
        renamed[c] = f"{clash_prefix}{c}" if c.lower() in vehicle_cols else c
    m = models.select(F.col(model_key).alias("__model_key"),
                      *[F.col(c).alias(a) for c, a in renamed.items()])
    v = vehicles.alias("v")
    joined = v.join(m, F.col(f"v.{key}") == F.col("__model_key"), "left")
    return joined.select([F.col(f"v.`{c}`") for c in vehicles.columns]
                         + [F.col(f"`{a}`") for a in renamed.values()])


def clean_vehicles(raw_vehicles: DataFrame, raw_models: DataFrame) -> DataFrame:
    """Cleanse the fleet and attach each vehicle's (cleansed) model attributes."""
    return attach_models(clean_table(raw_vehicles), clean_table(raw_models))
