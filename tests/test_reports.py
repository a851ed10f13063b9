"""Graph reports, column profiles, schema checks and models over the real tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentlake.plans import demand, flows, inputs, quality
from rentlake.sources.schemas import DECLARED_COLUMNS
from test_operators import _components


def test_flow_components_and_rank(spark, sf0001):
    matrix = flows.run_branch_flow_matrix(spark, sf0001).where("one_way").collect()
    edges = [(r.origem, r.destino) for r in matrix]
    expected = _components(edges)
    got = {r.cd_agencia: r.component for r in flows.run_branch_flow_components(spark, sf0001).collect()}
    assert got == expected
    vertices = sorted(expected)
    index = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    w = np.zeros((n, n))
    for r in matrix:
        w[index[r.origem], index[r.destino]] += r.trips
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    s = np.full(n, 1.0 / n)
    for _ in range(3000):
        s = 0.15 / n + 0.85 * (p.T @ s + s[out == 0].sum() / n)
    scores = {r.cd_agencia: r.score for r in flows.run_branch_flow_rank(spark, sf0001).collect()}
    for v in vertices:
        assert abs(scores[v] - s[index[v]]) <= 1e-4 * s[index[v]]


def test_column_profile_matches_pandas(spark, odd):
    rows = {(r.table_name, r.column_name): r for r in quality.run_column_profile(spark, odd).collect()}
    assert len(rows) == sum(len(cols) for cols in DECLARED_COLUMNS.values())
    raw = inputs.raw(spark, odd, "loc_cliente").toPandas()
    for column in raw.columns:
        r = rows[("loc_cliente", column)]
        values = raw[column].dropna()
        assert r.total_rows == len(raw) and r.null_count == len(raw) - len(values)
        assert r.distinct_count == values.nunique()
        if raw[column].dtype == object and len(values) and isinstance(values.iloc[0], str):
            assert r.max_length == values.str.len().max()
            assert r.min_value == min(values) and r.max_value == max(values)


def test_schema_check_reports_each_difference(spark, sf0001, workdir):
    assert quality.run_validate_source_schemas(spark, sf0001).count() == 0
    import shutil
    import os
    for name in DECLARED_COLUMNS:
        if name != "loc_estado":
            shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(workdir, f"{name}.parquet"))
    (inputs.raw(spark, sf0001, "loc_veiculo").drop("km_atual")
     .withColumn("nr_ano_fabricacao", F.col("nr_ano_fabricacao").cast("string"))
     .coalesce(1).write.mode("overwrite").parquet(os.path.join(workdir, "loc_veiculo.parquet")))
    got = sorted((r.table_name, r.column_name, r.problem)
                 for r in quality.validate_source_schemas(spark, workdir).collect())
    assert got == [("loc_estado", None, "table_missing"), ("loc_veiculo", "km_atual", "missing"),
                   ("loc_veiculo", "nr_ano_fabricacao", "type")]


def test_forecast_covers_four_weeks_per_branch(spark, sf0001):
    fc = demand.run_rental_demand_forecast(spark, sf0001)
    per_branch = fc.groupBy("cd_agencia").count().select("count").distinct().collect()
    assert [r["count"] for r in per_branch] == [28]
    assert fc.where(F.col("forecast_rentals") < 0).count() == 0
