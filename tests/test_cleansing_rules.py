"""Hand-built rows for the cleansing rules, dimension lookups and fact joins."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rentlake.operators.cleanse import attach_models, clean_orders, clean_table
from rentlake.plans import dimensions, facts

UTC = dt.timezone.utc


def test_exact_repeats_with_nulls_are_kept_once(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, None, "x")], "a int, b string, c string")
    assert clean_table(df).count() == 1


def test_rows_differing_only_in_case_both_survive(spark):
    df = spark.createDataFrame([(1, "Ana"), (1, " ANA ")], "cd int, nm string")
    assert sorted(r.nm for r in clean_table(df).collect()) == ["ana", "ana"]


def test_text_is_lowered_and_space_trimmed_only(spark):
    df = spark.createDataFrame([(" SÃO Paulo ",), ("\tTab",), (None,)], "nm string")
    got = [r.nm for r in clean_table(df).orderBy(F.col("nm").asc_nulls_last()).collect()]
    assert got == ["\ttab", "são paulo", None]


def test_date_named_columns_become_dates(spark):
    rows = [("2024-01-02", dt.datetime(2024, 1, 2, 10, tzinfo=UTC), dt.datetime(2024, 1, 2, 10, tzinfo=UTC)),
            ("2024-02-30", None, None), ("02/01/2024", None, None), ("2024-01-02 10:00:00", None, None),
            ("2024-1-2", None, None), ("", None, None)]
    df = spark.createDataFrame(rows, "DATA_FIM string, data_hora timestamp, dt_locacao timestamp")
    out = clean_table(df)
    types = dict(out.dtypes)
    assert types["DATA_FIM"] == "date" and types["data_hora"] == "date" and types["dt_locacao"] == "timestamp"
    got = {r.DATA_FIM for r in out.collect()}
    assert got == {dt.date(2024, 1, 2), None}
    assert out.where(F.col("data_hora").isNotNull()).first().data_hora == dt.date(2024, 1, 2)


def test_status_codes_are_decoded_once(spark):
    df = spark.createDataFrame([("A",), (" a ",), ("I",), ("X",), (None,)], "Status string")
    got = sorted(r.Status for r in clean_table(df).collect())
    assert got == sorted(["Ativo", "Ativo", "Inativo", "Desconhecido", "Desconhecido"])


def _order(nr, start, end, total="100.00", status="I", branch=1, customer=1):
    return (nr, customer, None, branch, None, start, None, end, Decimal(total), status, None, start)


ORDER_DDL = ("nr_pedido bigint, cd_cliente bigint, cd_funcionario bigint, cd_agencia bigint, "
             "cd_agencia_devolucao bigint, dt_locacao timestamp, dt_devolucao_prevista timestamp, "
             "dt_entrega timestamp, vl_total decimal(12,2), status string, ds_observacao string, "
             "dt_atualizacao timestamp")


def test_rental_length_in_days(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [_order(1, t0, t0 + dt.timedelta(hours=36)), _order(2, t0 + dt.timedelta(hours=36), t0),
            _order(3, t0, None)]
    got = {r.nr_pedido: (r.qt_dias, r.valor_total_calculado)
           for r in clean_orders(spark.createDataFrame(rows, ORDER_DDL)).collect()}
    assert got == {1: (1.5, 150.0), 2: (-1.5, -150.0), 3: (None, None)}


def test_vehicle_models_attach_with_case_insensitive_key(spark):
    vehicles = spark.createDataFrame([("ABC1234", 1), ("XYZ9999", 99)], "nr_placa string, cd_Modelo int")
    models = spark.createDataFrame([(1, "Uno", 3), (1, "Uno", 3)], "cd_modelo int, nm_modelo string, cd_fabricante int")
    out = attach_models(clean_table(vehicles), clean_table(models))
    rows = {r.nr_placa: (r.nm_modelo, r.cd_fabricante) for r in out.collect()}
    assert rows == {"abc1234": ("uno", 3), "xyz9999": (None, None)}


def test_time_dimension_keeps_instants_and_a_null_row(spark):
    t = dt.datetime(2024, 3, 5, 8, tzinfo=UTC)
    orders = spark.createDataFrame([(t,), (t + dt.timedelta(hours=2),), (None,), (t,)], "dt_locacao timestamp")
    rows = dimensions.dim_time(orders).collect()
    assert len(rows) == 3
    assert sum(1 for r in rows if r.data is None and r.ano is None and r.mes is None) == 1


def test_location_state_code_survives_only_in_rental_mart(spark):
    cities = spark.createDataFrame([(1, "x", 99)], "cd_cidade int, nm_cidade string, cd_estado int")
    states = spark.createDataFrame([(1, "s", "sp")], "cd_estado int, nm_estado string, sigla_estado string")
    assert dimensions.dim_location(cities, states).first().id_estado == 99
    assert dimensions.dim_location_matched(cities, states).first().id_estado is None


def test_order_number_matches_only_integer_plates(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    orders = clean_orders(spark.createDataFrame([_order(7, t0, t0 + dt.timedelta(days=1))], ORDER_DDL))
    vehicles = spark.createDataFrame([("007", 1, "suv", "flex"), ("ABC1234", 1, "suv", "flex")],
                                     "nr_placa string, cd_modelo int, tp_automovel string, tp_combustivel string")
    customers = spark.createDataFrame([(1, "c", 1, "h")], "cd_cliente bigint, nm_cliente string, "
                                      "cd_tp_cliente int, nr_habilitacao string")
    branches = spark.createDataFrame([(1, "b", 5)], "cd_agencia bigint, nm_agencia string, cd_cidade int")
    locations = spark.createDataFrame([], "id_cidade int, nome_cidade string, id_estado int, "
                                      "nome_estado string, sigla_estado string")
    fact = facts.fact_rental(orders, dimensions.dim_customer_licence(customers),
                             dimensions.dim_vehicle(vehicles), dimensions.dim_branch(branches), locations)
    rows = fact.collect()
    assert [(r.id_locacao, r.id_veiculo, r.id_cidade) for r in rows] == [(7, "007", None)]


def test_performance_keeps_unknown_branches_and_means_skip_nulls(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    raw = [_order(7, t0, t0 + dt.timedelta(days=1), "100.00", branch=500),
           _order(7, t0, t0 + dt.timedelta(days=2), "300.00", branch=500),
           (7, 1, None, 500, None, t0, None, None, None, "A", None, t0),
           _order(7, t0, t0 + dt.timedelta(days=1), "50.00", branch=600)]
    orders = clean_orders(spark.createDataFrame(raw, ORDER_DDL))
    vehicles = spark.createDataFrame([("7",)], "nr_placa string")
    geo = spark.createDataFrame([], "id_agencia bigint, nome_agencia string, id_cidade int, nome_cidade string, "
                                "id_estado int, nome_estado string, sigla_estado string")
    rows = facts.fact_vehicle_performance(orders, vehicles, geo).collect()
    assert len(rows) == 2 and all(r.id_agencia is None for r in rows)
    big = next(r for r in rows if r.quantidade_locacoes == 3)
    assert big.total_receita == Decimal("400.00") and big.media_receita_por_locacao == 200.0


def test_rental_length_of_dates(spark):
    from rentlake.functions.columns import duration_days
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 3))], "a date, b date")
    assert df.select(duration_days(F.col("a"), F.col("b")).alias("d")).first().d == 2.0


def test_unknown_or_null_customers_drop_from_revenue_but_not_performance(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    raw = [_order(7, t0, t0 + dt.timedelta(days=1), customer=1),
           _order(7, t0, t0 + dt.timedelta(days=2), customer=999),
           (7, None, None, 1, None, t0, None, t0 + dt.timedelta(days=3), Decimal("5.00"), "I", None, t0)]
    orders = clean_orders(spark.createDataFrame(raw, ORDER_DDL))
    customers = spark.createDataFrame([(1, "c", "t")], "id_cliente bigint, nome_cliente string, tipo_cliente string")
    vehicles = spark.createDataFrame([("7", 1, "suv", "flex")],
                                     "id_veiculo string, id_modelo int, tipo_automovel string, tipo_combustivel string")
    revenue = facts.fact_revenue(orders, customers, vehicles).collect()
    assert [(r.id_cliente, r.receita_total, r.dias_totais) for r in revenue] == [(1, Decimal("100.00"), 1.0)]
    geo = spark.createDataFrame([], "id_agencia bigint, nome_agencia string, id_cidade int, nome_cidade string, "
                                "id_estado int, nome_estado string, sigla_estado string")
    perf = facts.fact_vehicle_performance(orders, spark.createDataFrame([("7",)], "nr_placa string"), geo)
    assert perf.first().quantidade_locacoes == 3


def test_latest_version_is_the_greatest_row_whatever_the_order(spark):
    import random
    from rentlake.operators.versions import latest_versions
    rng = random.Random(1)
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for nr in range(1, 40):
        for _ in range(rng.randrange(1, 5)):
            upd = t0 + dt.timedelta(hours=rng.randrange(3))
            status = rng.choice(["A", "I", " i", None])
            total = rng.choice([None, Decimal("10.00"), Decimal("9.50")])
            rows.append((nr, rng.choice([None, 1, 2]), None, 1, None, t0, None, None, total, status, None, upd))

    def key(r):
        return tuple((v is not None, v) for v in (r[11],) + r[1:11])

    expected = {}
    for r in rows:
        if r[0] not in expected or key(r) > key(expected[r[0]]):
            expected[r[0]] = r
    for seed in (2, 3):
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, ORDER_DDL).repartition(5)
        got = {r.nr_pedido: tuple(r) for r in latest_versions(df).collect()}
        norm = {k: tuple(v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)
                for k, row in expected.items()}
        assert got == norm
