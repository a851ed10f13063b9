"""The copy for analysts keeps joins and counts, names nobody, and never shows the secret."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rentlake.jobs import pseudonyms
from rentlake.jobs.layers import parquet_export_reader

SECRET = "made-up secret for this test"


def _published(spark, folder, root, secret=SECRET):
    report = pseudonyms.publish_pseudonymized(spark, parquet_export_reader(spark, folder), root, secret).collect()
    assert [(r.table_name, r.status) for r in report] == [(t, "ok") for t in pseudonyms.TABLES]
    return {t: spark.read.parquet(f"{root}/analytics/{t}") for t in pseudonyms.TABLES}


def test_joins_and_counts_stay_as_they_were(spark, odd, workdir):
    raw = {t: spark.read.parquet(f"{odd}/{t}.parquet") for t in pseudonyms.TABLES}
    copy = _published(spark, odd, workdir)

    def groups(df, column):
        return sorted(r["count"] for r in df.where(F.col(column).isNotNull()).groupBy(column).count().collect())

    for table, df in raw.items():
        assert copy[table].columns == df.columns and copy[table].count() == df.count()
        kept = [c for c in df.columns if c not in (*pseudonyms.CODES, *pseudonyms.ADDRESSES, *pseudonyms.BLANKED,
                                                   *pseudonyms.BIRTH_DATES)]
        assert df.select(kept).exceptAll(copy[table].select(kept)).isEmpty()
        for column in set(df.columns) & set(pseudonyms.CODES):
            assert groups(df, column) == groups(copy[table], column)
            assert copy[table].where(f"{column} IS NOT NULL AND {column} NOT RLIKE '^[0-9a-f]{{32}}$'").isEmpty()
        for column in set(df.columns) & set(pseudonyms.BLANKED):
            assert copy[table].where(F.col(column).isNotNull()).isEmpty()
    for left, right, key in (("loc_pedido_locacao", "loc_cliente", "cd_cliente"), ("loc_cotacao", "loc_cliente", "cd_cliente"),
                             ("loc_pedido_locacao", "loc_funcionario", "cd_funcionario")):
        assert raw[left].join(raw[right], key).count() == copy[left].join(copy[right], key).count()
    born = copy["loc_cliente"].where("data_nascimento IS NOT NULL")
    assert born.where("month(data_nascimento) != 1 OR day(data_nascimento) != 1").isEmpty() and not born.isEmpty()


def test_pseudonyms_depend_on_the_secret_alone(spark):
    rows = spark.createDataFrame([(10, " Ana@Example.com"), (10, "ana@example.com "), (11, None)], "cd_cliente long, ds_email string")
    first, again, other = (pseudonyms.pseudonymize(rows, s).collect() for s in (SECRET, SECRET, "another"))
    assert first == again and not {r.cd_cliente for r in first} & {r.cd_cliente for r in other}
    assert first[0] == first[1] and first[2].ds_email is None
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(rows, "")


def test_the_secret_shows_nowhere(spark, odd, workdir):
    copy = pseudonyms.pseudonymize(spark.read.parquet(f"{odd}/loc_cliente.parquet"), SECRET)
    assert SECRET not in copy._jdf.queryExecution().toString()
    copy.write.parquet(f"{workdir}/copy")
    for folder, _, names in os.walk(workdir):
        for name in names:
            with open(os.path.join(folder, name), "rb") as file:
                assert SECRET.encode() not in file.read()

    def failing(table):
        raise OSError(f"no {table} for {SECRET}")

    report = pseudonyms.publish_pseudonymized(spark, failing, workdir, SECRET, ["loc_cliente"]).collect()
    assert report[0].status == "failed" and SECRET not in report[0].error
    with pytest.raises(RuntimeError) as error:
        pseudonyms.publish_pseudonymized(spark, failing, workdir, SECRET, ["loc_cliente"], strict=True)
    assert SECRET not in str(error.value)
