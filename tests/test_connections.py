"""Database connections: split options reach the reader, and secrets reach no report.  No database is asked."""

from __future__ import annotations

from rentlake import cli
from rentlake.jobs import layers, refresh

# The logins are made up for these tests.
URL = "jdbc:mysql://maria:pa%24s-in-url@db:3306/rental?useSSL=true&trustStorePassword=store-pass"
PROPERTIES = {"user": "service-login", "password": "pass-in-file", "driver": "com.mysql.cj.jdbc.Driver"}
HIDDEN = ["maria", "pa%24s-in-url", "pa$s-in-url", "store-pass", "service-login", "pass-in-file"]


def _fail(spark, url, table, properties, **options):
    raise ConnectionError(f"{url} as {properties} says pa$s-in-url is wrong")


def test_errors_show_no_secret_of_the_connection(spark, workdir, monkeypatch):
    monkeypatch.setattr(layers, "jdbc_scan", _fail)
    reader = layers.jdbc_reader(spark, URL, PROPERTIES)
    errors = [layers.ingest_layer(spark, reader, workdir, ["loc_estado"]).first().error,
              refresh.lake_refresh(spark, reader, workdir, "run", ["loc_estado"]).first().error]
    for error in errors:
        assert "ConnectionError" in error and "useSSL=true" in error and "com.mysql" in error
        assert not [secret for secret in HIDDEN if secret in error]


def test_command_line_passes_tables_and_splits(spark, sf0001, workdir, monkeypatch, capsys):
    asked = {}

    def stand_in(session, url, table, properties, **options):
        asked[table] = options
        return session.read.parquet(f"{sf0001}/{table}.parquet")

    monkeypatch.setattr(layers, "jdbc_scan", stand_in)
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    with open(f"{workdir}/jdbc.properties", "w", encoding="utf-8") as file:
        file.writelines(f"{k}={v}\n" for k, v in PROPERTIES.items())
    try:
        cli.main(["refresh", "--lake", f"{workdir}/lake", "--run-id", "1", "--jdbc-url", URL, "--jdbc-properties",
                  f"{workdir}/jdbc.properties", "--table", "loc_estado", "--table", "loc_cidade", "--split", "loc_cidade:cd_cidade:1:240:4"])
    except SystemExit:  # marts need more tables than these
        pass
    assert asked == {"loc_estado": dict.fromkeys(("partition_column", "lower_bound", "upper_bound", "num_partitions")),
                     "loc_cidade": {"partition_column": "cd_cidade", "lower_bound": 1, "upper_bound": 240, "num_partitions": 4}}
    assert spark.read.parquet(f"{workdir}/lake/ingestion/loc_cidade").count() == 240
