"""Declared schemas of the source tables, as the source database exports them.

Column names and types are those of the operational car-rental database.
They are the contract the ingestion layer checks before cleansing runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Declared (column, type) pairs per source table, in source column order.
DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "loc_pedido_locacao": [
        ("nr_pedido", "bigint"), ("cd_cliente", "bigint"), ("cd_funcionario", "bigint"),
        ("cd_agencia", "bigint"), ("cd_agencia_devolucao", "bigint"),
        ("dt_locacao", "timestamp"), ("dt_devolucao_prevista", "timestamp"),
        ("dt_entrega", "timestamp"), ("vl_total", "decimal(12,2)"), ("status", "string"),
        ("ds_observacao", "string"), ("dt_atualizacao", "timestamp"),
    ],
    "loc_item_locacao": [
        ("nr_pedido", "bigint"), ("nr_item", "int"), ("nr_placa", "string"),
        ("vl_diaria", "decimal(12,2)"), ("qt_diarias", "int"),
    ],
    "loc_cliente": [
        ("cd_cliente", "bigint"), ("nm_cliente", "string"), ("cd_tp_cliente", "int"),
        ("nr_habilitacao", "string"), ("ds_email", "string"), ("data_cadastro", "string"),
        ("data_nascimento", "date"), ("cd_cidade", "int"), ("status", "string"),
    ],
    "loc_veiculo": [
        ("nr_placa", "string"), ("cd_modelo", "int"), ("tp_automovel", "string"),
        ("tp_combustivel", "string"), ("nr_ano_fabricacao", "int"), ("cd_agencia", "bigint"),
        ("km_atual", "bigint"), ("status", "string"), ("data_aquisicao", "date"),
    ],
    "loc_funcionario": [
        ("cd_funcionario", "bigint"), ("nm_funcionario", "string"), ("ds_cargo", "string"),
        ("cd_agencia", "bigint"), ("data_admissao", "string"), ("status", "string"),
    ],
    "loc_agencia": [
        ("cd_agencia", "bigint"), ("nm_agencia", "string"), ("cd_cidade", "int"),
        ("cd_estado", "int"),
    ],
    "loc_cidade": [("cd_cidade", "int"), ("nm_cidade", "string"), ("cd_estado", "int")],
    "loc_estado": [("cd_estado", "int"), ("nm_estado", "string"), ("sigla_estado", "string")],
    "loc_modelo": [("cd_modelo", "int"), ("nm_modelo", "string"), ("cd_fabricante", "int")],
    "loc_fabricante": [("cd_fabricante", "int"), ("nm_fabricante", "string")],
    "loc_tp_cliente": [("cd_tp_cliente", "int"), ("nm_tp_cliente", "string")],
}

#: The eleven source tables the jobs process by default, largest first.
SOURCE_TABLES: list[str] = list(DECLARED_COLUMNS)

#: Natural keys of the source tables.
NATURAL_KEYS: dict[str, list[str]] = {
    "loc_pedido_locacao": ["nr_pedido"],
    "loc_item_locacao": ["nr_pedido", "nr_item"],
    "loc_cliente": ["cd_cliente"],
    "loc_veiculo": ["nr_placa"],
    "loc_funcionario": ["cd_funcionario"],
    "loc_agencia": ["cd_agencia"],
    "loc_cidade": ["cd_cidade"],
    "loc_estado": ["cd_estado"],
    "loc_modelo": ["cd_modelo"],
    "loc_fabricante": ["cd_fabricante"],
    "loc_tp_cliente": ["cd_tp_cliente"],
}

#: Lookup tables whose size does not grow with the data.
FIXED_SIZE_LOOKUPS = ("loc_estado", "loc_cidade", "loc_agencia", "loc_modelo",
                      "loc_fabricante", "loc_tp_cliente")


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "decimal(12,2)": T.DecimalType(12, 2),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def declared_schema(table: str) -> T.StructType:
    """The declared schema of ``table`` as a nullable ``StructType``."""
    return T.StructType([T.StructField(name, _TYPES[dtype], True)
                         for name, dtype in DECLARED_COLUMNS[table]])
