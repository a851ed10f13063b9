"""Orders clustered in files, and ranked search in their remarks."""

from __future__ import annotations

from compare import compare, duckdb_over
from rentlake.plans import remarks


def test_search_matches_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert compare(remarks.run_remark_search(spark, folder), duckdb_over(folder), remarks.REMARK_SEARCH_SQL) == []


def test_case_accents_and_word_order_do_not_matter(spark, workdir):
    # Made-up remarks; the second stores its accent as a mark of its own.
    orders = spark.createDataFrame([(1, "Pedágio pago"), (2, "PEDÁGIO, multa"), (3, "sem nada"), (4, None), (5, "--")],
                                   "nr_pedido long, ds_observacao string")
    remarks.write_index(orders, workdir)
    found = [(r.rank, r.nr_pedido) for r in remarks.search(spark, workdir, ("multa pedágio",)).orderBy("rank").collect()]
    assert found == [(1, 2), (2, 1)]
    assert found == [(r.rank, r.nr_pedido) for r in remarks.search(spark, workdir, ("PEDÁGIO Multa",)).orderBy("rank").collect()]
