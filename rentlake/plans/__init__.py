"""Query plans: extracts, star schemas and analytic reports over the lake tables.

Each module has pure functions of DataFrames, plus ``run_<name>(spark,
source_dir)`` functions that read the raw export in ``source_dir`` (one
``<table>.parquet`` per source table) and return the query's DataFrame.
"""
