"""Queries over a chart data set, each a function of (spark, tables_dir).

`tables_dir` is the folder holding the data set's parquet tables
(`chart_rows.parquet`, `chart_lines.parquet`, `markets.parquet`).  Each
function returns a lazy DataFrame; `run_*` functions also write outputs.
"""
