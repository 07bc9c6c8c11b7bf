"""Jobs: each function takes a Spark session and a folder of input tables and returns the
result DataFrame of one report, stage or model run. Cross-check SQL for DuckDB sits beside the
jobs whose result it can state, for use as a cross-check."""
