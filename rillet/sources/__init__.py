"""Inputs: declared Parquet tables, raw lines, HTTP endpoints, JDBC catalogs."""
