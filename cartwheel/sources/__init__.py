"""Readers for the shop's inputs: Parquet tables, CSV extracts and feed files,
the record stream (batch or streaming) and warehouse tables over JDBC."""
