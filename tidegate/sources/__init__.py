"""Readers for the job's inputs: Parquet tables, a relational database, TSV and JSON files."""
