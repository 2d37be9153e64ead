"""Readers for Parquet tables, delivered text files and relational databases."""
