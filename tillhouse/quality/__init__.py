"""Data quality checks for source tables: row counts, profiling, skew, referential integrity and cleaning."""
