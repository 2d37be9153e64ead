"""Warehouse jobs: loads, merges, the report build, the audit log and the monthly run."""
