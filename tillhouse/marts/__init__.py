"""Data marts for dashboards, including the store report."""
