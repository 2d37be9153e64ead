"""Storage layer: warehouse tables, bucketed tables and shared scratch space."""
