"""Restartable streaming jobs that keep tables up to date and never drop late-arriving rows."""
