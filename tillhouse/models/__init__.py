"""Forecasting, scoring and segmentation models, each reported with a baseline or a goodness-of-fit metric."""
