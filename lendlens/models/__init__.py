"""Forecasting, imputation and clustering models trained on the lending fact tables."""
