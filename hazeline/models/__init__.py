"""Forecasting models fitted for all series at once. Fitted models are represented as a DataFrame."""
