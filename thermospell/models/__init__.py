"""Statistical and machine learning models for daily time series."""
