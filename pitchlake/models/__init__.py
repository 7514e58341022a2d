"""Estimation, forecasting and search models fitted on the stored tables."""
