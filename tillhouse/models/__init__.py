"""Forecasts and statistical models.

Spark aggregates sales into each model's sufficient statistics (counts and sums), so fitting cost
scales with the number of days, cities and products rather than the number of sales.
"""
