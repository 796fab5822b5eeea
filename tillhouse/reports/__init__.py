"""Analyses and dashboard datasets built from the enriched sales and the marts."""
