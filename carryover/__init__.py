"""Migrate account balances and usage counters from legacy extracts to billing tables with Spark."""
