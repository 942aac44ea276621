"""Analyses of code, package and price changes over time, and approximate feed statistics."""
