"""Relational operators over candle DataFrames: de-duplication, ranking, rollups, coverage."""
