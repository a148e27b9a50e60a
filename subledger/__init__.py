"""Subscription billing and accounting on Spark DataFrames."""
