"""Inventory availability and replenishment analytics on Spark DataFrames."""
