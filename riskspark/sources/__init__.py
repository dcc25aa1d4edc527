"""Readers and input checks for the input tables: typed transactions, raw
CSV landing lines, scoring requests and the model registry."""
