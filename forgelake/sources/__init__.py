"""Readers and writers for Parquet inputs, CSV drops, stored tables and scratch space."""
