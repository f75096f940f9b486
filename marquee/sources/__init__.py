"""Readers and writers for tables, raw text deliveries, published recommendations and models."""
