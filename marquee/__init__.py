"""Batch and streaming movie recommendations on Apache Spark."""
