"""Idempotent Parquet sinks: interrupted or rerun jobs neither lose nor duplicate rows.

Every table assumes a single writer at a time.
"""
