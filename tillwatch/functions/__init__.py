"""Utilities with no business logic: dates, money, distance, strict JSON and tokenization."""
