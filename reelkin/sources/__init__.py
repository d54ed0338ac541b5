"""Readers and writers for input tables, raw files, results, stored tables and models."""
