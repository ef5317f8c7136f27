"""Readers and writers for exports, landed CSV files and input tables."""
