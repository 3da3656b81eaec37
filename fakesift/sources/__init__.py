"""Readers and writers for input tables, CSV files, photo folders, persisted state and scratch space."""
