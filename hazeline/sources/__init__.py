"""Readers and writers for input tables, ZIP archives, panels, experiment artifacts and incremental tables."""
