"""Readers and writers for input tables, point files, tile tables and shared scratch space."""
