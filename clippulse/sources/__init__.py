"""Readers and writers for landing files, tables, samples and shared scratch space."""
