"""Batch jobs. Each reads and writes stored tables and can run independently."""
