"""Batch jobs. Each reads from a store or source, validates its input, then writes and logs its results."""
