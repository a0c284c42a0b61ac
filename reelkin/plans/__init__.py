"""Batch jobs. Each takes paths, chains operators and atomically commits its tables to a warehouse."""
