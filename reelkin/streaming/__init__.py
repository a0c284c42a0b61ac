"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each `start_*` function returns the running query. These jobs accept arbitrarily late data, so they keep their
state in warehouse tables rather than in a state store, where no watermark could evict it.
"""
