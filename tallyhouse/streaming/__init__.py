"""Structured Streaming jobs that incrementally update warehouse tables.

Books accept arbitrarily late postings, so these jobs do not use watermarks. State is stored in
the same warehouse tables that readers query, and each micro-batch reads and writes only the
affected partitions.
"""
