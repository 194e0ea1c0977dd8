"""Structured Streaming versions of the jobs.

Progress lives in each query's checkpoint folder; every write a micro-batch
makes is keyed by its batch id, so a batch replayed after a stop rewrites
the same output instead of adding to it.
"""
