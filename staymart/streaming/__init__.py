"""Structured Streaming jobs.

Each `*_writer` function takes streaming DataFrames and returns a `DataStreamWriter`. The caller
sets a checkpoint location and a trigger, then starts the query. Every query can be stopped at any
time and restarted from its checkpoint without losing or duplicating rows.
"""
