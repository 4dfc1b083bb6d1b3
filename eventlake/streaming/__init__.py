"""Structured Streaming forms of the jobs and monitors.

Every function here takes and returns *streaming* DataFrames (or starts a
query); the same operators as the batch jobs do the per-row work.
"""
