"""Streaming jobs that incrementally update tables as sales and files arrive.

Each job processes new input since its last run with the same `output_dir` and returns its table.
"""
