"""Structured Streaming jobs that incrementally update stored tables as rows or files arrive.

Each job checkpoints under its ``output_dir``. When restarted with the same folder, it resumes
without losing or duplicating rows. By default a job processes the available data and returns its
table; with ``every="1 minute"`` it keeps running at that trigger interval instead.

Requests can arrive weeks late and must still be counted, so no job sets a watermark.
"""
