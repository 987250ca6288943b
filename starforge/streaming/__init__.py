"""Restartable incremental loads on Structured Streaming file sources.

Every loader reads a folder of input files as a stream, records which files
it processed in a checkpoint, and runs with ``availableNow``: it processes
every file not seen before and stops, so it can be scheduled hourly, monthly
or yearly and rerun safely.
"""
