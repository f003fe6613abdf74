"""Jobs: sources, operators and sinks wired together.

Each job reads the tables it needs from a folder holding one Parquet file per
table (``<data_dir>/<name>.parquet``) and returns a DataFrame.  Streaming jobs
run as real Structured Streaming queries with their own checkpoints under the
session's shared checkpoint folder: they process all available input, stop,
and return their stored output.  For continuous operation, the ``run_*``
functions take explicit sources, output folders and checkpoints and start a
query with a processing-time trigger (the production default is noted per
job), or with ``trigger=None`` process what is available and stop.
"""
