"""Structured Streaming jobs for the filing feed and uploads.

Each job has its own directory for its checkpoint, initial historical data and tables. It processes
all available input and returns its table; rerunning it on the same directory resumes from the
checkpoint. The jobs accept arbitrarily late data, so they use no watermark: state is stored in
RocksDB, and the output does not depend on arrival order or micro-batch boundaries.

A micro-batch reads only the stored rows that it affects. It is materialized before being joined with
the history, so that peer groups skewed only in the feed are detected and distributed across tasks.
"""
