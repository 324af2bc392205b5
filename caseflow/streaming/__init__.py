"""Structured Streaming jobs that keep stored tables current as rows arrive.

Every micro-batch appends its changes to Parquet tables
(:mod:`caseflow.streaming.change_table`), and the stream's checkpoint records
which input files are done.  A restart resumes from the checkpoint; a
micro-batch that was interrupted is replayed, and replaying it changes nothing.
"""
