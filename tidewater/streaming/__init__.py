"""Structured Streaming jobs that follow the lake as loads commit.

Committed loads arrive as files in a landing folder (one file or folder per
arrival, rows of one or more whole loads each, written in ledger order). The
jobs read them with ``readStream`` and keep their results in versioned
tables through ``foreachBatch`` sinks (:mod:`tidewater.streaming.batches`),
so a restart from the checkpoint never applies an arrival twice.
"""
