"""Structured Streaming jobs over landing feed files.

A landing folder receives files of received booking lines (the columns of
``booking_lines``: ``line_id, feed_file, line_no, received_at, line``). Each
job reads it with ``readStream`` and writes through ``foreachBatch`` into
folders partitioned by ``batch_id``: a replayed micro-batch (after a crash
between writing and committing) rewrites its own partition, so outputs stay
exactly-once together with the checkpoint's offset and commit logs.

Maintained tables (leaders, windows, latest status) are written as an
*upsert log*: every batch writes the rows it changed, and readers take, per
key, the row of the highest batch id.
"""
