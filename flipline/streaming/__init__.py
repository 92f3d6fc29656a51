"""Structured Streaming versions of the continuous jobs.

Each job reads a folder of landed files as a stream and applies every
micro-batch with ``foreachBatch`` to a keyed state table stored as one
version per batch, recorded in a commit log only once fully written.  A batch
already in the log is skipped, so a re-delivered batch changes nothing; a
batch that failed halfway is written again; and the stream's checkpoint lets
a stopped job resume where it left off.
"""
