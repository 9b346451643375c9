"""Structured Streaming jobs.

Each job reads its input table as a file stream, processes every
micro-batch with the same operators as the batch jobs inside
``foreachBatch``, and writes the batch to ``<out>/batch_id=<n>`` with
overwrite.  A replayed batch (after a restart from the checkpoint)
rewrites the same folder, so output is exactly once; the final view is a
grouped read over all batches.
"""
