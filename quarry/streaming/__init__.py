"""Structured Streaming jobs over files landing in a folder.

Each landed file is one source file's lines as Parquet, so the file source
hands whole files to a micro-batch and never splits one between batches.
Outputs are exactly-once across stops and restarts:

* Batch outputs are written by ``foreachBatch`` under ``batch_id=N`` with
  overwrite. The file source logs each batch's files before running it, so a
  batch replayed after a crash sees the same files and rewrites the same
  folder instead of adding a copy.
* Running word counts keep their totals in Spark's state store (in the
  checkpoint) and emit updated totals per batch.
"""
