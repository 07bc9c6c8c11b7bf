"""Structured Streaming jobs that keep cycle tables, fleet overviews, field predictions and
ingested uploads current as input files land.

Every job writes through ``foreachBatch``. Cycle, label and prediction tables are bucketed by
battery and updated by replacing the rows of the batteries a micro-batch touched, which
is idempotent; additive totals and upload tables are versioned snapshots, where micro-batch n
reads the newest version below n and writes version n. Either way a batch replayed after a
failure leaves the same result, and the checkpoint guarantees each input row is counted once.
"""
