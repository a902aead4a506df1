"""Structured Streaming versions of the cleaning, ingest and running reports.

Each job has ``start_<job>`` (start with any trigger, returns the query),
``read_<job>`` (current result from the sink) and ``stream_<job>`` (process
what is available, then return the result); see ``blotter.streaming.jobs``.

Every job reads its table as a stream of arriving files, keeps its progress
(and any aggregation state) in a checkpoint folder, and writes to a sink that
a restart can neither double nor skip:

- row outputs use Spark's file sink, whose commit log makes each
  micro-batch's files visible exactly once;
- running aggregates use update mode; each micro-batch's changed rows are
  written to a folder named by the batch id, overwriting any earlier attempt
  of the same batch, and readers take the newest row of every key.
"""
