"""Offence-record analytics on Spark.

The package turns raw police offence records into a typed table and runs the
analyses a crime-analysis team needs over it: counts and rankings by time,
district and category, resolution rates and correlations, co-occurring
offence categories, approximate sketches, field-quality checks, a daily count
forecast, and streaming versions of the running reports.

Layout:

- ``blotter.functions``: column expressions (date parts, hour, labels).
- ``blotter.operators``: ``DataFrame -> DataFrame`` analyses.
- ``blotter.sources``: readers, CSV-line parsing and report writers.
- ``blotter.plans``: whole jobs that read the tables, run an analysis and
  write its report, each callable as ``job(spark, source_dir)``.
- ``blotter.streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
