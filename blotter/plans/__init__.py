"""Whole jobs: read the tables under a source folder, run an analysis, write its report.

Every job is callable as ``job(spark, source_dir)`` and returns the result
as a DataFrame. Reports, staged tables, saved models and stream state go
under ``out_dir`` when given, else under the root from
``blotter.plans.context.output_root``.
"""
