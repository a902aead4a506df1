"""Streaming jobs over arriving offence rows and export lines.

Every job comes in three parts:

- ``start_<job>`` declares the stream and starts it with the given trigger
  (by default it processes what is available and stops; pass e.g.
  ``{"processingTime": "1 minute"}`` to keep it running) and returns the
  ``StreamingQuery``;
- ``read_<job>`` returns the job's current result from its sink, at any time,
  also while the query runs;
- ``stream_<job>`` starts the job, waits until the available input is
  processed, and returns the result.

A later start with the same folders resumes from the checkpoint, so input
seen before is neither lost nor counted twice. Folders live under the output
root, keyed by the source folder, unless ``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from blotter.sources.tables import is_missing
from blotter.operators.cleaning import clean_reports
from blotter.operators.ranking import rank_district_categories
from blotter.plans.context import state_dir
from blotter.schema import CLEAN_SCHEMA
from blotter.sources import table_path
from blotter.sources.csv_lines import bad_lines, good_records, parse_report_lines
from blotter.streaming.io import (
    REPORT_LINE_SCHEMA,
    compact_upserts,
    offence_stream,
    read_latest,
    report_line_stream,
    run,
    start_count_sink,
    start_file_sink,
    start_upsert_sink,
    use_rocksdb_state,
)

PERIOD = (2016, 11, 3)
WEIGHT_KEYS = ["incident_id", "district", "year", "x", "y"]
DAILY_SCHEMA = StructType([CLEAN_SCHEMA["district"], CLEAN_SCHEMA["incident_date"], StructField("n", LongType())])
TOTALS = ["week_n", "month_n", "year_n", "week_rows"]
TOTALS_SCHEMA = StructType([StructField(n, LongType()) for n in TOTALS])
DISTRICT_CATEGORY_SCHEMA = StructType([CLEAN_SCHEMA["district"], CLEAN_SCHEMA["category"],
                                       StructField("n", LongType())])
WEIGHT_SCHEMA = StructType([CLEAN_SCHEMA[k] for k in WEIGHT_KEYS] + [StructField("weight", LongType())])
PAIR_SCHEMA = StructType([StructField("category_a", StringType()), StructField("category_b", StringType()),
                          StructField("incidents", LongType())])
WINDOW_SCHEMA = StructType([StructField("district", StringType()),
                            StructField("window_start", TimestampType()),
                            StructField("n", LongType())])


def _dirs(spark: SparkSession, job: str, source_dir: str, out_dir: str | None) -> tuple[str, str]:
    root = state_dir(spark, f"streams/{job}", source_dir, out_dir)
    return f"{root}/table", f"{root}/checkpoint"


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


# Stream definitions: transformations only ---------------------------------------------------

def cleaned_offences(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Arriving offence rows, cleaned as in the batch cleaning."""
    return clean_reports(offence_stream(spark, table_path(source_dir, "offence_reports"), max_files))


def unique_offences(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Cleaned rows, each offence_id passed on once; seen ids are kept without expiry."""
    return cleaned_offences(spark, source_dir, max_files).dropDuplicates(["offence_id"])


def daily_count_updates(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Running (district, incident_date, n) counts."""
    return (cleaned_offences(spark, source_dir, max_files)
            .where(F.col("incident_date").isNotNull())
            .groupBy("district", "incident_date")
            .agg(F.count(F.lit(1)).alias("n")))


def period_total_updates(spark: SparkSession, source_dir: str, max_files: int | None = None,
                         period: tuple[int, int, int] = PERIOD) -> DataFrame:
    """Running week, month and year totals of the period, with the week's row count."""
    year, month, from_day = period
    in_month = F.col("month") == F.lit(month)
    in_week = in_month & (F.col("day") >= F.lit(from_day))
    cat = F.col("category").isNotNull()
    return (cleaned_offences(spark, source_dir, max_files)
            .where(F.col("year") == F.lit(year))
            .agg(F.count_if(in_week & cat).alias("week_n"),
                 F.count_if(in_month & cat).alias("month_n"),
                 F.count("category").alias("year_n"),
                 F.count_if(in_week).alias("week_rows")))


def district_category_updates(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Running (district, category, n) counts of rows with a category."""
    return (cleaned_offences(spark, source_dir, max_files)
            .groupBy("district", "category").agg(F.count("category").alias("n")))


def incident_weight_updates(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Running rows per incident location."""
    return (cleaned_offences(spark, source_dir, max_files)
            .groupBy(*WEIGHT_KEYS).agg(F.count(F.lit(1)).alias("weight")))


def new_category_pairs(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """(category_a, category_b) for every incident that a micro-batch completes the pair in.

    The state store keeps each incident's categories with the times of the
    batches that brought them, so a category that comes again completes nothing. A
    batch that is repeated after a failure has its first time again.
    """
    seen = (cleaned_offences(spark, source_dir, max_files)
            .where(F.col("incident_id").isNotNull() & F.col("category").isNotNull())
            .withColumn("at", F.current_timestamp())
            .groupBy("incident_id").agg(F.collect_set(F.struct("category", "at")).alias("seen"))
            .withColumn("now", F.current_timestamp()))

    def categories(of_this_batch: bool) -> Column:
        return F.transform(F.filter("seen", lambda c: (c["at"] == F.col("now")) == of_this_batch), lambda c: c["category"])

    def pair(a: Column, b: Column) -> Column:
        return F.struct(F.least(a, b).alias("category_a"), F.greatest(a, b).alias("category_b"))

    def completed(a: Column) -> Column:
        beside = F.filter("new", lambda b: b > a)
        return F.transform(F.concat("old", beside), lambda b: pair(a, b))

    parts = (seen.select(F.array_distinct(categories(False)).alias("old"), categories(True).alias("new"))
             .select("old", F.array_except("new", "old").alias("new")))
    return parts.select(F.inline(F.flatten(F.transform("new", completed))))


def offence_events(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Cleaned rows with an event time: the incident date at its hour (0 to 23)."""
    d = F.col("incident_date")
    return (cleaned_offences(spark, source_dir, max_files)
            .where(d.isNotNull() & F.col("hour").isNotNull() & F.col("district").isNotNull()
                   & F.col("hour").between(0, 23))
            .withColumn("event_time", F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                                                       F.col("hour"), F.lit(0), F.lit(0))))


def hourly_window_updates(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Running counts per district and one-hour event-time window, without a lateness limit."""
    return (offence_events(spark, source_dir, max_files)
            .groupBy(F.col("event_time").alias("window_start"), "district")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("district", "window_start", "n"))


def closed_hourly_windows(spark: SparkSession, source_dir: str, max_files: int | None = None,
                          lateness: str = "1 day") -> DataFrame:
    """Counts per district and hour window, emitted once the window closes.

    A window closes when the watermark (latest event time seen, minus
    ``lateness``) passes its end; its state is then released and rows that
    arrive later are dropped. Spark judges a row late against the watermark of
    the previous micro-batch, so a row in the same micro-batch that closes its
    window still counts.
    """
    return (offence_events(spark, source_dir, max_files)
            .withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 hour").alias("w"), "district")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("district", F.col("w.start").alias("window_start"), "n"))


# Jobs ---------------------------------------------------------------------------------------

def start_clean_offence_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                trigger: dict | None = None) -> StreamingQuery:
    """Append cleaned arriving rows to the cleaned table (exactly-once file sink)."""
    table, checkpoint = _dirs(spark, "clean_offence_reports", source_dir, out_dir)
    return start_file_sink(cleaned_offences(spark, source_dir, max_files_per_trigger), table, checkpoint, trigger)


def read_clean_offence_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned table written so far."""
    return _read_table(spark, _dirs(spark, "clean_offence_reports", source_dir, out_dir)[0], CLEAN_SCHEMA)


def stream_clean_offence_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean offence rows as they arrive and append them to the cleaned table."""
    run(start_clean_offence_reports(spark, source_dir, out_dir, max_files_per_trigger))
    return read_clean_offence_reports(spark, source_dir, out_dir)


def start_dedupe_offence_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Append each offence record once, however far apart its copies arrive."""
    use_rocksdb_state(spark)
    table, checkpoint = _dirs(spark, "dedupe_offence_reports", source_dir, out_dir)
    return start_file_sink(unique_offences(spark, source_dir, max_files_per_trigger), table, checkpoint, trigger)


def read_dedupe_offence_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """One cleaned row per offence_id seen so far."""
    return _read_table(spark, _dirs(spark, "dedupe_offence_reports", source_dir, out_dir)[0], CLEAN_SCHEMA)


def stream_dedupe_offence_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean arriving rows and pass each offence_id on once, however late a copy arrives."""
    run(start_dedupe_offence_reports(spark, source_dir, out_dir, max_files_per_trigger))
    return read_dedupe_offence_reports(spark, source_dir, out_dir)


def start_daily_district_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                trigger: dict | None = None) -> StreamingQuery:
    """Keep per-district daily counts in the state store; write changed days per batch."""
    use_rocksdb_state(spark)
    table, checkpoint = _dirs(spark, "daily_district_counts", source_dir, out_dir)
    return start_upsert_sink(daily_count_updates(spark, source_dir, max_files_per_trigger),
                             table, checkpoint, trigger)


def read_daily_district_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current (district, incident_date, n) counts."""
    table = _dirs(spark, "daily_district_counts", source_dir, out_dir)[0]
    return read_latest(spark, table, ["district", "incident_date"], ["n"], DAILY_SCHEMA)


def stream_daily_district_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-district daily counts kept current; late rows update their own day."""
    run(start_daily_district_counts(spark, source_dir, out_dir, max_files_per_trigger))
    return read_daily_district_counts(spark, source_dir, out_dir)


def start_period_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None,
                        period: tuple[int, int, int] = PERIOD) -> StreamingQuery:
    """Keep the period's totals in the state store; write them per batch."""
    use_rocksdb_state(spark)
    table, checkpoint = _dirs(spark, "period_totals", source_dir, out_dir)
    return start_upsert_sink(period_total_updates(spark, source_dir, max_files_per_trigger, period),
                             table, checkpoint, trigger)


def read_period_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current week, month and year totals; no row while the week is empty."""
    table = _dirs(spark, "period_totals", source_dir, out_dir)[0]
    latest = read_latest(spark, table, [], TOTALS, TOTALS_SCHEMA)
    return latest.where(F.col("week_rows") > 0).select("week_n", "month_n", "year_n")


def stream_period_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         period: tuple[int, int, int] = PERIOD) -> DataFrame:
    """The dashboard's week, month and year totals kept current; no row while the week is empty."""
    run(start_period_totals(spark, source_dir, out_dir, max_files_per_trigger, period=period))
    return read_period_totals(spark, source_dir, out_dir)


def start_top_categories_by_district(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                     max_files_per_trigger: int | None = None,
                                     trigger: dict | None = None) -> StreamingQuery:
    """Keep (district, category) counts in the state store; write changed counts per batch."""
    use_rocksdb_state(spark)
    table, checkpoint = _dirs(spark, "top_categories_by_district", source_dir, out_dir)
    return start_upsert_sink(district_category_updates(spark, source_dir, max_files_per_trigger),
                             table, checkpoint, trigger)


def read_top_categories_by_district(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current three leading categories per district, ties kept."""
    table = _dirs(spark, "top_categories_by_district", source_dir, out_dir)[0]
    return rank_district_categories(read_latest(spark, table, ["district", "category"], ["n"],
                                                DISTRICT_CATEGORY_SCHEMA))


def stream_top_categories_by_district(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The three leading categories per district, from running (district, category) counts."""
    run(start_top_categories_by_district(spark, source_dir, out_dir, max_files_per_trigger))
    return read_top_categories_by_district(spark, source_dir, out_dir)


def start_incident_weights(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep incident location weights in the state store; write changed weights per batch."""
    use_rocksdb_state(spark)
    table, checkpoint = _dirs(spark, "incident_weights", source_dir, out_dir)
    return start_upsert_sink(incident_weight_updates(spark, source_dir, max_files_per_trigger),
                             table, checkpoint, trigger)


def read_incident_weights(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current weight of every incident location."""
    table = _dirs(spark, "incident_weights", source_dir, out_dir)[0]
    return read_latest(spark, table, WEIGHT_KEYS, ["weight"], WEIGHT_SCHEMA)


def stream_incident_weights(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Incident map weights kept current, counting rows of one incident that arrive apart."""
    run(start_incident_weights(spark, source_dir, out_dir, max_files_per_trigger))
    return read_incident_weights(spark, source_dir, out_dir)


def start_category_pair_incidents(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Keep each incident's categories in the state store; add the pairs that a batch completes to the counts."""
    use_rocksdb_state(spark)
    table, checkpoint = _dirs(spark, "category_pair_counts", source_dir, out_dir)
    return start_count_sink(new_category_pairs(spark, source_dir, max_files_per_trigger), table, checkpoint, "incidents", trigger)


def read_category_pair_incidents(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current count of every pair, highest first."""
    table = _dirs(spark, "category_pair_counts", source_dir, out_dir)[0]
    latest = read_latest(spark, table, *UPSERT_JOBS["category_pair_counts"], PAIR_SCHEMA)
    return latest.orderBy(F.desc("incidents"), "category_a", "category_b")


def stream_category_pair_incidents(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Category pair incident counts kept current across batches and restarts.

    An incident whose rows, or copies of them, arrive in different batches is
    still counted once per pair.
    """
    run(start_category_pair_incidents(spark, source_dir, out_dir, max_files_per_trigger))
    return read_category_pair_incidents(spark, source_dir, out_dir)


def start_hourly_district_windows(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Keep hour-window counts in the state store without expiry; write changed windows."""
    use_rocksdb_state(spark)
    table, checkpoint = _dirs(spark, "hourly_district_windows", source_dir, out_dir)
    return start_upsert_sink(hourly_window_updates(spark, source_dir, max_files_per_trigger),
                             table, checkpoint, trigger)


def read_hourly_district_windows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current count of every district and hour window."""
    table = _dirs(spark, "hourly_district_windows", source_dir, out_dir)[0]
    return read_latest(spark, table, ["district", "window_start"], ["n"], WINDOW_SCHEMA)


def stream_hourly_district_windows(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Offences per district in one-hour event-time windows; late rows still count."""
    run(start_hourly_district_windows(spark, source_dir, out_dir, max_files_per_trigger))
    return read_hourly_district_windows(spark, source_dir, out_dir)


def start_windows_late_cutoff(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None, trigger: dict | None = None,
                              lateness: str = "1 day") -> StreamingQuery:
    """Append each hour window once it closes (exactly-once file sink)."""
    use_rocksdb_state(spark)
    table, checkpoint = _dirs(spark, "windows_late_cutoff", source_dir, out_dir)
    return start_file_sink(closed_hourly_windows(spark, source_dir, max_files_per_trigger, lateness),
                           table, checkpoint, trigger)


def read_windows_late_cutoff(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hour windows closed so far."""
    return _read_table(spark, _dirs(spark, "windows_late_cutoff", source_dir, out_dir)[0], WINDOW_SCHEMA)


def stream_windows_late_cutoff(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None, lateness: str = "1 day") -> DataFrame:
    """Hourly district windows that close ``lateness`` after the latest event seen; later rows are dropped."""
    run(start_windows_late_cutoff(spark, source_dir, out_dir, max_files_per_trigger, lateness=lateness))
    return read_windows_late_cutoff(spark, source_dir, out_dir)


def start_ingest_report_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse arriving export lines: good rows to the cleaned table, bad lines to the quarantine.

    Two queries share the source, each with its own checkpoint and
    exactly-once file sink.
    """
    root = state_dir(spark, "streams/ingest_report_csv", source_dir, out_dir)
    source = table_path(source_dir, "report_lines")
    good = parse_report_lines(report_line_stream(spark, source, max_files_per_trigger))
    bad = parse_report_lines(report_line_stream(spark, source, max_files_per_trigger))
    cleaned = clean_reports(good_records(good), keep=("file_name", "line_no"))
    return (start_file_sink(cleaned, f"{root}/table", f"{root}/checkpoint_table", trigger),
            start_file_sink(bad_lines(bad), f"{root}/quarantine", f"{root}/checkpoint_quarantine", trigger))


INGESTED_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType())]
                             + CLEAN_SCHEMA.fields)


def read_ingest_report_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned rows of the good export lines ingested so far."""
    root = state_dir(spark, "streams/ingest_report_csv", source_dir, out_dir)
    return _read_table(spark, f"{root}/table", INGESTED_SCHEMA)


def read_stream_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine written by the streaming ingest."""
    root = state_dir(spark, "streams/ingest_report_csv", source_dir, out_dir)
    return _read_table(spark, f"{root}/quarantine", REPORT_LINE_SCHEMA)


def stream_ingest_report_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest export lines as they arrive, quarantine bad lines, and return the cleaned table."""
    for query in start_ingest_report_csv(spark, source_dir, out_dir, max_files_per_trigger):
        run(query)
    return read_ingest_report_csv(spark, source_dir, out_dir)


# Keys and values of the jobs that write through the upsert sink.
UPSERT_JOBS = {
    "daily_district_counts": (["district", "incident_date"], ["n"]),
    "period_totals": ([], TOTALS),
    "top_categories_by_district": (["district", "category"], ["n"]),
    "incident_weights": (WEIGHT_KEYS, ["weight"]),
    "category_pair_counts": (["category_a", "category_b"], ["incidents"]),
    "hourly_district_windows": (["district", "window_start"], ["n"]),
}


def compact(spark: SparkSession, job: str, source_dir: str, out_dir: str | None = None) -> int | None:
    """Fold a running aggregate job's written batches into a snapshot (see ``compact_upserts``).

    Run it now and then beside a long-running query so that reads stay
    proportional to the result, not to the number of batches written.
    """
    keys, values = UPSERT_JOBS[job]
    return compact_upserts(spark, _dirs(spark, job, source_dir, out_dir)[0], keys, values)
