"""Loading jobs: cleaning, CSV ingest with quarantine, exports, storage layout, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import merging, quality
from blotter.operators.cleaning import clean_for_export, clean_reports
from blotter.operators.indexing import with_row_index
from blotter.operators.repair import repair_reports
from blotter.plans.common import cleaned_reports, raw_reports
from blotter.plans.context import new_output
from blotter.plans.offence_table import store_offences
from blotter.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from blotter.sources import join_files, read_table, write_csv_report, write_parquet_table, write_partitioned_by_year
from blotter.sources.csv_lines import (
    bad_lines,
    good_records,
    parse_records,
    parse_report_lines,
    read_export_lines,
    split_parsed,
)
from blotter.sources.lineage import checkpoint
from blotter.sources.tables import full_uri, mark_finished, part_files


def clean_offence_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw offence rows and store them as the Parquet offence table.

    Returns the stored table, which takes the place of any earlier copy.
    """
    return spark.table(store_offences(cleaned_reports(spark, source_dir), source_dir, out_dir))


def ingest_report_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the export files' lines, quarantine bad lines, clean and store the records.

    Both outputs take the place of earlier copies. Returns the stored offence table, with
    each row's file_name and line_no.
    """
    # Stored once parsed, since both outputs need the lines.
    cleaned, bad = split_parsed(checkpoint(parse_report_lines(read_table(spark, source_dir, "report_lines"))))
    write_parquet_table(bad, new_output(spark, "ingest_quarantine", source_dir, out_dir))
    return spark.table(store_offences(cleaned, source_dir, out_dir))


def quarantine_report_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The export lines that cannot be read as records, stored in the quarantine.

    Uses the ingest's parsing rules but writes only the quarantine, so a
    cleaned table stored by ``ingest_report_csv`` is left as it is.
    """
    bad = bad_lines(parse_report_lines(read_table(spark, source_dir, "report_lines")))
    quarantine = new_output(spark, "quarantine", source_dir, out_dir)
    write_parquet_table(bad, quarantine)
    return spark.read.schema(bad.schema).parquet(quarantine)


def load_export_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all CSV export files in ``folder`` into a cleaned table and set unreadable records aside.

    Returns one row for each record: a good one has the cleaned columns, a bad
    one its text in ``bad_record``. Both kinds are stored, each in a table of its own.
    """
    parsed = parse_records(read_export_lines(spark, folder), ["file_name"])
    cleaned = clean_reports(good_records(parsed, ["file_name"]), keep=["file_name"])
    bad = parsed.where(~F.col("good")).select("file_name", F.regexp_replace("line", r"\r\z", "").alias("bad_record"))
    table = new_output(spark, "loaded_table", folder, out_dir)
    quarantine = new_output(spark, "load_quarantine", folder, out_dir)
    write_parquet_table(cleaned, table)
    write_parquet_table(bad, quarantine)
    good = spark.read.schema(cleaned.schema).parquet(table).withColumn("bad_record", F.lit(None).cast("string"))
    return good.unionByName(spark.read.schema(bad.schema).parquet(quarantine), allowMissingColumns=True)


def merge_export_files(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       stored_table: str | None = None) -> DataFrame:
    """Bring the offence table up to date with the export files' lines, one row for each offence.

    Starts from ``stored_table``, or the cleaned raw rows without one. The merged
    table takes the place of the stored offence table; to merge into that, give
    its name. Bad lines, and good ones without an offence_id, are set aside.
    """
    parsed = checkpoint(parse_report_lines(read_table(spark, source_dir, "report_lines")))
    arrived, _ = split_parsed(parsed)
    merged = merging.merge_offences(cleaned_reports(spark, source_dir, stored_table), arrived)
    # The last field of a record is the offence's id.
    unmatched = ~F.col("good") | F.element_at("fields", -1).isNull()
    write_parquet_table(parsed.where(unmatched).select("file_name", "line_no", "line"),
                        new_output(spark, "merge_quarantine", source_dir, out_dir))
    return spark.table(store_offences(merged, source_dir, out_dir))


def harmonise_spellings(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        stored_table: str | None = None) -> DataFrame:
    """Store the offence table with one spelling for values that differ only in case, spacing or punctuation.

    Returns the spellings found and the standard one of each.
    """
    rows = cleaned_reports(spark, source_dir, stored_table)
    found = merging.spelling_variants(rows)
    # Stored first, so that Spark knows its size when it is joined to the rows.
    path = new_output(spark, "spellings", source_dir, out_dir)
    write_parquet_table(found, path)
    variants = spark.read.schema(found.schema).parquet(path)
    write_parquet_table(merging.apply_spellings(rows, variants), new_output(spark, "harmonised_table", source_dir, out_dir))
    return variants


def repair_offence_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           stored_table: str | None = None) -> DataFrame:
    """Fill missing values from what other rows say and make the result the stored offence table."""
    return spark.table(store_offences(repair_reports(cleaned_reports(spark, source_dir, stored_table)), source_dir, out_dir))


def export_reports_for_mapping(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               single_file: bool = True) -> DataFrame:
    """Second cleaning for the mapping tool, every row exported with a running index.

    The index follows the byte order of offence_id, NULL first, and is the
    first column. Many tasks write the rows as CSV parts, in index order by part
    number; one then joins them to the file ``offences.csv`` behind a header.
    ``single_file=False`` leaves parts, each with a header, for tools that read folders.
    """
    indexed = with_row_index(clean_for_export(raw_reports(spark, source_dir)), "offence_id")
    path = new_output(spark, "mapping_export", source_dir, out_dir)
    if not single_file:
        write_csv_report(indexed, path, single_file=False)
        return indexed
    write_csv_report(indexed, f"{path}/parts", header=False, single_file=False)
    join_files(spark, part_files(spark, f"{path}/parts"), f"{full_uri(spark, path)}/offences.csv",
               first=",".join(indexed.columns).encode() + b"\n")
    mark_finished(spark, path)
    return indexed


def write_reports_by_year(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned table partitioned by year and return it as read back.

    Period queries over the stored table read only the years they filter on.
    """
    path = new_output(spark, "offence_table_by_year", source_dir, out_dir)
    write_partitioned_by_year(cleaned_reports(spark, source_dir), path)
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def offence_field_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unparsable values per raw column."""
    return quality.field_quality(raw_reports(spark, source_dir))


def duplicate_offence_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offence records delivered more than once, with their number of copies."""
    return quality.duplicate_records(raw_reports(spark, source_dir))


# A typical question put to the named offence table.
DEFAULT_AD_HOC_SQL = """
SELECT district, year, count(*) AS offences, count(DISTINCT incident_id) AS incidents
FROM offence_reports
WHERE district IS NOT NULL
GROUP BY district, year
"""


def query_reports(df: DataFrame, sql: str, name: str = "offence_reports") -> DataFrame:
    """Name ``df`` as a temporary view and run ``sql`` over it; a reused name is replaced."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def ad_hoc_sql_over_reports(spark: SparkSession, source_dir: str, sql: str = DEFAULT_AD_HOC_SQL) -> DataFrame:
    """Run a user's SQL text over the cleaned offence table, named ``offence_reports``."""
    return query_reports(cleaned_reports(spark, source_dir), sql)


# Expected-result SQL (DuckDB) for the cleaned rows, over the raw ``offence_reports``
# table; the other jobs' expected-result SQL starts from this common table expression.
CLEANED_REPORTS_SQL = """
WITH cleaned AS (
  SELECT
    incident_num AS incident_id,
    translate(nullif(category, ''), '/,', '--') AS category,
    translate(nullif(descript, ''), ',', ';') AS description,
    nullif(day_of_week, '') AS day_of_week,
    CASE WHEN regexp_full_match(report_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE) END AS incident_date,
    nullif(report_time, '') AS time_of_day,
    TRY_CAST(substr(nullif(report_time, ''), 1, 2) AS INTEGER) AS hour,
    nullif(pd_district, '') AS district,
    translate(nullif(resolution, ''), ',', ';') AS resolution,
    translate(nullif(address, ''), '/', '-') AS address,
    TRY_CAST(nullif(x, '') AS DOUBLE) AS x,
    TRY_CAST(nullif(y, '') AS DOUBLE) AS y,
    nullif(location, '') AS location,
    nullif(pd_id, '') AS offence_id,
    TRY_CAST(nullif(split_part(nullif(report_date, ''), '/', 1), '') AS INTEGER) AS month,
    TRY_CAST(nullif(split_part(nullif(report_date, ''), '/', 2), '') AS INTEGER) AS day,
    TRY_CAST(nullif(split_part(nullif(report_date, ''), '/', 3), '') AS INTEGER) AS year
  FROM offence_reports
)
"""

CLEAN_OFFENCE_REPORTS_SQL = CLEANED_REPORTS_SQL + "SELECT * FROM cleaned"

WRITE_REPORTS_BY_YEAR_SQL = CLEAN_OFFENCE_REPORTS_SQL

DUPLICATE_OFFENCE_ROWS_SQL = """
SELECT pd_id, count(*) AS copies FROM offence_reports GROUP BY pd_id HAVING count(*) > 1
"""

EXPORT_REPORTS_FOR_MAPPING_SQL = """
WITH exported AS (
  SELECT
    incident_num AS incident_id,
    replace(nullif(category, ''), '/', '-') AS category,
    nullif(descript, '') AS description,
    nullif(day_of_week, '') AS day_of_week,
    CASE WHEN regexp_full_match(report_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE) END AS incident_date,
    nullif(report_time, '') AS time_of_day,
    nullif(pd_district, '') AS district,
    CASE WHEN resolution = 'NONE' THEN 'NO RESOLUTION' ELSE nullif(resolution, '') END AS resolution,
    replace(nullif(address, ''), '/', '-') AS address,
    TRY_CAST(nullif(x, '') AS DOUBLE) AS x,
    TRY_CAST(nullif(y, '') AS DOUBLE) AS y,
    nullif(location, '') AS location,
    nullif(pd_id, '') AS offence_id
  FROM offence_reports
)
SELECT CAST(row_number() OVER (ORDER BY offence_id NULLS FIRST) - 1 AS BIGINT) AS row_index,
       incident_id, category, description, day_of_week, incident_date, time_of_day, district,
       resolution, address, x, y, location, offence_id,
       CAST(year(incident_date) AS INTEGER) AS year, CAST(month(incident_date) AS INTEGER) AS month,
       CAST(day(incident_date) AS INTEGER) AS day
FROM exported
"""

HARMONISE_SPELLINGS_SQL = CLEANED_REPORTS_SQL + """
, counts AS (
  SELECT column_name, value, count(*) AS n,
         list_aggregate(regexp_extract_all(lower(value), '[\\p{L}\\p{M}\\p{N}]+'), 'string_agg', ' ') AS key
  FROM (SELECT category, district, resolution, address FROM cleaned)
  UNPIVOT (value FOR column_name IN (category, district, resolution, address))
  GROUP BY column_name, value
)
SELECT column_name, value, n, first(value) OVER (PARTITION BY column_name, key ORDER BY n DESC, value) AS standard
FROM counts WHERE key <> '' QUALIFY count(*) OVER (PARTITION BY column_name, key) > 1
"""


def _commonest_sql(link: str, value: str) -> str:
    return (f"(SELECT {link} AS link, first(v ORDER BY n DESC, v) AS v FROM (SELECT {link}, {value} AS v, count(*) AS n FROM rows "
            f"WHERE {link} IS NOT NULL AND {value} IS NOT NULL GROUP BY ALL) GROUP BY {link})")


REPAIR_OFFENCE_REPORTS_SQL = CLEANED_REPORTS_SQL + f"""
, rows AS (SELECT *, CASE WHEN x BETWEEN -180 AND 180 AND y > -90 AND y < 90 THEN {{'x': x, 'y': y}} END AS point FROM cleaned)
, known AS (
  SELECT r.*, coalesce(r.category, c.v) AS category_, coalesce(r.district, d.v, da.v) AS district_, coalesce(r.address, a.v) AS address_,
         coalesce(r.point, p.v, pa.v) AS point_, coalesce(r.incident_date, t.v) AS date_
  FROM rows r LEFT JOIN {_commonest_sql("description", "category")} c ON c.link = r.description
  LEFT JOIN {_commonest_sql("incident_id", "district")} d ON d.link = r.incident_id
  LEFT JOIN {_commonest_sql("address", "district")} da ON da.link = r.address
  LEFT JOIN {_commonest_sql("incident_id", "address")} a ON a.link = r.incident_id
  LEFT JOIN {_commonest_sql("incident_id", "point")} p ON p.link = r.incident_id
  LEFT JOIN {_commonest_sql("address", "point")} pa ON pa.link = r.address
  LEFT JOIN {_commonest_sql("incident_id", "incident_date")} t ON t.link = r.incident_id
)
SELECT incident_id, category_ AS category, description, day_of_week, date_ AS incident_date, time_of_day, hour, district_ AS district,
       resolution, address_ AS address, CASE WHEN point IS NULL AND point_ IS NOT NULL THEN point_.x ELSE x END AS x,
       CASE WHEN point IS NULL AND point_ IS NOT NULL THEN point_.y ELSE y END AS y, location, offence_id,
       CAST(CASE WHEN incident_date IS NULL AND date_ IS NOT NULL THEN month(date_) ELSE month END AS INTEGER) AS month,
       CAST(CASE WHEN incident_date IS NULL AND date_ IS NOT NULL THEN day(date_) ELSE day END AS INTEGER) AS day,
       CAST(CASE WHEN incident_date IS NULL AND date_ IS NOT NULL THEN year(date_) ELSE year END AS INTEGER) AS year,
       list_filter([CASE WHEN category IS NULL AND category_ IS NOT NULL THEN 'category' END,
                    CASE WHEN district IS NULL AND district_ IS NOT NULL THEN 'district' END,
                    CASE WHEN address IS NULL AND address_ IS NOT NULL THEN 'address' END,
                    CASE WHEN point IS NULL AND point_ IS NOT NULL THEN 'point' END,
                    CASE WHEN incident_date IS NULL AND date_ IS NOT NULL THEN 'incident_date' END], lambda c: c IS NOT NULL) AS filled
FROM known
"""


def _quality_row(name: str, unparsable: str = "false") -> str:
    missing = f"{name} IS NULL" if name == "incident_num" else f"({name} IS NULL OR {name} = '')"
    return (f"SELECT '{name}' AS column_name, CAST(count_if({missing}) AS BIGINT) AS missing, "
            f"CAST(count_if(NOT {missing} AND ({unparsable})) AS BIGINT) AS unparsable FROM offence_reports")


OFFENCE_FIELD_QUALITY_SQL = "\nUNION ALL\n".join([
    _quality_row("incident_num"),
    _quality_row("category", "regexp_matches(category, '\\p{Ll}') OR category LIKE ' %' OR category LIKE '% '"),
    _quality_row("descript"),
    _quality_row("day_of_week"),
    _quality_row("report_date", "NOT coalesce(regexp_full_match(report_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
                                "AND try_strptime(report_date, '%m/%d/%Y') IS NOT NULL, false)"),
    _quality_row("report_time", "NOT regexp_full_match(report_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')"),
    _quality_row("pd_district", "pd_district NOT IN ('SOUTHERN', 'MISSION', 'NORTHERN', 'CENTRAL', 'BAYVIEW', "
                                "'TENDERLOIN', 'INGLESIDE', 'TARAVAL', 'PARK', 'RICHMOND')"),
    _quality_row("resolution"),
    _quality_row("address"),
    _quality_row("x", "NOT regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"),
    _quality_row("y", "NOT regexp_full_match(y, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"),
    _quality_row("location"),
    _quality_row("pd_id"),
])
