"""Report jobs: counts, rankings, rates, class shares and period headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import headlines, hot_spots, outcomes, ranking, repeats, summaries
from blotter.plans.common import cleaned_reports, csv_report, json_dashboard, offence_classes
from blotter.operators.forecast import daily_district_counts
from blotter.plans.context import new_output, state_dir
from blotter.plans.ingest import CLEANED_REPORTS_SQL
from blotter.sources import read_table, stage_counts

# Reporting period of the dashboard: the year, its month, and the first day of the "week".
PERIOD = (2016, 11, 3)


def monthly_category_report(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            stored_table: str | None = None) -> DataFrame:
    """Offences per calendar month and category, years pooled, months named; written as CSV."""
    res = summaries.monthly_category_report(cleaned_reports(spark, source_dir, stored_table))
    return csv_report(res, new_output(spark, "monthly_category_report", source_dir, out_dir))


def monthly_counts(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Offences per calendar month, years pooled."""
    return summaries.monthly_counts(cleaned_reports(spark, source_dir, stored_table))


def hourly_counts(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Offences per hour of the day."""
    return summaries.hourly_counts(cleaned_reports(spark, source_dir, stored_table))


def yearly_category_counts(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Offences per year and category, for trends across years."""
    return summaries.yearly_category_counts(cleaned_reports(spark, source_dir, stored_table))


def weekday_hour_counts(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Offences per weekday and hour."""
    return summaries.weekday_hour_counts(cleaned_reports(spark, source_dir, stored_table))


def category_counts(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Offence rows per category."""
    return summaries.category_counts(cleaned_reports(spark, source_dir, stored_table))


def district_resolution_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               stored_table: str | None = None) -> DataFrame:
    """Offences per district and outcome; written as CSV."""
    res = summaries.district_resolution_counts(cleaned_reports(spark, source_dir, stored_table))
    return csv_report(res, new_output(spark, "district_resolution_counts", source_dir, out_dir))


def incident_weights(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     stored_table: str | None = None) -> DataFrame:
    """Severity weight of each incident location for the map layer; written as CSV part files."""
    res = summaries.incident_weights(cleaned_reports(spark, source_dir, stored_table))
    return csv_report(res, new_output(spark, "incident_weights", source_dir, out_dir), single_file=False)


def resolution_points(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      stored_table: str | None = None) -> DataFrame:
    """Distinct incident map points with their outcome; written as CSV part files."""
    res = summaries.resolution_points(cleaned_reports(spark, source_dir, stored_table))
    return csv_report(res, new_output(spark, "resolution_points", source_dir, out_dir), single_file=False)


def district_addresses(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Distinct addresses of each district."""
    return summaries.district_addresses(cleaned_reports(spark, source_dir, stored_table))


def address_counts(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Offences at each address of each district."""
    return summaries.address_counts(cleaned_reports(spark, source_dir, stored_table))


def repeat_address_totals(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Repeat addresses and their offences in the three central districts."""
    return summaries.repeat_address_totals(cleaned_reports(spark, source_dir, stored_table))


def address_correlation(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Correlation of repeat addresses with their offence totals across the central districts."""
    return summaries.address_correlation(cleaned_reports(spark, source_dir, stored_table))


def resolution_rate_by_district(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                stored_table: str | None = None) -> DataFrame:
    """Resolved share per district, highest first; written as CSV."""
    res = summaries.resolution_rate(cleaned_reports(spark, source_dir, stored_table))
    return csv_report(res, new_output(spark, "resolution_rate_by_district", source_dir, out_dir))


def resolution_correlation(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Correlation of resolved with total offences across districts."""
    return summaries.resolution_correlation(cleaned_reports(spark, source_dir, stored_table))


def monthly_resolution_rate(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Resolved share per district and month, for trend charts."""
    return summaries.monthly_resolution_rate(cleaned_reports(spark, source_dir, stored_table))


def collar_class_counts(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Total, blue-collar and white-collar offences per year and district."""
    return summaries.class_counts(cleaned_reports(spark, source_dir, stored_table), offence_classes(spark, source_dir))


def collar_class_shares(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        stored_table: str | None = None) -> DataFrame:
    """Blue- and white-collar shares per year and district; written as CSV."""
    res = summaries.class_shares(cleaned_reports(spark, source_dir, stored_table), offence_classes(spark, source_dir))
    return csv_report(res, new_output(spark, "collar_class_shares", source_dir, out_dir))


def collar_yearly_peaks(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        stored_table: str | None = None) -> DataFrame:
    """Largest single-district blue and white counts per year; written as CSV."""
    res = summaries.class_yearly_peaks(cleaned_reports(spark, source_dir, stored_table),
                                       offence_classes(spark, source_dir))
    return csv_report(res, new_output(spark, "collar_yearly_peaks", source_dir, out_dir))


def top_categories_by_district(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               table: str = "district_category_counts", stored_table: str | None = None) -> DataFrame:
    """Three leading categories per district, ties kept, single-offence groups dropped.

    The (district, category, count) counts are staged as a comma-delimited
    catalog table first; the ranking reads the staged table and is written
    as one CSV file.
    """
    staged = stage_counts(ranking.district_category_counts(cleaned_reports(spark, source_dir, stored_table)), table,
                          new_output(spark, "staged/" + table, source_dir, out_dir))
    return csv_report(ranking.rank_district_categories(staged),
                      new_output(spark, "top_categories_by_district", source_dir, out_dir))


def top_categories_by_hour(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           table: str = "hour_category_counts", stored_table: str | None = None) -> DataFrame:
    """Three leading categories per hour of the day, ties kept, from staged counts."""
    staged = stage_counts(ranking.hour_category_counts(cleaned_reports(spark, source_dir, stored_table)), table,
                          new_output(spark, "staged/" + table, source_dir, out_dir))
    return csv_report(ranking.rank_hour_categories(staged),
                      new_output(spark, "top_categories_by_hour", source_dir, out_dir))


def top_categories_by_month(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            table: str = "month_category_counts", stored_table: str | None = None) -> DataFrame:
    """Three leading categories per calendar month, ties kept, from staged counts."""
    staged = stage_counts(summaries.monthly_category_counts(cleaned_reports(spark, source_dir, stored_table)), table,
                          new_output(spark, "staged/" + table, source_dir, out_dir))
    return csv_report(ranking.rank_month_categories(staged),
                      new_output(spark, "top_categories_by_month", source_dir, out_dir))


def peak_hour_by_weekday(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         stored_table: str | None = None) -> DataFrame:
    """Busiest hour or hours of each weekday; written as CSV."""
    res = ranking.peak_hour_by_weekday(cleaned_reports(spark, source_dir, stored_table))
    return csv_report(res, new_output(spark, "peak_hour_by_weekday", source_dir, out_dir))


def dominant_category_by_hour_district(spark: SparkSession, source_dir: str,
                                       out_dir: str | None = None, stored_table: str | None = None) -> DataFrame:
    """Commonest category or categories per hour and district, catch-all left out; CSV."""
    res = ranking.dominant_category(cleaned_reports(spark, source_dir, stored_table))
    return csv_report(res, new_output(spark, "dominant_category_by_hour_district", source_dir, out_dir))


def top_addresses_by_district(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Addresses with the most offences in each district, ties kept."""
    return ranking.top_addresses_by_district(cleaned_reports(spark, source_dir, stored_table))


def district_year_trend(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Offences per district and year with the change from the district's previous year."""
    return summaries.district_year_trend(cleaned_reports(spark, source_dir, stored_table))


def open_case_backlog(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Offences that each district had open at the end of every month."""
    return outcomes.open_case_backlog(cleaned_reports(spark, source_dir, stored_table), read_table(spark, source_dir, "resolution_updates"))


def resolution_time_curves(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Share of each category's offences that are still unresolved after so many days."""
    return outcomes.resolution_time_curves(cleaned_reports(spark, source_dir, stored_table), read_table(spark, source_dir, "resolution_updates"))


def hot_spot_areas(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Areas in which offences concentrate, for the map and patrol planning."""
    return hot_spots.hot_spot_areas(cleaned_reports(spark, source_dir, stored_table))


def incident_size_profile(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """How many incidents have one, two or more offences, per district and year."""
    return summaries.incident_size_profile(cleaned_reports(spark, source_dir, stored_table))


def unusual_district_days(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Days on which a district recorded far more offences than in the four weeks before."""
    return summaries.unusual_district_days(daily_district_counts(cleaned_reports(spark, source_dir, stored_table)))


def near_repeat_rates(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """How often an incident of each category follows another close by within two weeks."""
    return repeats.near_repeat_rates(cleaned_reports(spark, source_dir, stored_table))


def chronic_addresses(spark: SparkSession, source_dir: str, min_days: int = 10,
                      stored_table: str | None = None) -> DataFrame:
    """Addresses with offences on many distinct days, busiest first."""
    return summaries.chronic_addresses(cleaned_reports(spark, source_dir, stored_table), min_days)


def district_weekday_hour_grid(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Each district's offences by weekday and hour, with each cell's share, for patrol planning."""
    return summaries.district_weekday_hour_grid(cleaned_reports(spark, source_dir, stored_table))


def resolution_outcome_mix(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Share of each resolution outcome within every category and year."""
    return summaries.resolution_outcome_mix(cleaned_reports(spark, source_dir, stored_table))


def period_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                  period: tuple[int, int, int] = PERIOD,
                  stored_table: str | None = None) -> DataFrame:
    """Week, month and year totals of the reporting period; appended to the dashboard."""
    res = headlines.period_totals(cleaned_reports(spark, source_dir, stored_table), *period)
    return json_dashboard(res, state_dir(spark, "dashboard/period_totals", source_dir, out_dir))


def district_period_counts(spark: SparkSession, source_dir: str,
                           period: tuple[int, int, int] = PERIOD,
                           stored_table: str | None = None) -> DataFrame:
    """District league table for the week, month and year of the period."""
    return headlines.district_period_counts(cleaned_reports(spark, source_dir, stored_table), *period)


def headline_district(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      period: tuple[int, int, int] = PERIOD,
                      stored_table: str | None = None) -> DataFrame:
    """The week's leading district; appended to the dashboard."""
    res = headlines.headline_district(cleaned_reports(spark, source_dir, stored_table), *period)
    return json_dashboard(res, state_dir(spark, "dashboard/headline_district", source_dir, out_dir))


def category_period_leaders(spark: SparkSession, source_dir: str,
                            period: tuple[int, int, int] = PERIOD,
                            stored_table: str | None = None) -> DataFrame:
    """Leading category of the week, the month and the year, each on its own."""
    return headlines.category_period_leaders(cleaned_reports(spark, source_dir, stored_table), *period)


def headline_category(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      period: tuple[int, int, int] = PERIOD,
                      stored_table: str | None = None) -> DataFrame:
    """The category leading all three periods, if one does; appended to the dashboard."""
    leaders = headlines.category_period_leaders(cleaned_reports(spark, source_dir, stored_table), *period)
    res = headlines.headline_category(leaders)
    return json_dashboard(res, state_dir(spark, "dashboard/headline_category", source_dir, out_dir))


# Expected-result SQL (DuckDB) for the report jobs, over the raw tables.
_C = CLEANED_REPORTS_SQL

_MONTH_LABEL = ("CASE WHEN month BETWEEN 1 AND 12 THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug',"
                "'Sep','Oct','Nov','Dec'][month] ELSE CAST(month AS VARCHAR) END")

MONTHLY_CATEGORY_REPORT_SQL = _C + f"""
SELECT {_MONTH_LABEL} AS month_name, category, count(category) AS n FROM cleaned GROUP BY month, category
"""
MONTHLY_COUNTS_SQL = _C + "SELECT month, count(category) AS n FROM cleaned GROUP BY month"
HOURLY_COUNTS_SQL = _C + "SELECT hour, count(category) AS n FROM cleaned GROUP BY hour"
YEARLY_CATEGORY_COUNTS_SQL = _C + "SELECT year, category, count(category) AS n FROM cleaned GROUP BY year, category"
WEEKDAY_HOUR_COUNTS_SQL = _C + """
SELECT day_of_week, hour, count(category) AS n FROM cleaned GROUP BY day_of_week, hour
"""
CATEGORY_COUNTS_SQL = _C + "SELECT category, count(*) AS n FROM cleaned GROUP BY category"
DISTRICT_RESOLUTION_COUNTS_SQL = _C + """
SELECT district, resolution, count(*) AS n FROM cleaned GROUP BY district, resolution
"""
INCIDENT_WEIGHTS_SQL = _C + """
SELECT incident_id, district, year, x, y, count(*) AS weight FROM cleaned GROUP BY incident_id, district, year, x, y
"""
RESOLUTION_POINTS_SQL = _C + "SELECT DISTINCT incident_id, district, year, resolution, x, y FROM cleaned"
DISTRICT_ADDRESSES_SQL = _C + "SELECT DISTINCT district, address FROM cleaned"
ADDRESS_COUNTS_SQL = _C + "SELECT district, address, count(category) AS n FROM cleaned GROUP BY district, address"
REPEAT_ADDRESS_TOTALS_SQL = _C + """
SELECT district, count(*) AS addresses, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT district, address, count(category) AS n FROM cleaned GROUP BY district, address)
WHERE district IN ('NORTHERN', 'SOUTHERN', 'CENTRAL') AND n <> 1
GROUP BY district
"""
ADDRESS_CORRELATION_SQL = _C + """
, totals AS (
  SELECT district, count(*) AS addresses, sum(n) AS n
  FROM (SELECT district, address, count(category) AS n FROM cleaned GROUP BY district, address)
  WHERE district IN ('NORTHERN', 'SOUTHERN', 'CENTRAL') AND n <> 1
  GROUP BY district
)
SELECT CASE WHEN stddev_pop(addresses) * stddev_pop(n) > 0
            THEN covar_pop(addresses, n) / (stddev_pop(addresses) * stddev_pop(n)) END AS r
FROM totals
"""
_RATE = """
SELECT district, count_if(resolution IS NOT NULL AND resolution <> 'NONE') AS resolved,
       count(resolution) AS total
FROM cleaned WHERE district IS NOT NULL GROUP BY district
"""
RESOLUTION_RATE_BY_DISTRICT_SQL = _C + f"""
SELECT district, resolved, total, resolved / total * 100 AS pct FROM ({_RATE}) WHERE resolved >= 2
"""
RESOLUTION_CORRELATION_SQL = _C + f"""
SELECT CASE WHEN stddev_pop(resolved) * stddev_pop(total) > 0
            THEN covar_pop(resolved, total) / (stddev_pop(resolved) * stddev_pop(total)) END AS r
FROM ({_RATE}) WHERE resolved >= 2
"""
MONTHLY_RESOLUTION_RATE_SQL = _C + """
SELECT year, month, district, resolved, total, resolved / total * 100 AS pct
FROM (SELECT year, month, district,
             count_if(resolution IS NOT NULL AND resolution <> 'NONE') AS resolved, count(resolution) AS total
      FROM cleaned WHERE year IS NOT NULL AND month IS NOT NULL AND district IS NOT NULL
      GROUP BY year, month, district)
WHERE total >= 1
"""
_CLASS_COUNTS = """
, flags AS (
  SELECT category, bool_or(class_name = 'blue') AS is_blue, bool_or(class_name = 'white') AS is_white
  FROM offence_classes GROUP BY category
), class_counts AS (
  SELECT c.year, c.district, count(c.category) AS total,
         count(*) FILTER (WHERE f.is_blue) AS blue, count(*) FILTER (WHERE f.is_white) AS white
  FROM cleaned c LEFT JOIN flags f ON c.category = f.category
  GROUP BY c.year, c.district
)
"""
COLLAR_CLASS_COUNTS_SQL = _C + _CLASS_COUNTS + "SELECT * FROM class_counts"
COLLAR_CLASS_SHARES_SQL = _C + _CLASS_COUNTS + """
SELECT year, district, white / total * 100 AS white_pct, blue / total * 100 AS blue_pct
FROM class_counts WHERE year IS NOT NULL AND district IS NOT NULL AND blue >= 1 AND white >= 1
"""
COLLAR_YEARLY_PEAKS_SQL = _C + _CLASS_COUNTS + """
SELECT year, max(white) AS white_peak, max(blue) AS blue_peak
FROM class_counts WHERE year IS NOT NULL GROUP BY year HAVING max(white) >= 1 AND max(blue) >= 1
"""


def _top_k_sql(key: str, label: str, drop_singletons: bool, k: int = 3) -> str:
    where = "WHERE n <> 1" if drop_singletons else ""
    return _C + f"""
SELECT {label}, category, n FROM (
  SELECT *, dense_rank() OVER (PARTITION BY {key} ORDER BY n DESC) AS r
  FROM (SELECT {key}, category, count(category) AS n FROM cleaned GROUP BY {key}, category) {where}
) WHERE r <= {k}
"""


TOP_CATEGORIES_BY_DISTRICT_SQL = _top_k_sql("district", "district", True)
TOP_CATEGORIES_BY_HOUR_SQL = _top_k_sql("hour", "hour", False)
TOP_CATEGORIES_BY_MONTH_SQL = _top_k_sql("month", _MONTH_LABEL + " AS month_name", False)
PEAK_HOUR_BY_WEEKDAY_SQL = _C + """
SELECT day_of_week, hour, n FROM (
  SELECT *, max(n) OVER (PARTITION BY day_of_week) AS top
  FROM (SELECT day_of_week, hour, count(category) AS n FROM cleaned
        WHERE day_of_week IS NOT NULL GROUP BY day_of_week, hour)
) WHERE n = top
"""
DOMINANT_CATEGORY_BY_HOUR_DISTRICT_SQL = _C + """
SELECT hour, district, category, n FROM (
  SELECT *, max(n) OVER (PARTITION BY hour, district) AS top
  FROM (SELECT hour, district, category, count(*) AS n FROM cleaned
        WHERE category IS NOT NULL AND category <> 'OTHER OFFENSES' AND hour IS NOT NULL AND district IS NOT NULL
        GROUP BY hour, district, category)
) WHERE n = top
"""
TOP_ADDRESSES_BY_DISTRICT_SQL = _C + """
SELECT district, address, n FROM (
  SELECT *, dense_rank() OVER (PARTITION BY district ORDER BY n DESC) AS r
  FROM (SELECT district, address, count(category) AS n FROM cleaned
        WHERE district IS NOT NULL AND address IS NOT NULL GROUP BY district, address)
) WHERE r <= 3
"""
_PERIOD = """
, period AS (
  SELECT district, category,
         month = 11 AS in_month, month = 11 AND day >= 3 AS in_week
  FROM cleaned WHERE year = 2016
)
"""
PERIOD_TOTALS_SQL = _C + _PERIOD + """
SELECT count_if(in_week AND category IS NOT NULL) AS week_n,
       count_if(in_month AND category IS NOT NULL) AS month_n,
       count(category) AS year_n
FROM period HAVING count_if(in_week) > 0
"""
DISTRICT_PERIOD_COUNTS_SQL = _C + _PERIOD + """
SELECT district, count_if(in_week AND category IS NOT NULL) AS week_n,
       count_if(in_month AND category IS NOT NULL) AS month_n, count(category) AS year_n
FROM period GROUP BY district
"""
HEADLINE_DISTRICT_SQL = _C + _PERIOD + """
SELECT district, week_n, month_n, year_n FROM (
  SELECT district, count_if(in_week AND category IS NOT NULL) AS week_n,
         count_if(in_month AND category IS NOT NULL) AS month_n, count(category) AS year_n,
         count_if(in_week) AS week_rows
  FROM period WHERE district IS NOT NULL GROUP BY district
) WHERE week_rows > 0
ORDER BY week_n DESC, month_n DESC, year_n DESC, district LIMIT 1
"""
_LEADERS = """
, leaders AS (
  SELECT period, category, n FROM (
    SELECT period, category, n, row_number() OVER (PARTITION BY period ORDER BY n DESC, category) AS r
    FROM (
      SELECT 'week' AS period, category, count_if(in_week) AS n FROM period WHERE category IS NOT NULL GROUP BY category
      UNION ALL
      SELECT 'month', category, count_if(in_month) FROM period WHERE category IS NOT NULL GROUP BY category
      UNION ALL
      SELECT 'year', category, count(*) FROM period WHERE category IS NOT NULL GROUP BY category
    ) WHERE n > 0
  ) WHERE r = 1
)
"""
CATEGORY_PERIOD_LEADERS_SQL = _C + _PERIOD + _LEADERS + "SELECT * FROM leaders"
HEADLINE_CATEGORY_SQL = _C + _PERIOD + _LEADERS + """
SELECT min(category) AS category, max(n) FILTER (WHERE period = 'week') AS week_n,
       max(n) FILTER (WHERE period = 'month') AS month_n, max(n) FILTER (WHERE period = 'year') AS year_n
FROM leaders HAVING count(*) = 3 AND min(category) = max(category)
"""
DISTRICT_YEAR_TREND_SQL = _C + """
SELECT district, year, n, prev_n, n - prev_n AS change,
       CASE WHEN prev_n <> 0 THEN (n - prev_n) * 100 / CAST(prev_n AS DOUBLE) END AS pct_change
FROM (SELECT district, year, n, lag(n) OVER (PARTITION BY district ORDER BY year) AS prev_n
      FROM (SELECT district, year, count(category) AS n FROM cleaned
            WHERE district IS NOT NULL AND year IS NOT NULL GROUP BY district, year))
"""
INCIDENT_SIZE_PROFILE_SQL = _C + """
SELECT district, year, offences, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY district, year) * 100 AS pct
FROM (SELECT district, year, incident_id, count(*) AS offences FROM cleaned
      WHERE incident_id IS NOT NULL GROUP BY ALL)
GROUP BY district, year, offences
"""
UNUSUAL_DISTRICT_DAYS_SQL = _C + """
, daily AS (SELECT district, incident_date AS d, count(*) AS n FROM cleaned
            WHERE district IS NOT NULL AND incident_date IS NOT NULL GROUP BY ALL)
, calendar AS (SELECT district, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
               FROM daily GROUP BY district)
, scored AS (SELECT district, d AS incident_date, coalesce(n, 0) AS n, avg(coalesce(n, 0)) OVER w AS expected,
                    stddev_pop(coalesce(n, 0)) OVER w AS spread, count(*) OVER w AS days
             FROM calendar LEFT JOIN daily USING (district, d)
             WINDOW w AS (PARTITION BY district ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT district, incident_date, n, expected, (n - expected) / spread AS score
FROM scored WHERE days = 28 AND spread > 0 AND (n - expected) / spread > 3
"""
CHRONIC_ADDRESSES_SQL = _C + """
SELECT district, address, count(DISTINCT incident_date) AS days, count(*) AS n FROM cleaned
WHERE district IS NOT NULL AND address IS NOT NULL AND incident_date IS NOT NULL
GROUP BY district, address HAVING count(DISTINCT incident_date) >= 10
"""
DISTRICT_WEEKDAY_HOUR_GRID_SQL = _C + """
SELECT district, day_of_week, hour, n,
       CASE WHEN sum(n) OVER (PARTITION BY district) <> 0
            THEN n / CAST(sum(n) OVER (PARTITION BY district) AS DOUBLE) END AS share
FROM (SELECT district, day_of_week, hour, count(category) AS n FROM cleaned
      WHERE district IS NOT NULL AND day_of_week IS NOT NULL AND hour BETWEEN 0 AND 23
      GROUP BY district, day_of_week, hour)
"""
RESOLUTION_OUTCOME_MIX_SQL = _C + """
SELECT year, category, resolution, n, n / CAST(sum(n) OVER (PARTITION BY year, category) AS DOUBLE) AS share
FROM (SELECT year, category, resolution, count(*) AS n FROM cleaned
      WHERE year IS NOT NULL AND category IS NOT NULL AND resolution IS NOT NULL
      GROUP BY year, category, resolution)
"""

# Every pair of rows of a category is compared, by the haversine formula.
NEAR_REPEAT_RATES_SQL = _C + """
, placed AS (
  SELECT DISTINCT category, incident_id, incident_date, radians(x) AS lon, radians(y) AS lat FROM cleaned
  WHERE incident_id IS NOT NULL AND category IS NOT NULL AND incident_date IS NOT NULL
    AND x BETWEEN -180 AND 180 AND y > -90 AND y < 90
), followed AS (
  SELECT DISTINCT b.category, b.incident_id
  FROM placed a JOIN placed b ON a.category = b.category AND b.incident_date - a.incident_date BETWEEN 1 AND 14
   AND a.incident_id <> b.incident_id
  WHERE 2 * 6371000 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
                                + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 200
)
SELECT category, count(DISTINCT p.incident_id) AS incidents, count(DISTINCT f.incident_id) AS repeats,
       count(DISTINCT f.incident_id) / count(DISTINCT p.incident_id) * 100 AS pct
FROM placed p LEFT JOIN followed f USING (category, incident_id) GROUP BY category
"""

_USABLE_UPDATES_SQL = """
, offences AS (SELECT DISTINCT offence_id, category, district, incident_date FROM cleaned WHERE incident_date IS NOT NULL)
, updates AS (SELECT pd_id, CAST(recorded_at AS DATE) AS recorded, recorded_at, update_id, resolution FROM resolution_updates
              WHERE pd_id IS NOT NULL AND recorded_at IS NOT NULL AND resolution <> '')
"""

OPEN_CASE_BACKLOG_SQL = CLEANED_REPORTS_SQL + _USABLE_UPDATES_SQL + """
, dated AS (SELECT * FROM offences WHERE district IS NOT NULL)
, months AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(incident_date)), date_trunc('month', max(incident_date)),
                                                         INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM dated)
, spells AS (
  SELECT district, incident_date, greatest(incident_date, recorded) AS begins, resolution = 'NONE' AS is_open,
         lead(greatest(incident_date, recorded)) OVER (PARTITION BY offence_id ORDER BY recorded_at NULLS FIRST, update_id) AS ends
  FROM (SELECT offence_id, district, incident_date, recorded, recorded_at, update_id, resolution FROM dated JOIN updates ON pd_id = offence_id
        UNION ALL SELECT offence_id, district, incident_date, incident_date, NULL, NULL, 'NONE' FROM dated)
)
SELECT d.district, month_end,
       (SELECT count(*) FROM dated o WHERE o.district = d.district AND last_day(o.incident_date) = month_end) AS reported,
       (SELECT count(*) FROM spells s WHERE s.district = d.district AND is_open AND begins <= month_end
                                        AND (ends IS NULL OR ends > month_end)) AS open
FROM (SELECT DISTINCT district FROM dated) d, months
"""

RESOLUTION_TIME_CURVES_SQL = CLEANED_REPORTS_SQL + _USABLE_UPDATES_SQL + """
, solved AS (SELECT pd_id, min(recorded) AS solved FROM updates WHERE resolution <> 'NONE' GROUP BY pd_id)
, days AS (
  SELECT category, solved IS NOT NULL AS done,
         greatest(0, coalesce(solved, (SELECT CAST(max(recorded_at) AS DATE) FROM resolution_updates)) - incident_date) AS days
  FROM offences LEFT JOIN solved ON pd_id = offence_id WHERE category IS NOT NULL
)
, by_day AS (SELECT category, days, count(*) AS n, count_if(done) AS resolved FROM days GROUP BY category, days)
, risk AS (SELECT *, sum(n) OVER (PARTITION BY category ORDER BY days DESC) AS at_risk FROM by_day)
SELECT category, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(resolved AS BIGINT) AS resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY category ORDER BY days) AS open_share
FROM risk WHERE resolved > 0
"""
