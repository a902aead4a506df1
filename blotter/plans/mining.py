"""Association jobs: multi-offence incidents, companions, pairs, dependencies, frequent sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import association
from blotter.plans.common import cleaned_reports, csv_report, json_dashboard
from blotter.plans.context import new_output, state_dir
from blotter.plans.ingest import CLEANED_REPORTS_SQL


def multi_offence_incidents(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Incidents recorded with more than one offence row."""
    return association.multi_offence_incidents(cleaned_reports(spark, source_dir, stored_table))


def anchor_incidents(spark: SparkSession, source_dir: str, anchor: str = "VEHICLE THEFT",
                     stored_table: str | None = None) -> DataFrame:
    """Multi-offence incidents that include the anchor category."""
    return association.anchor_incidents(cleaned_reports(spark, source_dir, stored_table), anchor)


def incident_companions(spark: SparkSession, source_dir: str, anchor: str = "VEHICLE THEFT",
                        stored_table: str | None = None) -> DataFrame:
    """Categories repeated at least twice in incidents with the anchor."""
    return association.incident_companions(cleaned_reports(spark, source_dir, stored_table), anchor)


def vehicle_theft_companions(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             stored_table: str | None = None) -> DataFrame:
    """Categories that repeatedly accompany vehicle thefts; written as CSV."""
    res = association.companion_totals(cleaned_reports(spark, source_dir, stored_table), "VEHICLE THEFT")
    return csv_report(res, new_output(spark, "vehicle_theft_companions", source_dir, out_dir))


def larceny_theft_companions(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             stored_table: str | None = None) -> DataFrame:
    """Categories that repeatedly accompany larceny thefts; written as CSV."""
    res = association.companion_totals(cleaned_reports(spark, source_dir, stored_table), "LARCENY-THEFT")
    return csv_report(res, new_output(spark, "larceny_theft_companions", source_dir, out_dir))


def companion_totals_all_anchors(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Repeated companions for every category as anchor, in one pass."""
    return association.companion_totals_all_anchors(cleaned_reports(spark, source_dir, stored_table))


def incident_baskets(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Each incident's sorted list of offence categories."""
    return association.incident_baskets(cleaned_reports(spark, source_dir, stored_table))


def category_pair_incidents(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            stored_table: str | None = None) -> DataFrame:
    """Incidents holding each pair of categories; written as CSV."""
    res = association.category_pairs(cleaned_reports(spark, source_dir, stored_table))
    return csv_report(res, new_output(spark, "category_pair_incidents", source_dir, out_dir))


def category_dependencies(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Shared incidents divided by each category's rows, both directions of each pair."""
    return association.category_dependencies(cleaned_reports(spark, source_dir, stored_table))


def top_category_dependencies(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              k: int = 5, stored_table: str | None = None) -> DataFrame:
    """The k strongest dependencies; appended to the dashboard."""
    res = association.top_dependencies(cleaned_reports(spark, source_dir, stored_table), k)
    return json_dashboard(res, state_dir(spark, "dashboard/top_category_dependencies", source_dir, out_dir))


def frequent_category_sets(spark: SparkSession, source_dir: str, min_share: float = 0.001,
                           stored_table: str | None = None) -> DataFrame:
    """Sets of two or more categories that occur together in many incidents."""
    return association.frequent_category_sets(cleaned_reports(spark, source_dir, stored_table), min_share)


# Expected-result SQL (DuckDB) for the association jobs, over the raw tables.
_C = CLEANED_REPORTS_SQL

MULTI_OFFENCE_INCIDENTS_SQL = _C + """
SELECT incident_id, count(*) AS n FROM cleaned WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1
"""
ANCHOR_INCIDENTS_SQL = _C + """
SELECT incident_id FROM cleaned WHERE incident_id IS NOT NULL
GROUP BY incident_id HAVING count(*) > 1 AND count_if(category = 'VEHICLE THEFT') > 0
"""


def _companions_sql(anchor: str) -> str:
    return _C + f"""
, counts AS (
  SELECT incident_id, category, count(*) AS n FROM cleaned
  WHERE incident_id IS NOT NULL AND category IS NOT NULL GROUP BY incident_id, category
), anchors AS (
  SELECT incident_id FROM cleaned WHERE incident_id IS NOT NULL
  GROUP BY incident_id HAVING count(*) > 1 AND count_if(category = '{anchor}') > 0
)
SELECT c.incident_id, c.category, c.n FROM counts c JOIN anchors a ON c.incident_id = a.incident_id
WHERE c.category <> '{anchor}' AND c.category <> 'OTHER OFFENSES' AND c.n >= 2
"""


INCIDENT_COMPANIONS_SQL = _companions_sql("VEHICLE THEFT")
VEHICLE_THEFT_COMPANIONS_SQL = (
    "SELECT category, CAST(sum(n) AS BIGINT) AS n FROM (" + _companions_sql("VEHICLE THEFT") + ") GROUP BY category")
LARCENY_THEFT_COMPANIONS_SQL = (
    "SELECT category, CAST(sum(n) AS BIGINT) AS n FROM (" + _companions_sql("LARCENY-THEFT") + ") GROUP BY category")
COMPANION_TOTALS_ALL_ANCHORS_SQL = _C + """
, counts AS (
  SELECT incident_id, category, count(*) AS n FROM cleaned
  WHERE incident_id IS NOT NULL AND category IS NOT NULL GROUP BY incident_id, category
)
SELECT a.category AS anchor, c.category, CAST(sum(c.n) AS BIGINT) AS n
FROM counts a JOIN counts c ON a.incident_id = c.incident_id
WHERE c.category <> a.category AND c.category <> 'OTHER OFFENSES' AND c.n >= 2
GROUP BY a.category, c.category
"""
INCIDENT_BASKETS_SQL = _C + """
SELECT incident_id, list_sort(list(category)) AS categories FROM cleaned
WHERE incident_id IS NOT NULL AND category IS NOT NULL GROUP BY incident_id
"""
_PAIRS = """
, sets AS (
  SELECT DISTINCT incident_id, category FROM cleaned WHERE incident_id IS NOT NULL AND category IS NOT NULL
), pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS incidents
  FROM sets a JOIN sets b ON a.incident_id = b.incident_id AND a.category < b.category
  GROUP BY a.category, b.category
)
"""
CATEGORY_PAIR_INCIDENTS_SQL = _C + _PAIRS + "SELECT * FROM pairs"
_DEPENDENCIES = """
, rows_per_category AS (SELECT category, count(*) AS n FROM cleaned WHERE category IS NOT NULL GROUP BY category)
, dependencies AS (
  SELECT d.category, d.depends_on, d.incidents / r.n AS dependency
  FROM (SELECT category_a AS category, category_b AS depends_on, incidents FROM pairs
        UNION ALL SELECT category_b, category_a, incidents FROM pairs) d
  JOIN rows_per_category r ON d.category = r.category
)
"""
CATEGORY_DEPENDENCIES_SQL = _C + _PAIRS + _DEPENDENCIES + "SELECT * FROM dependencies"
TOP_CATEGORY_DEPENDENCIES_SQL = _C + _PAIRS + _DEPENDENCIES + """
SELECT * FROM dependencies ORDER BY dependency DESC, category, depends_on LIMIT 5
"""
