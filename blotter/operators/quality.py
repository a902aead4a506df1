"""Field quality of the raw offence table and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.schema import DISTRICTS, RAW_COLUMNS

# Shape rules for the raw text columns; a value that is present and fails its
# rule is unparsable.
DATE_RULE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
TIME_RULE = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
DECIMAL_RULE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _breaks_rule(name: str):
    c = F.col(name)
    if name == "report_date":
        real = c.rlike(DATE_RULE) & F.try_to_date(c, "M/d/yyyy").isNotNull()
        return ~real
    if name == "report_time":
        return ~c.rlike(TIME_RULE)
    if name in ("x", "y"):
        return ~c.rlike(DECIMAL_RULE)
    if name == "pd_district":
        return ~c.isin(*DISTRICTS)
    if name == "category":
        return c.rlike(r"\p{Ll}") | c.startswith(" ") | c.endswith(" ")
    return None


def field_quality(raw: DataFrame) -> DataFrame:
    """(column_name, missing, unparsable) for each of the 13 raw columns, in one pass.

    missing counts NULL or empty values; unparsable counts present values that
    break the column's rule (date, time, coordinates, district, category).
    """
    aggs = []
    for name in RAW_COLUMNS:
        c = F.col(name)
        missing = c.isNull() if name == "incident_num" else (c.isNull() | (c == F.lit("")))
        bad = _breaks_rule(name)
        aggs.append(F.count_if(missing).alias(f"{name}__missing"))
        unparsable = F.count_if(~missing & bad) if bad is not None else F.lit(0).cast("bigint")
        aggs.append(unparsable.alias(f"{name}__unparsable"))
    wide = raw.agg(*aggs)
    cells = ", ".join(f"'{n}', `{n}__missing`, `{n}__unparsable`" for n in RAW_COLUMNS)
    return wide.selectExpr(f"stack({len(RAW_COLUMNS)}, {cells}) AS (column_name, missing, unparsable)")


def duplicate_records(raw: DataFrame, key: str = "pd_id") -> DataFrame:
    """(pd_id, copies) for record ids delivered more than once."""
    return (raw.groupBy(key)
               .agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") > 1))
