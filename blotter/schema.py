"""Column names and schemas of the raw and cleaned offence tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 13 raw fields in export order, with the raw table's column names.
RAW_COLUMNS = (
    "incident_num",
    "category",
    "descript",
    "day_of_week",
    "report_date",
    "report_time",
    "pd_district",
    "resolution",
    "address",
    "x",
    "y",
    "location",
    "pd_id",
)

# Header line of the CSV export files, in the same order as RAW_COLUMNS.
CSV_HEADER = (
    "IncidntNum,Category,Descript,DayOfWeek,Date,Time,PdDistrict,"
    "Resolution,Address,X,Y,Location,PdId"
)

# Declared schema of a raw record: the incident number is a 64-bit integer,
# everything else is text as delivered.
RAW_SCHEMA = StructType(
    [StructField("incident_num", LongType(), True)]
    + [StructField(name, StringType(), True) for name in RAW_COLUMNS[1:]]
)

# The same schema under the CSV header's names, for reading export files.
CSV_SCHEMA = StructType(
    [StructField(name, field.dataType, True) for name, field in zip(CSV_HEADER.split(","), RAW_SCHEMA.fields)]
)

CLEAN_SCHEMA = StructType(
    [
        StructField("incident_id", LongType(), True),
        StructField("category", StringType(), True),
        StructField("description", StringType(), True),
        StructField("day_of_week", StringType(), True),
        StructField("incident_date", DateType(), True),
        StructField("time_of_day", StringType(), True),
        StructField("hour", IntegerType(), True),
        StructField("district", StringType(), True),
        StructField("resolution", StringType(), True),
        StructField("address", StringType(), True),
        StructField("x", DoubleType(), True),
        StructField("y", DoubleType(), True),
        StructField("location", StringType(), True),
        StructField("offence_id", StringType(), True),
        StructField("month", IntegerType(), True),
        StructField("day", IntegerType(), True),
        StructField("year", IntegerType(), True),
    ]
)

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# The ten police districts, as spelled in clean data.
DISTRICTS = (
    "SOUTHERN",
    "MISSION",
    "NORTHERN",
    "CENTRAL",
    "BAYVIEW",
    "TENDERLOIN",
    "INGLESIDE",
    "TARAVAL",
    "PARK",
    "RICHMOND",
)

# Outcome text that marks an offence as unresolved.
UNRESOLVED = "NONE"

# Catch-all category left out of the "dominant" and companion analyses.
CATCH_ALL_CATEGORY = "OTHER OFFENSES"
