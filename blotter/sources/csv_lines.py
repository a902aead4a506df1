"""Parsing CSV export files that arrive as lines, with bad lines set aside.

The export files are stored one physical line per row (file name, line
number, text). Each line is parsed on its own with built-in regular
expressions, so the work stays inside the JVM and splits across tasks by
line; no file has to be read by a single task.

Rules: line 1 of every file is the header and is skipped; one trailing
carriage return is not part of a line; blank lines are skipped. Fields are
separated by commas; a field may be enclosed in double quotes, inside which
commas are literal and a doubled quote stands for one quote. A line is good
when it splits into exactly 13 fields, no quote is left open, no text follows
a closing quote, and the first field is empty, the token ``null`` or a 64-bit
integer. Empty fields and the bare token ``null`` are NULL. Good lines fill
the declared 13-field schema; all other lines go to the quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.operators.cleaning import clean_reports
from blotter.schema import CSV_SCHEMA, RAW_SCHEMA
from blotter.sources.lineage import checkpoint
from blotter.sources.tables import plain_path

# One CSV field: quoted (doubled quotes inside), unquoted (not starting with a
# quote, no comma), or empty. Quoted text is matched without backtracking, so a
# field may be of any length.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = r"(?:" + QUOTED + r'|[^,"][^,]*|)'
# A whole line of exactly as many fields as the schema declares.
RECORD = r"^" + FIELD + r"(?:," + FIELD + r"){" + str(len(RAW_SCHEMA.fields) - 1) + r"}\z"
# Each field preceded by its separator; a separator is prepended to the line.
SEPARATED_FIELD = r",(" + QUOTED + r'|[^,"][^,]*|)'
# A first field that can hold an incident number: empty, the token null, a
# quoted empty field, or an integer, quoted or not.
FIRST_FIELD_OK = r'^(?:null|""|("?)[+-]?[0-9]+\1|)(?:,|\z)'
# The digits of a leading integer, for the 64-bit range check.
LEADING_INTEGER = r'^"?([+-]?[0-9]+)'

# What tells one line of the export files from another.
LINE_PLACE = ("file_name", "line_no")


def _unquote(field):
    quoted = field.startswith('"')
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    bare_null = (field == F.lit("")) | (field == F.lit("null"))
    return F.when(quoted, F.nullif(inner, F.lit(""))).when(bare_null, F.lit(None)).otherwise(field)


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Classify the data lines of the export files and split the good ones into fields.

    Returns file_name, line_no, line, ``good`` and ``fields`` (the 13 field
    values, NULL where empty) for every line that is neither a header nor
    blank.
    """
    return parse_records(lines.where(F.col("line_no") != 1), LINE_PLACE)


def parse_records(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``parse_report_lines`` for lines without headers; ``keep`` names the columns that say where a line is from."""
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    staged = lines.select(*keep, "line", text.alias("_text"))
    body = staged.where(F.col("_text") != F.lit(""))
    t = F.col("_text")
    # Each check is one pass over the line; the optimizer may copy them into
    # later filters, so none of them builds intermediate values.
    digits = F.regexp_extract(t, LEADING_INTEGER, 1)
    fits = (digits == F.lit("")) | digits.try_cast("bigint").isNotNull()
    good = t.rlike(RECORD) & t.rlike(FIRST_FIELD_OK) & fits
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), t), F.lit(SEPARATED_FIELD), 1), _unquote)
    return (body.withColumn("good", F.coalesce(good, F.lit(False)))
                .withColumn("fields", F.when(F.col("good"), fields))
                .drop("_text"))


def good_records(parsed: DataFrame, keep: Sequence[str] = LINE_PLACE) -> DataFrame:
    """The good lines as raw records under the declared schema, with the columns that say where they are from."""
    f = F.col("fields")
    cols = [F.get(f, 0).try_cast("bigint").alias(RAW_SCHEMA.fields[0].name)]
    cols += [F.get(f, i).cast(field.dataType).alias(field.name)
             for i, field in enumerate(RAW_SCHEMA.fields) if i > 0]
    return parsed.where(F.col("good")).select(*keep, *cols)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """The lines that cannot be read as records, copied as delivered."""
    return parsed.where(~F.col("good")).select("file_name", "line_no", "line")


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned rows with file_name and line_no, quarantined lines)."""
    return split_parsed(parse_report_lines(lines))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``ingest_lines`` for lines that are parsed already."""
    cleaned = clean_reports(good_records(parsed), keep=("file_name", "line_no"))
    return cleaned, bad_lines(parsed)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line) for every record of the files in ``folder`` but their headers.

    Only a line feed ends a record. ``file_name`` is the file's path below the
    folder. Large files are read in stretches by several tasks; a file's header is
    the first record of the stretch that starts at its first byte. The records are
    stored once, as finding the headers and returning the rest both need them.
    """
    root = plain_path(spark, folder) + "/"
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    records = checkpoint(spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).select(
        F.substr(whole, F.position(F.lit(root), whole) + len(root)).alias("file_name"), F.col("value").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("begins"), F.monotonically_increasing_id().alias("place")))
    headers = records.where("begins").groupBy("file_name").agg(F.min("place").alias("place"))
    return records.join(headers, "place", "left_anti").select("file_name", "line")


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed export files with the declared 13-field schema, as raw records.

    For files on storage rather than lines in a table. ``null`` and empty
    fields become NULL and doubled quotes are unescaped. Malformed records stay:
    ``bad_record`` holds their text, and is NULL for good ones. Spark reads that
    column only together with others.
    """
    raw = (spark.read.schema(StructType(CSV_SCHEMA.fields + [StructField("bad_record", StringType())]))
           .option("header", True)
           .option("nullValue", "null")
           .option("escape", '"')
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "bad_record")
           .option("columnPruning", False)
           .csv(path))
    return raw.toDF(*[f.name for f in RAW_SCHEMA.fields], "bad_record")


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files and let Spark infer the column types from the values.

    Inference scans the data an extra time; use the declared schema for
    production loads.
    """
    return (spark.read.option("header", True)
            .option("inferSchema", True)
            .option("escape", '"')
            .option("recursiveFileLookup", True)
            .csv(path))
