"""Jobs over the product-group extract, text lines and file round trips.

File outputs go to a new folder under the session's shared checkpoint
folder; the jobs return the folder read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise import schemas
from sellwise.config import work_path
from sellwise.functions import NUMBER_PATTERN
from sellwise.operators.extract import load_extract
from sellwise.operators.joins import enrich
from sellwise.sources.files import read_csv, read_lines_csv, text_to_csv as write_text_csv, write_csv
from sellwise.sources.sql import run_sql
from sellwise.sources.tables import read_table

# Trim white space and accept a decimal number with optional sign, fraction and exponent.
_DUCK_TRIM_QTY = r"regexp_replace(qty, '^\s+|\s+$', '', 'g')"
_DUCK_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

EXTRACT_CSV_LOAD_SQL = f"""
WITH t AS (
  SELECT regexp_replace(regionid, '^\\s+|\\s+$', '', 'g') AS regionid,
         regexp_replace(productgroup, '^\\s+|\\s+$', '', 'g') AS productgroup,
         regexp_replace(yearweek, '^\\s+|\\s+$', '', 'g') AS yearweek,
         {_DUCK_TRIM_QTY} AS qty
  FROM group_extract
  WHERE NOT (regionid IS NOT DISTINCT FROM 'regionid' AND productgroup IS NOT DISTINCT FROM 'productgroup'
             AND yearweek IS NOT DISTINCT FROM 'yearweek' AND qty IS NOT DISTINCT FROM 'qty')
)
SELECT regionid, productgroup, yearweek, CAST(qty AS DOUBLE) AS qty
FROM t
WHERE regexp_full_match(qty, {_DUCK_NUMBER}) AND regexp_full_match(yearweek, '[0-9]{{6}}')
  AND regionid IS NOT NULL AND productgroup IS NOT NULL
"""


def extract_csv_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the product-group extract; header lines dropped, failures quarantined."""
    loaded, _ = load_extract(read_table(spark, base, "group_extract"))
    return loaded


EXTRACT_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT regionid AS raw_regionid, productgroup AS raw_productgroup, yearweek AS raw_yearweek, qty AS raw_qty,
         regexp_replace(regionid, '^\\s+|\\s+$', '', 'g') AS regionid,
         regexp_replace(productgroup, '^\\s+|\\s+$', '', 'g') AS productgroup,
         regexp_replace(yearweek, '^\\s+|\\s+$', '', 'g') AS yearweek,
         {_DUCK_TRIM_QTY} AS qty
  FROM group_extract
  WHERE NOT (regionid IS NOT DISTINCT FROM 'regionid' AND productgroup IS NOT DISTINCT FROM 'productgroup'
             AND yearweek IS NOT DISTINCT FROM 'yearweek' AND qty IS NOT DISTINCT FROM 'qty')
),
p AS (
  SELECT raw_regionid AS regionid, raw_productgroup AS productgroup, raw_yearweek AS yearweek, raw_qty AS qty,
    list_filter([
      CASE WHEN regionid IS NULL THEN 'regionid_null' END,
      CASE WHEN productgroup IS NULL THEN 'productgroup_null' END,
      CASE WHEN NOT coalesce(regexp_full_match(yearweek, '[0-9]{{6}}'), false) THEN 'yearweek' END,
      CASE WHEN NOT coalesce(regexp_full_match(qty, {_DUCK_NUMBER}), false) THEN 'qty' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM t
)
SELECT * FROM p WHERE len(problems) > 0
"""


def extract_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the extract that fail to load, with raw fields and problems."""
    _, quarantined = load_extract(read_table(spark, base, "group_extract"))
    return quarantined


EXTRACT_GROUP_TOTALS_SQL = f"""
WITH loaded AS ({EXTRACT_CSV_LOAD_SQL}),
tot AS (
  SELECT regionid, productgroup, yearweek, sum(qty) AS qty, count(*) AS n_rows
  FROM loaded GROUP BY regionid, productgroup, yearweek
)
SELECT t.regionid, t.productgroup, t.yearweek, t.qty, t.n_rows, g.productname
FROM tot t LEFT JOIN group_master g ON t.productgroup = g.productid
"""


def extract_group_totals(spark: SparkSession, base: str) -> DataFrame:
    """Loaded extract totalled per region, group and week, with group names."""
    loaded, _ = load_extract(read_table(spark, base, "group_extract"))
    totals = loaded.groupBy("regionid", "productgroup", "yearweek").agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n_rows")
    )
    groups = read_table(spark, base, "group_master")
    return enrich(totals, groups, "productgroup", "productid", ["productname"], how="left")


def group_join(extract: DataFrame, groups: DataFrame) -> DataFrame:
    """Every extract row with its group name (exact match; NULL when none)."""
    return enrich(extract, groups, "productgroup", "productid", ["productname"], how="left")


CSV_GROUP_JOIN_SQL = """
SELECT e.regionid, e.productgroup, e.yearweek, e.qty, g.productname
FROM group_extract e LEFT JOIN group_master g ON e.productgroup = g.productid
"""


def csv_group_join(spark: SparkSession, base: str) -> DataFrame:
    """The raw extract left-joined to the group master, fields unchanged."""
    return group_join(read_table(spark, base, "group_extract"), read_table(spark, base, "group_master"))


def csv_group_join_files(spark: SparkSession, extract_csv: str, master_csv: str) -> DataFrame:
    """The same join over CSV files with a header, every column read as a string."""
    extract = read_csv(spark, extract_csv, header=True, schema=schemas.GROUP_EXTRACT)
    groups = read_csv(spark, master_csv, header=True, schema=schemas.GROUP_MASTER)
    return group_join(extract, groups)


# Spark SQL over the view: trim white space, cast only decimal text, NULL otherwise.
# Raw literals (r'...') keep the regular expressions' backslashes intact.
EXTRACT_CAST_QUERY = (
    "SELECT regionid, productgroup, yearweek,\n"
    "       CASE WHEN regexp_replace(qty, r'^\\s+|\\s+$', '') RLIKE r'" + NUMBER_PATTERN + "'\n"
    "            THEN CAST(regexp_replace(qty, r'^\\s+|\\s+$', '') AS DOUBLE) END AS qty\n"
    "FROM group_extract\n"
)

EXTRACT_CAST_VIEW_SQL = f"""
SELECT regionid, productgroup, yearweek,
       CASE WHEN regexp_full_match({_DUCK_TRIM_QTY}, {_DUCK_NUMBER}) THEN CAST({_DUCK_TRIM_QTY} AS DOUBLE) END AS qty
FROM group_extract
"""


def extract_cast_view(spark: SparkSession, base: str) -> DataFrame:
    """The extract queried through a named view, quantity text cast to double."""
    return run_sql(spark, EXTRACT_CAST_QUERY, group_extract=read_table(spark, base, "group_extract"))


TEXT_TO_CSV_SQL = r"""
SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS value FROM note_lines
WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
"""


def text_to_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rewrite the note lines as a headerless one-column CSV folder and read it back."""
    path = out or work_path(spark, "text-csv")
    write_text_csv(read_table(spark, base, "note_lines"), path)
    return read_lines_csv(spark, path)


CSV_EXPORT_ROUNDTRIP_SQL = r"""
SELECT accountid,
       regexp_replace(accountname, '^\s+|\s+$', '', 'g') AS accountname,
       regexp_replace(regionid, '^\s+|\s+$', '', 'g') AS regionid,
       regexp_replace(channel, '^\s+|\s+$', '', 'g') AS channel,
       regexp_replace(opened_week, '^\s+|\s+$', '', 'g') AS opened_week
FROM account_master
"""


def csv_export_roundtrip(
    spark: SparkSession, base: str, out: str | None = None, single_file: bool = False
) -> DataFrame:
    """Write the account master as CSV with a header (replacing the folder) and read it back."""
    path = out or work_path(spark, "accounts-csv")
    write_csv(read_table(spark, base, "account_master"), path, header=True, single_file=single_file)
    return read_csv(spark, path, header=True, schema=schemas.ACCOUNT_MASTER)
