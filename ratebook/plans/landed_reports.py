"""Jobs over the landed record lines and the history deduplicated from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.constants import TRACKED_CODES
from ratebook.functions.codes import canonical_rate
from ratebook.operators import records as R
from ratebook.sources import tables
from ratebook.sources.workspace import new_folder


def checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed line once, typed and checked."""
    return R.check_lines(R.unique_lines(tables.landed(spark, folder)))


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean landed lines, repeats kept."""
    return R.clean_lines(R.check_lines(tables.landed(spark, folder)))


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated history of the clean landed lines."""
    return R.history_from_landed(tables.landed(spark, folder))


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line once, typed when clean, with the reason it was set aside.

    The lines are written once; those under ``rejected=true``, with their date as landed, are the quarantine.
    """
    lines = checked_lines(spark, folder).withColumn("rejected", F.col("reason").isNotNull())
    written = f"{new_folder(spark, 'checked-lines')}/lines"
    lines.write.partitionBy("rejected").parquet(written)
    return spark.read.schema(lines.schema).parquet(written).select("landing_file", "line_no", "date", "currency", "rate", "reason")


def project_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean landed lines reduced to date, currency, rate; repeats kept."""
    return R.project_history(clean_records(spark, folder))


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    return history(spark, folder)


def project_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The currency table: one code per history row."""
    return R.project_currency(history(spark, folder))


def project_currency_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Each available code once with its history row count."""
    return R.currency_counts(history(spark, folder))


def row_index(spark: SparkSession, folder: str) -> DataFrame:
    return R.with_row_index(history(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.preview(history(spark, folder), 5)


def filter_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history restricted to the tracked codes."""
    return R.filter_codes(tables.stored_history(spark, folder), TRACKED_CODES)


def code_normalized_history(spark: SparkSession, folder: str) -> DataFrame:
    return R.normalized_history(clean_records(spark, folder))


def code_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Every code spelling of the clean lines; each line counted once."""
    return R.code_forms(R.clean_lines(checked_lines(spark, folder)))


def currency_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per code: span, distinct dates, rows and null rates in the history."""
    return history(spark, folder).groupBy("currency").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_dates"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("rate").isNull()).alias("n_null"),
    )


def daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: codes, rows, null rates and codes carrying a revised rate."""
    hist = history(spark, folder)
    per_code = hist.groupBy("date", "currency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("rate").isNull()).alias("n_null"),
        F.count_distinct("rate").alias("n_rates"),
    )
    return per_code.groupBy("date").agg(
        F.count(F.lit(1)).cast("int").alias("n_currencies"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_null").alias("n_null"),
        F.count_if(F.col("n_rates") >= 2).cast("int").alias("n_revised"),
    )


def revised_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """(date, currency) pairs carrying two or more distinct non-null rates."""
    return (
        history(spark, folder).where(F.col("rate").isNotNull())
        .groupBy("date", "currency")
        .agg(F.count(F.lit(1)).cast("int").alias("n_rates"),
             F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
        .where(F.col("n_rates") >= 2)
    )


def landing_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Quote keys landed by two or more files, and whether their rates agree.

    Pre-aggregates to distinct (date, currency, file, rate) before counting,
    so a file repeated many times costs one row per key.
    """
    clean = clean_records(spark, folder).select(
        "date", "currency", "landing_file", canonical_rate(F.col("rate")).alias("rate")).distinct()
    per_key = clean.groupBy("date", "currency").agg(
        F.count_distinct("landing_file").cast("int").alias("n_files"),
        (F.count_distinct("rate") + F.max(F.col("rate").isNull().cast("int"))).cast("int").alias("n_rates"),
    )
    return per_key.where(F.col("n_files") >= 2).withColumn("agree", F.col("n_rates") == 1)


def delivery_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct deliveries and repeats in the landing and response tables."""
    landed = tables.landed(spark, folder)
    lines = landed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("landing_file", "line_no").alias("n_distinct"),
    ).withColumn("source", F.lit("landed_records"))
    resp = tables.responses(spark, folder).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("response_id").alias("n_distinct"),
    ).withColumn("source", F.lit("rate_responses"))
    return lines.unionByName(resp).select(
        "source", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"))


# Specification SQL (DuckDB dialect, tables as views under their own names) stating
# what the jobs above return; the tests compare each job with its statement.
CHECKED_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (landing_file, line_no) * FROM landed_records
), checked AS (
  SELECT landing_file, line_no, attempt_id, landed_at, date AS raw_date, currency, rate,
         CASE WHEN date IS NULL THEN 'null_date'
              WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
              WHEN currency IS NULL OR currency = '' THEN 'null_currency' END AS reason
  FROM lines
), clean AS (
  SELECT landing_file, line_no, attempt_id, landed_at,
         CAST(strptime(raw_date, '%Y-%m-%d') AS DATE) AS date, currency, rate
  FROM checked WHERE reason IS NULL
), history AS (
  SELECT DISTINCT date, currency, rate FROM clean
)
"""

LANDING_QUARANTINE_SQL = CHECKED_LINES_SQL + """
SELECT landing_file, line_no,
       CASE WHEN reason IS NULL THEN CAST(strptime(raw_date, '%Y-%m-%d') AS DATE) END AS date,
       currency, rate, reason
FROM checked
"""

DEDUP_EXACT_SQL = CHECKED_LINES_SQL + "SELECT date, currency, rate FROM history"

PROJECT_CURRENCY_SQL = CHECKED_LINES_SQL + "SELECT currency FROM history"

PROJECT_CURRENCY_DISTINCT_SQL = CHECKED_LINES_SQL + (
    "SELECT currency, count(*) AS n_rows FROM history GROUP BY currency")

ROW_INDEX_SQL = CHECKED_LINES_SQL + """
SELECT row_number() OVER (ORDER BY date, currency, rate NULLS FIRST) - 1 AS index, date, currency, rate
FROM history
"""

PREVIEW_ROWS_SQL = CHECKED_LINES_SQL + (
    "SELECT * FROM history ORDER BY date, currency, rate NULLS FIRST LIMIT 5")

FILTER_CURRENCIES_SQL = """
SELECT date, currency, rate FROM warehouse_history
WHERE currency IN ('EUR', 'USD', 'JPY', 'CAD', 'GBP', 'NZD', 'INR')
"""

CURRENCY_COVERAGE_SQL = CHECKED_LINES_SQL + """
SELECT currency, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates,
       count(*) AS n_rows, count(*) FILTER (WHERE rate IS NULL) AS n_null
FROM history GROUP BY currency
"""

DAILY_COMPLETENESS_SQL = CHECKED_LINES_SQL + """
SELECT date, CAST(count(DISTINCT currency) AS INTEGER) AS n_currencies, count(*) AS n_rows,
       count(*) FILTER (WHERE rate IS NULL) AS n_null,
       CAST((SELECT count(*) FROM (SELECT currency FROM history h2 WHERE h2.date = h.date
              AND rate IS NOT NULL GROUP BY currency HAVING count(DISTINCT rate) >= 2)) AS INTEGER) AS n_revised
FROM history h GROUP BY date
"""

REVISED_QUOTES_SQL = CHECKED_LINES_SQL + """
SELECT date, currency, CAST(count(DISTINCT rate) AS INTEGER) AS n_rates, min(rate) AS min_rate,
       max(rate) AS max_rate
FROM history WHERE rate IS NOT NULL GROUP BY date, currency HAVING count(DISTINCT rate) >= 2
"""

LANDING_OVERLAP_SQL = CHECKED_LINES_SQL + """
SELECT date, currency, CAST(count(DISTINCT landing_file) AS INTEGER) AS n_files,
       CAST(count(DISTINCT rate) + max(CASE WHEN rate IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS n_rates,
       count(DISTINCT rate) + max(CASE WHEN rate IS NULL THEN 1 ELSE 0 END) = 1 AS agree
FROM clean GROUP BY date, currency HAVING count(DISTINCT landing_file) >= 2
"""

DELIVERY_DUPLICATES_SQL = """
SELECT 'landed_records' AS source, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT landing_file, line_no FROM landed_records)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT landing_file, line_no FROM landed_records)) AS n_repeated
FROM landed_records
UNION ALL
SELECT 'rate_responses', count(*), count(DISTINCT response_id), count(*) - count(DISTINCT response_id)
FROM rate_responses
"""

CODE_FORMS_SQL = CHECKED_LINES_SQL + """
SELECT currency, count(*) AS n_lines, regexp_full_match(currency, '[A-Z]{3}') AS well_formed,
       upper(regexp_replace(currency, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS normalized
FROM clean GROUP BY currency
"""

PROJECT_HISTORY_SQL = CHECKED_LINES_SQL.replace(
    "SELECT DISTINCT ON (landing_file, line_no) * FROM landed_records", "SELECT * FROM landed_records"
) + "SELECT date, currency, rate FROM clean"

CODE_NORMALIZED_HISTORY_SQL = CHECKED_LINES_SQL + """
SELECT date, code AS currency, rate, CAST(count(DISTINCT currency) AS INTEGER) AS n_spellings
FROM (SELECT date, currency, rate,
             upper(regexp_replace(currency, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS code FROM clean)
WHERE regexp_full_match(code, '[A-Z]{3}')
GROUP BY date, code, rate
"""
