"""Operators on landed record lines and on the (date, currency, rate) history.

History rows form a set: deduplication compares all three columns, so a
revised rate for one (date, currency) survives as its own row. Exact
deduplication subsumes line-level deduplication (a line delivered twice is
an identical row), so history paths skip the (landing_file, line_no)
shuffle and only line-counting reports pay for it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.constants import TRACKED_CODES
from ratebook.functions.codes import canonical_rate, is_well_formed, normalize_code
from ratebook.functions.json_payload import strict_date

# Reasons a landed line is set aside, in the order they are checked.
LINE_REASONS = ("null_date", "bad_date", "null_currency")



def history_order():
    """Sort order of the history: date, currency by code point, rate with nulls first."""
    return (F.col("date").asc(), F.col("currency").asc(), F.col("rate").asc_nulls_first())


def unique_lines(landed: DataFrame) -> DataFrame:
    """One row per (landing_file, line_no); repeated deliveries are copies."""
    return landed.dropDuplicates(["landing_file", "line_no"])


def check_lines(landed: DataFrame) -> DataFrame:
    """Type each landed line and name the first reason to reject it.

    Adds ``raw_date`` (the text as landed), replaces ``date`` by the parsed
    date for clean lines (null otherwise) and adds ``reason``.
    """
    parsed = strict_date(F.col("date"))
    reason = (
        F.when(F.col("date").isNull(), "null_date")
        .when(parsed.isNull(), "bad_date")
        .when(F.col("currency").isNull() | (F.col("currency") == ""), "null_currency")
    )
    return (
        landed.withColumn("raw_date", F.col("date"))
        .withColumn("reason", reason)
        # Null for a bad date as well; asking for the reason would parse the date twice.
        .withColumn("date", F.when(F.col("currency") != "", parsed))
    )


def clean_lines(checked: DataFrame) -> DataFrame:
    """Lines that passed check_lines."""
    return checked.where(F.col("reason").isNull())


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Lines that failed check_lines, with the raw date text and reason."""
    return checked.where(F.col("reason").isNotNull())


def project_history(df: DataFrame) -> DataFrame:
    """The three history columns, in order; removes nothing."""
    return df.select("date", "currency", "rate")


def dedup_exact(records: DataFrame) -> DataFrame:
    """Distinct (date, currency, rate); null equals null, -0.0 equals 0.0."""
    return records.select("date", "currency", canonical_rate(F.col("rate")).alias("rate")).distinct()


def history_from_landed(landed: DataFrame) -> DataFrame:
    """The deduplicated history of the clean lines of a landing."""
    return dedup_exact(clean_lines(check_lines(landed)))


def files_to_keep(checked: DataFrame) -> DataFrame:
    """Per landing file: how many distinct records it holds, and how many of them no later file holds.

    Each record is kept by the file that landed last, of several by the one whose name comes
    last. A file that keeps nothing is removable: the history stays the same without it.
    """
    files = checked.groupBy("landing_file").agg(F.min("landed_at").alias("_landed"))
    held = clean_lines(checked).select("landing_file", "date", "currency", canonical_rate(F.col("rate")).alias("rate")).distinct()
    keeper = held.join(files, "landing_file").groupBy("date", "currency", "rate").agg(F.max(F.struct("_landed", "landing_file")).alias("_keeper"))
    kept = keeper.groupBy(F.col("_keeper.landing_file").alias("landing_file")).agg(F.count(F.lit(1)).alias("n_kept"))
    counts = held.groupBy("landing_file").agg(F.count(F.lit(1)).alias("n_records"))
    report = files.join(counts, "landing_file", "left").join(kept, "landing_file", "left").fillna(0, ["n_records", "n_kept"])
    return report.select("landing_file", "n_records", "n_kept", (F.col("n_kept") == 0).alias("removable"))


def filter_codes(records: DataFrame, codes=TRACKED_CODES) -> DataFrame:
    """Rows whose currency is exactly one of the codes."""
    return records.where(F.col("currency").isin(list(codes)))


def filter_date_range(records: DataFrame, start, end) -> DataFrame:
    """Rows with start <= date <= end."""
    return records.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def project_currency(history: DataFrame, distinct: bool = False) -> DataFrame:
    """The currency table: one code per history row, or each code once."""
    codes = history.select("currency")
    return codes.distinct() if distinct else codes


def currency_counts(history: DataFrame) -> DataFrame:
    """Each code once with the number of history rows carrying it."""
    return history.groupBy("currency").agg(F.count(F.lit(1)).alias("n_rows"))


def preview(history: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in (date, currency, rate nulls first) order."""
    return history.orderBy(*history_order()).limit(n)


def with_row_index(history: DataFrame) -> DataFrame:
    """A gap-free zero-based index in (date, currency, rate nulls first) order.

    Rows are numbered within each date, then offset by the running total of
    the earlier dates' counts, so no single task ever holds the whole table.
    The per-date count table has one row per calendar day of the history.
    """
    in_day = Window.partitionBy("date").orderBy(F.col("currency").asc(), F.col("rate").asc_nulls_first())
    numbered = history.withColumn("_pos", F.row_number().over(in_day) - 1)
    per_day = history.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.select(
        "date",
        (F.sum("_n").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return numbered.join(F.broadcast(offsets), "date").select(
        (F.col("_off") + F.col("_pos")).cast("long").alias("index"), "date", "currency", "rate")


def normalized_history(clean: DataFrame) -> DataFrame:
    """History with codes normalised; n_spellings counts the raw spellings merged."""
    norm = clean.select(
        "date",
        normalize_code(F.col("currency")).alias("code"),
        F.col("currency").alias("spelling"),
        canonical_rate(F.col("rate")).alias("rate"),
    ).where(is_well_formed(F.col("code")))
    return norm.groupBy("date", F.col("code").alias("currency"), "rate").agg(
        F.count_distinct("spelling").cast("int").alias("n_spellings"))


def code_forms(clean: DataFrame) -> DataFrame:
    """Every code spelling with its line count, form check and normalised form."""
    return clean.groupBy("currency").agg(F.count(F.lit(1)).alias("n_lines")).select(
        "currency", "n_lines",
        is_well_formed(F.col("currency")).alias("well_formed"),
        normalize_code(F.col("currency")).alias("normalized"),
    )
