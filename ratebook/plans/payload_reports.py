"""Jobs over the fetched responses: validity, flattening and payload views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.constants import TRACKED_CODES
from ratebook.operators import payloads as P
from ratebook.operators import records as R
from ratebook.sources import tables


def decoded_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each response once, decoded."""
    return P.decode_payloads(P.unique_responses(tables.responses(spark, folder)))


def valid_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return P.valid_payloads(decoded_responses(spark, folder))


def parse_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Per response: the first reason it is unusable, and its day and quote counts."""
    return decoded_responses(spark, folder).select(
        "response_id", "error", "n_days", "n_quotes")


def flatten_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One typed record per quote of each valid response."""
    return P.flatten_quotes(valid_payloads(spark, folder))


def payload_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every day key of each valid payload with its quote count; empty days included."""
    return P.payload_days(valid_payloads(spark, folder))


def sample_day(spark: SparkSession, folder: str) -> DataFrame:
    """All quotes of each valid payload's earliest day."""
    return P.earliest_day_quotes(valid_payloads(spark, folder))


def filter_currencies_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload day, tracked quotes kept and other quotes removed by the nested filter."""
    return P.nested_filter_counts(valid_payloads(spark, folder), TRACKED_CODES)


def filter_date_range(spark: SparkSession, folder: str,
                      start: str = "2018-01-01", end: str = "2024-12-31") -> DataFrame:
    """Quotes of valid responses dated within [start, end]."""
    return R.filter_date_range(flatten_rates(spark, folder), start, end)


def window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid response, day keys inside and outside its request window."""
    return P.window_coverage(valid_payloads(spark, folder))


def all_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes of every valid response, codes and dates only as the response gives them."""
    return P.flatten_quotes(valid_payloads(spark, folder))


def tracked_history(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated history of the tracked currencies, straight from raw responses.

    The code filter is applied inside the nested day maps, before flattening,
    so only tracked quotes are ever exploded.
    """
    tracked = P.filter_days_to_codes(valid_payloads(spark, folder), TRACKED_CODES)
    return R.dedup_exact(P.flatten_quotes(tracked, keep=()))


def withdrawn_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes the stored history holds that no valid response still quotes."""
    feed_codes = all_quotes(spark, folder).select("currency").distinct()
    stored = tables.stored_history(spark, folder)
    return (
        stored.join(feed_codes, "currency", "left_anti")
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("date").alias("last_date"))
    )
