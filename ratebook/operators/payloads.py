"""Operators on fetched responses: decode, validate, flatten and inspect payloads.

A decoded payload carries ``days``: an array of
``struct<date_key, date, quotes: array<struct<key: currency, value: rate>>>``
in body order, with repeated keys resolved to their last value at every
level. Every transform here is a projection or a generator, so it runs
inside one stage without a shuffle.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.constants import TRACKED_CODES
from ratebook.functions.json_payload import document_entries, last_wins, object_entries, spelled_entries, strict_date

# Reasons a response is not a usable payload, in the order they are checked.
PAYLOAD_ERRORS = (
    "no_response", "bad_status", "bad_json", "no_rates", "empty_rates",
    "bad_date", "bad_day", "bad_rate",
)

_KEEP = ("response_id", "attempt_id", "fetched_at", "window_start", "window_end")


class InvalidPayloadError(ValueError):
    """Raised when a run meets a response that is not a usable rate payload."""


def spread_responses(responses: DataFrame) -> DataFrame:
    """The columns that decoding reads, dealt out by response_id: bodies are costly to decode, however few files hold them."""
    cols = [c for c in responses.columns if c in _KEEP or c in ("http_status", "body")]
    return responses.select(*cols).repartition("response_id")


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id; repeated deliveries are identical copies.

    Copies are equal in every column. The one shuffle by response_id serves the
    distinct and spreads the bodies, which are costly to decode, over the cores.
    """
    return spread_responses(responses).distinct()


def _numbers(spelled: Column) -> Column:
    """The entries with their values as numbers; null if one is neither a number nor null."""
    number = lambda e: e["value"].try_cast("double")
    return F.when(
        ~F.exists(spelled, lambda e: e["value"].isNotNull() & number(e).isNull()),
        F.transform(spelled, lambda e: F.struct(e["key"].alias("key"), number(e).alias("value"))))


def decode_payloads(responses: DataFrame) -> DataFrame:
    """Decode each response body and name the first problem, if any.

    Adds ``error`` (null for a usable payload), ``days``, ``n_days`` and
    ``n_quotes`` (both null when ``error`` is set) and drops the body.
    Each level is decoded once, in its own projection, so that no JSON text
    is parsed twice.
    """
    keep = [c for c in responses.columns if c in _KEEP or c == "http_status"]
    body = F.col("body")
    s0 = responses.select(*keep, document_entries(body).alias("_document"))
    whole = (F.size("_document") == 2) & (F.element_at("_document", -1)["key"] == "end")
    s1 = s0.select(*keep, F.when(whole, F.map_entries(F.element_at("_document", 1)["value"])).alias("_top"))
    s2 = s1.select(
        *keep,
        F.col("_top").isNotNull().alias("_is_object"),
        object_entries(
            F.try_element_at(F.filter("_top", lambda e: e["key"] == "rates"), F.lit(-1))["value"]
        ).alias("_days_all"),
    )
    s3 = s2.select(*keep, "_is_object", last_wins(F.col("_days_all")).alias("_days_raw"))
    s4 = s3.select(
        *keep, "_is_object",
        F.transform(
            "_days_raw",
            lambda e: F.struct(
                e["key"].alias("date_key"),
                strict_date(e["key"]).alias("date"),
                e["value"].alias("text"),
                object_entries(e["value"], "DOUBLE").alias("quotes_all"),
            ),
        ).alias("_days"),
    )
    # Only a day with a value that is no number is read again, as a later value may replace it.
    s5 = s4.select(
        *keep, "_is_object",
        F.transform(
            "_days",
            lambda d: F.struct(
                d["date_key"].alias("date_key"), d["date"].alias("date"), d["quotes_all"].alias("quotes_all"),
                F.when(d["quotes_all"].isNull(), spelled_entries(d["text"])).alias("spelled"),
            ),
        ).alias("_days"),
    )
    s6 = s5.select(
        *keep, "_is_object",
        F.transform(
            "_days",
            lambda d: F.struct(
                d["date_key"].alias("date_key"),
                d["date"].alias("date"),
                (d["quotes_all"].isNotNull() | d["spelled"].isNotNull()).alias("is_object"),
                F.when(d["quotes_all"].isNotNull(), last_wins(d["quotes_all"])).otherwise(
                    _numbers(last_wins(d["spelled"]))).alias("quotes"),
            ),
        ).alias("days"),
    )
    d = F.col("days")
    status = F.col("http_status")
    error = (
        F.when(status.isNull(), "no_response")
        .when((status < 200) | (status > 299), "bad_status")
        .when(~F.col("_is_object"), "bad_json")
        .when(d.isNull(), "no_rates")
        .when(F.size(d) == 0, "empty_rates")
        .when(F.exists(d, lambda x: x["date"].isNull()), "bad_date")
        .when(F.exists(d, lambda x: ~x["is_object"]), "bad_day")
        .when(F.exists(d, lambda x: x["quotes"].isNull()), "bad_rate")
    )
    s7 = s6.select(*keep, "days", error.alias("error"))
    ok = F.col("error").isNull()
    decoded = s7.select(
        *keep, "error",
        F.when(ok, d).alias("days"),
        F.when(ok, F.size(d)).alias("n_days"),
        F.when(ok, F.aggregate(d, F.lit(0), lambda acc, x: acc + F.size(x["quotes"]))).alias("n_quotes"),
    )
    # The observed counts report how many responses were decoded and rejected.
    # Observation also ends the decoding plan for the optimizer: a later filter
    # on ``error`` is evaluated here instead of being pushed down into, and so
    # repeating, the JSON decoding above.
    return decoded.observe(
        f"payload_decode_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("error").isNotNull()).alias("n_invalid"),
    )


def valid_payloads(decoded: DataFrame) -> DataFrame:
    """Only the usable payloads of decode_payloads."""
    return decoded.where(F.col("error").isNull())


def invalid_payloads(decoded: DataFrame) -> DataFrame:
    """Only the rejected responses, with their reason."""
    return decoded.where(F.col("error").isNotNull()).drop("days", "n_days", "n_quotes")


def require_valid(decoded: DataFrame) -> None:
    """Fail the run when any response is unusable; names one of them."""
    bad = invalid_payloads(decoded).select("response_id", "error").limit(1).collect()
    if bad:
        raise InvalidPayloadError(
            f"response {bad[0]['response_id']} is not a usable payload: {bad[0]['error']}")


def payload_days(payloads: DataFrame) -> DataFrame:
    """One row per payload day: response_id, date, n_quotes (0 for an empty day)."""
    return (
        payloads.select("response_id", F.explode("days").alias("d"))
        .select("response_id", F.col("d.date").alias("date"),
                F.size("d.quotes").alias("n_quotes"))
    )


def flatten_quotes(payloads: DataFrame, keep=("response_id",)) -> DataFrame:
    """One typed record per quote: the date key as a date, the code as written."""
    return (
        payloads.select(*keep, F.explode("days").alias("d"))
        .select(*keep, F.col("d.date").alias("date"), F.explode("d.quotes").alias("q"))
        .select(*keep, "date", F.col("q.key").alias("currency"), F.col("q.value").alias("rate"))
    )


def filter_days_to_codes(payloads: DataFrame, codes=TRACKED_CODES) -> DataFrame:
    """Keep only the given codes inside every day; days left empty stay."""
    wanted = F.array(*[F.lit(c) for c in codes])
    return payloads.withColumn(
        "days",
        F.transform(
            "days",
            lambda d: d.withField(
                "quotes", F.filter(d["quotes"], lambda q: F.array_contains(wanted, q["key"]))),
        ),
    )


def nested_filter_counts(payloads: DataFrame, codes=TRACKED_CODES) -> DataFrame:
    """Per payload day, how many quotes the code filter keeps and drops."""
    days = (
        payloads.select("response_id", F.explode("days").alias("d"))
        .select(
            "response_id",
            F.col("d.date").alias("date"),
            F.size(F.filter("d.quotes", lambda q: q["key"].isin(list(codes)))).alias("kept"),
            F.size("d.quotes").alias("n_quotes"),
        )
    )
    return days.select("response_id", "date", "kept",
                       (F.col("n_quotes") - F.col("kept")).alias("dropped"))


def earliest_day_quotes(payloads: DataFrame) -> DataFrame:
    """Quotes of each payload's earliest day by calendar date."""
    first = F.filter(
        "days", lambda d: d["date"] == F.array_min(F.transform("days", lambda x: x["date"])))
    return (
        payloads.select("response_id", F.try_element_at(first, F.lit(1)).alias("d"))
        .select("response_id", F.col("d.date").alias("date"), F.explode("d.quotes").alias("q"))
        .select("response_id", "date", F.col("q.key").alias("currency"),
                F.col("q.value").alias("rate"))
    )


def window_coverage(payloads: DataFrame) -> DataFrame:
    """Per payload, how many day keys fall inside and outside its request window."""
    dates = F.transform("days", lambda d: d["date"])
    inside = F.size(F.filter(dates, lambda x: x.between(F.col("window_start"), F.col("window_end"))))
    return payloads.select(
        "response_id",
        inside.alias("n_inside"),
        (F.size(dates) - inside).alias("n_outside"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
    )
