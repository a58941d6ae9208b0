"""Operators on resolved quotes: revisions, cross rates, jumps, fills and gaps.

Per-currency windows here run over at most one row per calendar day of a
currency's history (after revisions are resolved), so their size is bounded
by the calendar, not by the volume of landed data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.constants import BASE_CURRENCY, TRACKED_CODES
from ratebook.functions.dates import is_weekday, month_start


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """One rate per (date, currency): the quote of the latest-fetched response.

    Ties on fetched_at go to the larger response_id; a null rate in the
    winning response is the answer. max_by combines map-side.
    """
    win = F.max_by(F.struct("rate", "response_id"), F.struct("fetched_at", "response_id"))
    return quotes.groupBy("date", "currency").agg(win.alias("w")).select(
        "date", "currency", F.col("w.rate").alias("rate"), F.col("w.response_id").alias("response_id"))


def quote_versions(quotes: DataFrame) -> DataFrame:
    """Every revision of each quote with the time in which it was the current one.

    ``quotes``: date, currency, rate, response_id and fetched_at. Of responses fetched at
    the same time the one with the largest id counts. A version begins where the rate
    differs from the one before, null being a value of its own, so a rate that returns
    begins a new one. known_to is null for the current version.
    """
    win = F.max_by("rate", "response_id").alias("rate")
    fetched = quotes.groupBy("date", "currency", F.col("fetched_at").alias("known_from")).agg(win)
    w = Window.partitionBy("date", "currency").orderBy("known_from")
    before = F.lag(F.struct("rate")).over(w)
    begun = fetched.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.rate").eqNullSafe(F.col("rate")))
    return begun.select("date", "currency", "rate", "known_from", F.lead("known_from").over(w).alias("known_to"))


def positive_rates(latest: DataFrame, codes=TRACKED_CODES) -> DataFrame:
    """Rows of the given codes with a rate above zero."""
    return latest.where(F.col("currency").isin(list(codes)) & (F.col("rate") > 0))


def cross_rates(latest: DataFrame, codes=TRACKED_CODES) -> DataFrame:
    """Daily rates between every ordered pair of distinct codes.

    The base currency gets rate 1 on every date that has another code. Each
    date's codes (at most len(codes)) are gathered into one array and paired
    inside it, so no join or shuffle of pairs is needed.
    """
    others = [c for c in codes if c != BASE_CURRENCY]
    rows = positive_rates(latest, others).select("date", "currency", "rate")
    per_day = rows.groupBy("date").agg(
        F.array_union(
            F.array(F.struct(F.lit(BASE_CURRENCY).alias("currency"), F.lit(1.0).alias("rate"))),
            F.collect_list(F.struct("currency", "rate")),
        ).alias("codes"))
    pairs = F.flatten(F.transform(
        "codes",
        lambda a: F.transform(
            F.filter("codes", lambda b: b["currency"] != a["currency"]),
            lambda b: F.struct(a["currency"].alias("from_currency"), b["currency"].alias("to_currency"),
                               (b["rate"] / a["rate"]).alias("rate")),
        ),
    ))
    return per_day.select("date", F.inline(pairs))


def rate_jumps(latest: DataFrame, threshold: float = 0.05, codes=TRACKED_CODES) -> DataFrame:
    """Quotes moving more than threshold from the code's previous quoted date."""
    w = Window.partitionBy("currency").orderBy("date")
    rows = positive_rates(latest, codes).select(
        "currency", "date", "rate",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("rate").over(w).alias("prev_rate"),
    )
    return (
        rows.where(F.col("prev_date").isNotNull())
        .withColumn("change", F.col("rate") / F.col("prev_rate") - 1)
        .where(F.abs("change") > threshold)
        .select("currency", "date", "prev_date", "prev_rate", "rate", "change")
    )


def monthly_summary(latest: DataFrame) -> DataFrame:
    """Per currency and month: counts, mean, low, high, first and last rate."""
    r = F.col("rate")
    quoted_on = F.when(r.isNotNull(), F.col("date"))
    return latest.groupBy("currency", month_start(F.col("date")).alias("month")).agg(
        F.count(r).alias("n_days"),
        F.count_if(r.isNull()).alias("n_null"),
        F.avg(r).alias("mean_rate"),
        F.min(r).alias("min_rate"),
        F.max(r).alias("max_rate"),
        F.min_by(r, quoted_on).alias("first_rate"),
        F.max_by(r, quoted_on).alias("last_rate"),
    )


def filled_weekdays(latest: DataFrame, codes=TRACKED_CODES) -> DataFrame:
    """A rate for each weekday of each code's span, carrying the last quote forward.

    The carried rate may come from any earlier quoted date, weekend included.
    """
    quoted = latest.where(F.col("currency").isin(list(codes)) & F.col("rate").isNotNull()).select(
        "currency", "date", "rate")
    spans = quoted.groupBy("currency").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = spans.select("currency", F.explode(F.sequence("lo", "hi")).alias("date"))
    joined = days.join(quoted, ["currency", "date"], "left")
    w = Window.partitionBy("currency").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    src = F.last(F.when(F.col("rate").isNotNull(), F.struct("date", "rate")), ignorenulls=True).over(w)
    filled = joined.withColumn("_src", src).where(is_weekday(F.col("date")))
    return filled.select(
        "currency", "date",
        F.col("_src.rate").alias("rate"),
        F.col("rate").isNull().alias("filled"),
        F.col("_src.date").alias("source_date"),
    )


def weekday_gaps(history: DataFrame, codes=TRACKED_CODES) -> DataFrame:
    """Weekdays inside each code's span with no history row; a null rate is present."""
    present = history.where(F.col("currency").isin(list(codes))).select("currency", "date").distinct()
    spans = present.groupBy("currency").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = spans.select("currency", F.explode(F.sequence("lo", "hi")).alias("date")).where(
        is_weekday(F.col("date")))
    return days.join(present, ["currency", "date"], "left_anti")


def refetch_months(gaps: DataFrame) -> DataFrame:
    """Per month with gaps: the span of gap dates to request again."""
    return gaps.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.min("date").alias("fetch_start"),
        F.max("date").alias("fetch_end"),
        F.count(F.lit(1)).alias("n_gaps"),
        F.count_distinct("currency").cast("int").alias("n_currencies"),
    )


def approx_month_cardinality(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct codes and quote keys per month."""
    key = F.xxhash64("date", "currency")
    return clean.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.approx_count_distinct("currency", rsd).alias("est_currencies"),
        F.approx_count_distinct(key, rsd).alias("est_keys"),
    )


def approx_yearly_quartiles(history: DataFrame, codes=TRACKED_CODES, accuracy: int = 10000) -> DataFrame:
    """Quartiles of each code's non-null rates per year, from a quantile sketch."""
    rows = history.where(F.col("currency").isin(list(codes)) & F.col("rate").isNotNull())
    q = F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("currency", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rates"), q.alias("q")
    ).select("currency", "year", "n_rates",
             F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def top_codes(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k codes with the most different lines, estimated by one sketch per code in one pass."""
    line = F.xxhash64("landing_file", "line_no")
    counts = lines.groupBy("currency").agg(F.approx_count_distinct(line, 0.005).alias("est_lines"))
    return counts.orderBy(F.col("est_lines").desc(), F.col("currency").asc()).limit(k)


def monthly_volatility(latest: DataFrame, codes=TRACKED_CODES) -> DataFrame:
    """Per code and month: daily log returns between consecutive quoted dates.

    n_returns counts the returns whose later date falls in the month;
    volatility is their sample standard deviation (null below two returns)
    and max_abs_return their largest magnitude.
    """
    w = Window.partitionBy("currency").orderBy("date")
    ret = positive_rates(latest, codes).select(
        "currency", "date", F.log(F.col("rate") / F.lag("rate").over(w)).alias("r"))
    return ret.where(F.col("r").isNotNull()).groupBy("currency", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.stddev_samp("r").alias("volatility"),
        F.max(F.abs("r")).alias("max_abs_return"),
    )
