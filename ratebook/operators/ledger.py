"""Valuation of foreign-currency entries at the last rate known on a day.

A ledger has any number of entries, but rates are bounded by the calendar: one for each
code and day. So rates are spread over the days for which they hold, and an entry
finds its rate by equality of code and day. No join compares ranges, and no task sorts
the entries of a currency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.constants import BASE_CURRENCY, TRACKED_CODES
from ratebook.functions.dates import month_start
from ratebook.operators.quotes import positive_rates
from ratebook.sources.workspace import materialised

#: Tables of daily rates up to this size are copied to every executor; larger ones are joined by shuffling.
COPIED_ROWS = 1_000_000


def _over_days(quotes: DataFrame, keys: list[str], last: Column) -> DataFrame:
    """Repeat each quote for every day from its ``day`` until the next one's; the last one's until ``last``."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    until = F.coalesce(F.date_sub("_next", 1), last)
    return quotes.withColumn("_next", following).select(
        *keys, F.explode(F.sequence("day", until)).alias("day"), "rate_date", "rate")


def daily_rates(latest: DataFrame, codes=TRACKED_CODES) -> DataFrame:
    """Rows (currency, day, rate_date, rate): the last rate above zero, for each day between a code's first and last one.

    The base currency has none, as its rate is always 1. Written to the checkpoint
    folder, so that several valuations share one decoding of the responses.
    """
    quoted = positive_rates(latest, [c for c in codes if c != BASE_CURRENCY]).select(
        "currency", F.col("date").alias("day"), F.col("date").alias("rate_date"), "rate")
    return materialised(_over_days(quoted, ["currency"], F.col("day")))


def with_rates(entries: DataFrame, daily: DataFrame, day: str = "booked_on") -> DataFrame:
    """Add rate_date and rate: the last rate of the entry's currency on or before ``day``, however old.

    Both are null without a day or a rate by then. Every entry stays, once.
    """
    # At most one row for each code.
    spans = daily.groupBy("currency").agg(F.max("day").alias("_last")).withColumnRenamed("currency", "_code")
    rates = daily.select(F.col("currency").alias("_currency"), F.col("day").alias("_quoted"), F.struct("rate_date", "rate").alias("_found"))
    if daily.count() <= COPIED_ROWS:
        rates = F.broadcast(rates)
    on = F.col(day)
    entries = entries.join(F.broadcast(spans), F.col("currency") == F.col("_code"), "left")
    entries = entries.join(rates, (F.col("currency") == F.col("_currency")) & (F.least(on, F.col("_last")) == F.col("_quoted")) & on.isNotNull(), "left")
    base = F.when((F.col("currency") == BASE_CURRENCY) & on.isNotNull(), F.struct(on.alias("rate_date"), F.lit(1.0).alias("rate")))
    return entries.withColumn("_found", F.coalesce(base, F.col("_found"))).withColumns(
        {"rate_date": F.col("_found.rate_date"), "rate": F.col("_found.rate")}).drop("_code", "_last", "_currency", "_quoted", "_found")


def in_base_currency(entries: DataFrame, latest: DataFrame) -> DataFrame:
    """Add rate_date, rate and amount_base to entries (currency, booked_on, amount): the value in the base currency when booked."""
    return with_rates(entries, daily_rates(latest)).withColumn("amount_base", F.col("amount") / F.col("rate"))


def monthly_gains(entries: DataFrame, latest: DataFrame) -> DataFrame:
    """Exchange gains for each currency and month on entries (currency, booked_on, paid_on, amount).

    An entry is worth its amount at the day's rate: when booked, at each month's end
    while it is open, and when paid. ``gain`` is what the month's changes of rates
    added. Entries of the base currency and those without a value when booked are left
    out. Amounts are summed by their two days first, so only sums are valued.
    """
    daily = daily_rates(latest)
    entries = entries.where((F.col("currency") != BASE_CURRENCY) & F.col("booked_on").isNotNull() & F.col("paid_on").isNotNull())
    sums = entries.groupBy("currency", "booked_on", "paid_on").agg(F.sum("amount").alias("amount")).where("amount IS NOT NULL")
    known = with_rates(sums, daily).where("rate IS NOT NULL").select("currency", "booked_on", "paid_on", "amount")
    months = F.sequence(month_start(F.col("booked_on")), month_start(F.col("paid_on")), F.expr("INTERVAL 1 MONTH"))
    closings = known.select("currency", "paid_on", "amount", F.explode(months).alias("month"), F.last_day("month").alias("day"), F.lit("closing").alias("kind"))
    closings = closings.withColumn("amount", F.when(F.col("paid_on") > F.col("day"), F.col("amount")).otherwise(0.0))
    columns = ["currency", "month", "day", "kind", "amount"]
    events = closings.select(columns)
    for kind, day in (("booked", "booked_on"), ("paid", "paid_on")):
        events = events.union(known.select("currency", month_start(F.col(day)).alias("month"), F.col(day).alias("day"), F.lit(kind).alias("kind"), "amount"))
    events = events.groupBy("currency", "month", "day", "kind").agg(F.sum("amount").alias("amount"))
    valued = with_rates(events, daily, "day").withColumn("value", F.col("amount") / F.col("rate"))
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0)).alias(kind)
    sums = valued.groupBy("currency", "month").agg(total("booked"), total("paid"), total("closing"))
    # A month without a row has nothing open, so the row before is the month before or closed at zero.
    before = F.lag("closing", 1, 0.0).over(Window.partitionBy("currency").orderBy("month"))
    return sums.withColumn("gain", F.round(F.col("closing") + F.col("paid") - F.col("booked") - before, 2))


def rates_at_close(versions: DataFrame, last_month, codes=TRACKED_CODES) -> DataFrame:
    """Like daily_rates, but each day's rate as known when the day's month was over.

    ``versions`` are those of quote_versions; months after ``last_month`` (a date) are left out. A
    version counts for each month that closed while it was current.
    """
    month = lambda column: month_start(F.col(column).cast("date"))
    first = F.greatest(month("known_from"), month("date"))
    last = F.coalesce(F.add_months(month("known_to"), -1), F.lit(last_month).cast("date"))
    closes = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    held = positive_rates(versions, [c for c in codes if c != BASE_CURRENCY]).select("currency", "date", "rate", F.explode(closes).alias("month"))
    # Of the quotes before a month only the latest matters: it holds from the month's first day.
    held = held.groupBy("currency", "month", F.greatest("date", "month").alias("day")).agg(F.max_by(F.struct("date", "rate"), "date").alias("found"))
    held = held.select("currency", "month", "day", F.col("found.date").alias("rate_date"), "found.rate")
    return _over_days(held, ["currency", "month"], F.last_day("month")).drop("month")


def restated_turnover(entries: DataFrame, versions: DataFrame, latest: DataFrame) -> DataFrame:
    """Each currency's monthly turnover at the rates known when the month closed, and at today's.

    Entries (currency, booked_on, amount) without a booked_on are left out. A rate depends on
    currency and day only, so entries are summed by these before they are valued.
    """
    days = materialised(entries.where("booked_on IS NOT NULL").groupBy("currency", "booked_on").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    last_month = days.agg(F.max("booked_on")).first()[0]
    closed = rates_at_close(versions, last_month).select("currency", F.col("day").alias("booked_on"), F.col("rate").alias("_closed"))
    both = with_rates(days, daily_rates(latest)).join(closed, ["currency", "booked_on"], "left")
    both = both.withColumn("_closed", F.when(F.col("currency") == BASE_CURRENCY, 1.0).otherwise(F.col("_closed")))
    total = lambda rate: F.coalesce(F.sum(F.col("amount") / F.col(rate)), F.lit(0.0))
    return both.groupBy("currency", month_start(F.col("booked_on")).alias("month")).agg(
        F.sum("n").alias("n_orders"), total("_closed").alias("reported_base"), total("rate").alias("current_base"),
        F.sum(F.when(F.col("rate").eqNullSafe(F.col("_closed")), 0).otherwise(F.col("n"))).alias("n_changed"))
