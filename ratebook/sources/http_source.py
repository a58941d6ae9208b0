"""A Python data source that reads rate history straight from the rate service.

``spark.read.format("rate_history")`` plans one input partition per
calendar-month window of [start, end], and each executor task issues that
month's single GET, with a timeout. A transport error fails the task, so
Spark's task retry re-fetches the month; an HTTP error status is kept as a
row, so the payload checks can name it. Rows are raw responses; the payload
operators decode and flatten them like fetched responses from any source.

``spark.readStream.format("rate_history")`` follows the service: its offset is
the next day to request, so that a restart up to a later ``end`` fetches
only the days that were never requested.

Options:
  url_template  URL with ``{start}`` and ``{end}`` placeholders (dates;
                format specs such as ``{start:%Y-%m}`` are allowed)
  start, end    the history window, YYYY-MM-DD, both inclusive
  timeout       seconds per request (default 30)
"""

import datetime as dt
import json
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from ratebook.operators import payloads as P
from ratebook.sources.workspace import ship_package

SCHEMA = ("response_id bigint, window_start date, window_end date, request_url string, "
          "fetched_at timestamp, http_status int, body string")


def month_windows(start: dt.date, end: dt.date) -> list:
    """[(first, last)] calendar-month slices of [start, end]."""
    out = []
    cur = start
    while cur <= end:
        nxt = (cur.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        out.append((cur, min(end, nxt - dt.timedelta(days=1))))
        cur = nxt
    return out


class MonthWindow(InputPartition):
    def __init__(self, start: dt.date, end: dt.date):
        super().__init__(json.dumps([start.isoformat(), end.isoformat()]))
        self.start, self.end = start, end


class Service:
    """The requests that both readers make."""

    def __init__(self, options):
        self.template = options["url_template"]
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.timeout = float(options.get("timeout", "30"))

    def read(self, partition):
        url = self.template.format(start=partition.start, end=partition.end)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                status = getattr(resp, "status", None) or 200
                body = resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", errors="replace")
        fetched = dt.datetime.now(dt.timezone.utc)
        yield (partition.start.toordinal(), partition.start, partition.end, url, fetched, status, body)


class RateHistoryReader(Service, DataSourceReader):
    def partitions(self):
        return [MonthWindow(*w) for w in month_windows(self.start, self.end)]


class RateHistoryStream(Service, DataSourceStreamReader):
    def initialOffset(self):
        return {"next_day": self.start.isoformat()}

    def latestOffset(self):
        return {"next_day": (self.end + dt.timedelta(days=1)).isoformat()}

    def partitions(self, start, end):
        first, after = (dt.date.fromisoformat(offset["next_day"]) for offset in (start, end))
        if after < first:
            raise ValueError(f"days up to {first - dt.timedelta(days=1)} were requested before; end cannot be {self.end}")
        return [MonthWindow(*w) for w in month_windows(first, after - dt.timedelta(days=1))]


class RateHistoryDataSource(DataSource):
    @classmethod
    def name(cls):
        return "rate_history"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return RateHistoryReader(self.options)

    def streamReader(self, schema):
        return RateHistoryStream(self.options)


def _load(reader, spark: SparkSession, url_template: str, start, end, timeout: float) -> DataFrame:
    ship_package(spark)
    spark.dataSource.register(RateHistoryDataSource)
    options = {"url_template": url_template, "start": str(start), "end": str(end), "timeout": str(timeout)}
    return reader.format("rate_history").options(**options).load().withColumn("attempt_id", F.lit(None).cast("long"))


def read_rate_history(spark: SparkSession, url_template: str, start, end, timeout: float = 30) -> DataFrame:
    """Raw responses of the rate service, one per month window of [start, end]."""
    return _load(spark.read, spark, url_template, start, end, timeout)


def stream_rate_history(spark: SparkSession, url_template: str, start, end, timeout: float = 30) -> DataFrame:
    """The same as a stream, which requests each day once, however often it is started."""
    return _load(spark.readStream, spark, url_template, start, end, timeout)


def window_quotes(responses: DataFrame, keep=()) -> DataFrame:
    """The quotes of each response that lie in its window; one that is no payload fails the run, one without rates is empty."""
    decoded = P.decode_payloads(responses)
    wrong = F.raise_error(F.concat_ws(" ", F.lit("no usable payload for the window from"), F.col("window_start"), F.lit("on:"), F.col("error")))
    payloads = decoded.where("error IS NULL OR error != 'empty_rates'").withColumn("days", F.when(F.col("error").isNull(), F.col("days")).otherwise(wrong))
    quotes = P.flatten_quotes(payloads, keep=("window_start", "window_end"))
    return quotes.where("date BETWEEN window_start AND window_end").select(*keep, "date", "currency", "rate")
