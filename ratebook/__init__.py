"""ratebook: exchange-rate history pipelines on Spark.

The library turns nested JSON rate feeds into a typed (date, currency, rate)
history, checks and deduplicates it, and publishes it to files, object
storage and JDBC tables by full refresh, date-range reload, merge or stream.

Sub-packages:
  functions  column expressions (JSON decoding, strict dates, code spellings)
  operators  DataFrame -> DataFrame transforms; they never run an action
  sources    readers and writers: landing files, object store, JDBC, HTTP
  plans      jobs that wire the project tables through operators and sinks
  streaming  Structured Streaming versions of the ingest jobs
"""
