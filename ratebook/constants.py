"""Values fixed by the rate pipeline's behaviour."""

import datetime as _dt

# Currencies the pipeline tracks, matched exactly (case-sensitive, no trimming).
TRACKED_CODES = ("EUR", "USD", "JPY", "CAD", "GBP", "NZD", "INR")

# The feed quotes every rate against this unstored base currency.
BASE_CURRENCY = "EUR"

# Name of the landing file when a run gives none.
DEFAULT_LANDING_NAME = "currency_hist_records"

# First day of the rate history.
HISTORY_START = _dt.date(2018, 1, 1)

# Landing targets, upper-cased without trimming, and the kind they select.
LOCAL_TARGETS = ("LOCAL", "LOCAL_DRIVE", "LOCAL_STORAGE")
OBJECT_STORE_TARGETS = ("S3",)

# Names of the two warehouse tables.
HISTORY_TABLE = "historical_data_df"
CURRENCY_TABLE = "currency_df"
