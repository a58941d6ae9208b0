"""Each job with a specification SQL statement returns exactly that statement's rows."""

import pytest

from ratebook.plans import landed_reports as L
from ratebook.plans import quote_reports as Q
from ratebook.plans import run_reports as U
from ratebook.plans import table_jobs as T
from tests.helpers import assert_same

CASES = [
    (L.landing_quarantine, L.LANDING_QUARANTINE_SQL),
    (L.dedup_exact, L.DEDUP_EXACT_SQL),
    (L.project_currency, L.PROJECT_CURRENCY_SQL),
    (L.project_currency_distinct, L.PROJECT_CURRENCY_DISTINCT_SQL),
    (L.row_index, L.ROW_INDEX_SQL),
    (L.preview_rows, L.PREVIEW_ROWS_SQL),
    (L.filter_currencies, L.FILTER_CURRENCIES_SQL),
    (L.currency_coverage, L.CURRENCY_COVERAGE_SQL),
    (L.daily_completeness, L.DAILY_COMPLETENESS_SQL),
    (L.revised_quotes, L.REVISED_QUOTES_SQL),
    (L.landing_overlap, L.LANDING_OVERLAP_SQL),
    (L.delivery_duplicates, L.DELIVERY_DUPLICATES_SQL),
    (L.code_forms, L.CODE_FORMS_SQL),
    (Q.quote_gaps, Q.QUOTE_GAPS_SQL),
    (Q.refetch_plan, Q.REFETCH_PLAN_SQL),
    (U.validate_run_arguments, U.VALIDATE_RUN_ARGUMENTS_SQL),
    (U.fetch_windows, U.FETCH_WINDOWS_SQL),
    (U.landing_uri, U.LANDING_URI_SQL),
    (U.retry_outcome, U.RETRY_OUTCOME_SQL),
    (U.late_landings, U.LATE_LANDINGS_SQL),
    (L.project_history, L.PROJECT_HISTORY_SQL),
    (L.code_normalized_history, L.CODE_NORMALIZED_HISTORY_SQL),
    (T.jdbc_sink, T.HISTORY_READ_BACK_SQL),
    (T.json_layout_roundtrip, T.JSON_LAYOUT_ROUNDTRIP_SQL),
    (T.failover_sink, T.FAILOVER_SINK_SQL),
    (T.history_month_partitions, T.HISTORY_MONTH_PARTITIONS_SQL),
    (T.history_upsert, T.HISTORY_UPSERT_SQL),
    (T.refresh_range, T.REFRESH_RANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_specification_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
