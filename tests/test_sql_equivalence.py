"""Each job with a SQL statement of its result must return the same bag of rows in DuckDB."""

import pytest

from tabloom.plans import checks, exploration, parents, profiling, quality
from tests.compare import duck, rows_of_spark, rows_of_sql, same_bag

CASES = [
    (exploration.preview_orders, exploration.PREVIEW_ORDERS_SQL),
    (exploration.distinct_customer_keys, exploration.DISTINCT_CUSTOMER_KEYS_SQL),
    (exploration.distinct_purchase_dates, exploration.DISTINCT_PURCHASE_DATES_SQL),
    (exploration.distinct_shipping_dates, exploration.DISTINCT_SHIPPING_DATES_SQL),
    (exploration.normalize_postal, exploration.NORMALIZE_POSTAL_SQL),
    (exploration.table_shape, exploration.TABLE_SHAPE_SQL),
    (exploration.describe_order_items, exploration.DESCRIBE_ORDER_ITEMS_SQL),
    (exploration.null_profile, exploration.NULL_PROFILE_SQL),
    (exploration.distinct_counts, exploration.DISTINCT_COUNTS_SQL),
    (profiling.profile_numeric, profiling.PROFILE_NUMERIC_SQL),
    (profiling.classify_columns, profiling.CLASSIFY_COLUMNS_SQL),
    (profiling.profile_id, profiling.PROFILE_ID_SQL),
    (profiling.profile_categorical, profiling.PROFILE_CATEGORICAL_SQL),
    (profiling.profile_text, profiling.PROFILE_TEXT_SQL),
    (profiling.profile_datetime, profiling.PROFILE_DATETIME_SQL),
    (profiling.profile_boolean, profiling.PROFILE_BOOLEAN_SQL),
    (profiling.max_date, profiling.MAX_DATE_SQL),
    (parents.key_pool, parents.KEY_POOL_SQL),
    (parents.sample_keys_recent, parents.SAMPLE_KEYS_RECENT_SQL),
    (parents.related_rows, parents.RELATED_ROWS_SQL),
    (checks.check_temporal, checks.CHECK_TEMPORAL_SQL),
    (checks.check_referential, checks.CHECK_REFERENTIAL_SQL),
    (checks.check_fanout, checks.CHECK_FANOUT_SQL),
    (checks.check_coverage, checks.CHECK_COVERAGE_SQL),
    (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    (checks.check_unique_composite, checks.CHECK_UNIQUE_COMPOSITE_SQL),
    (checks.orphan_order_lines, checks.ORPHAN_ORDER_LINES_SQL),
    (checks.late_arrivals, checks.LATE_ARRIVALS_SQL),
    (quality.key_concentration, quality.KEY_CONCENTRATION_SQL),
    (quality.dirty_value_report, quality.DIRTY_VALUE_REPORT_SQL),
    (quality.seller_concentration, quality.SELLER_CONCENTRATION_SQL),
    (checks.next_batch_date, checks.NEXT_BATCH_DATE_SQL),
    (checks.dataset_status, checks.DATASET_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_its_sql(spark, mid_dir, job, sql):
    ok, why = same_bag(rows_of_spark(job(spark, mid_dir)), rows_of_sql(duck(mid_dir), sql))
    assert ok, why
