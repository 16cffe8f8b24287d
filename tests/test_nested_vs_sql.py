"""Jobs with nested results against DuckDB SQL over the same tables."""

import os

import pytest

from lakeshelf.jobs import nested
from tests.compare import assert_same, duck

CASES = [
    (nested.order_lines_explode, nested.ORDER_LINES_SQL),
    (nested.orders_enriched_join, nested.ENRICHED_ORDER_LINES_SQL),
    (nested.orders_union_new, nested.ORDERS_IN_EITHER_DELIVERY_SQL),
    (nested.orders_intersect_new, nested.ORDERS_IN_BOTH_DELIVERIES_SQL),
    (nested.orders_minus_new, nested.ORDERS_ONLY_IN_FIRST_DELIVERY_SQL),
    (nested.multi_copy_orders, nested.MULTI_COPY_LINES_SQL),
    (nested.discounted_order_lines, nested.DISCOUNTED_LINES_SQL),
    (nested.customer_book_sets, nested.CUSTOMER_BOOK_SETS_SQL),
    (nested.customer_profile_struct, nested.PARSED_PROFILE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_nested_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)
