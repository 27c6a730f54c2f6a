"""Tests that repeated loss of shuffle output does not change job results."""

import pytest

from salesmart.analytics.breakdowns import products_bought_together
from salesmart.analytics.rankings import product_revenue_concentration
from salesmart.marts.views import flatten_snowflake
from salesmart.plans.single_tables import assign_surrogate_key, build_sales_fact
from salesmart.streaming.loading import stream_drop_resent_rows
from tests.support import assert_matches_sql

# These jobs salt, number or deduplicate rows, so a nondeterministic retry could change results.
JOBS = [
    assign_surrogate_key,
    build_sales_fact,
    flatten_snowflake,
    product_revenue_concentration,
    products_bought_together,
    stream_drop_resent_rows,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_result_is_correct_after_executor_loss(
    spark, sample, cluster_like, losing_executors, job
):
    assert_matches_sql(job(spark, sample), job, sample)
