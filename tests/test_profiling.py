"""Tests that profiling a large interaction log keeps task sizes bounded."""

from shelfwise.operators import skew
from shelfwise.operators.profiling import profile_log
from tests.support import assert_same_rows
from tests.test_bounded_tasks import long_log
from tests.test_skew_and_plans import get_executed_plan


def test_large_log_is_repartitioned_by_row_count_without_changing_profile(
    spark, monkeypatch
):
    expected_df = profile_log(long_log(spark))
    monkeypatch.setattr(skew, "TASK_ROWS", 60)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 40)
    profile_df = profile_log(long_log(spark))
    assert (
        f"{max(100, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in get_executed_plan(profile_df)
    )
    assert_same_rows(profile_df, expected_df)
