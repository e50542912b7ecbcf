from quadmart.plans.quality.statistics import table_statistics
from quadmart.runtime.session import get_shuffle_partitions
from tests.support import assert_matches_sql


def test_table_statistics_scales_task_count_instead_of_task_size(
    spark, medium_data, task_sizes
):
    stats_df = table_statistics(spark, medium_data)

    ((task_count, scan_size),) = task_sizes
    assert task_count > get_shuffle_partitions(spark) and scan_size == "16000"
    assert_matches_sql(stats_df, table_statistics, medium_data)
