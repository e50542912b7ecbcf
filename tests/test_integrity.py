from quadmart.plans.quality.integrity import duplicate_keys
from quadmart.runtime.session import get_shuffle_partitions
from tests.support import assert_matches_sql


def test_duplicate_keys_scales_task_count_instead_of_task_size(
    spark, medium_data, task_sizes
):
    duplicates_df = duplicate_keys(spark, medium_data)

    ((num_tasks, max_partition_bytes),) = task_sizes
    assert num_tasks > get_shuffle_partitions(spark) and max_partition_bytes == "16000"
    assert_matches_sql(duplicates_df, duplicate_keys, medium_data)
