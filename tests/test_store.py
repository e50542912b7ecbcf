import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from quadmart import Store, open_market
from quadmart.runtime.scratch import Scratch, get_shared_folder
from tests.support import row, values


def test_multi_table_commit_is_atomic(spark, target):
    store = Store(spark, target)
    store.commit(replace={"a": spark.range(1), "b": spark.range(1)}, notes={"step": 1})
    failing_df = spark.range(1).select(raise_error("no luck").cast("long").alias("id"))

    with pytest.raises(Exception, match="no luck"):
        store.commit(
            append={"a": spark.range(5, 6)},
            replace={"b": failing_df},
            notes={"step": 2},
        )

    reopened_store = Store(spark, target)
    assert [values(reopened_store.read(name)) for name in "ab"] == [[0], [0]]
    assert reopened_store.notes == {"step": 1}


def test_reader_has_snapshot_isolation(spark, target):
    store = Store(spark, target)
    snapshot_df = store.save("a", spark.range(2))

    store.save("a", spark.range(7, 8))
    store.commit(append={"a": spark.range(8, 9)})

    assert values(snapshot_df) == [0, 1]
    assert values(Store(spark, target).read("a")) == [7, 8]


def test_concurrent_writer_is_rejected(spark, target):
    first_writer = Store(spark, target)
    second_writer = Store(spark, target)
    first_writer.save("a", spark.range(1))

    with pytest.raises(FileExistsError):
        second_writer.save("a", spark.range(5))
    assert values(Store(spark, target).read("a")) == [0]


def test_copied_store_reads_from_new_location(spark, tmp_path):
    Store(spark, tmp_path / "first").save("a", spark.range(3))
    shutil.copytree(tmp_path / "first", tmp_path / "second copy")

    copied_df = Store(spark, tmp_path / "second copy").read("a")

    assert values(copied_df) == [0, 1, 2]
    assert all("second" in file for file in copied_df.inputFiles())


def test_source_remains_readable_when_used_as_target(spark, market_of):
    source = market_of(loans=[row(1)])

    Store(spark, source).save("statistics", spark.range(1))

    assert values(open_market(spark, source)["loans"], "loan_id") == [1]


def test_scratch_uses_shared_storage_and_cleans_up_only_its_own_files(spark):
    with Scratch(spark) as outer:
        with Scratch(spark) as inner:
            (inner_file,) = inner.keep(spark.range(1, numPartitions=1)).inputFiles()
            outer_df = outer.keep(spark.range(2))
        assert get_shared_folder(spark).removeprefix("file:") in inner_file
        assert not Path(inner_file.removeprefix("file://")).exists()
        assert values(outer_df) == [0, 1]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
