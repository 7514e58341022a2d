"""Tests for scratch directory resolution and error handling in parallel jobs."""

from unittest.mock import Mock

import pytest

from pitchlake.session import run_in_parallel, new_scratch_path, get_shared_dir


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_use_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    first_path, second_path = (new_scratch_path(spark, "load") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/pitchlake/load-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, None))


def test_local_session_sets_default_checkpoint_dir():
    spark = make_mock_session("local[2]", None)
    shared_dir = get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_run_in_parallel_raises_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
