"""Tests for intermediate result storage and concurrent execution of independent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.session import (
    cached,
    materialize,
    drop_step_tables,
    shared_folder,
    side_by_side,
    step_scope,
)


def make_fake_session(master, conf):
    """Build a stub session that records checkpoint directories, since a test process can have only one real session."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://store/checkpoints"}
    )
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs://store/checkpoints"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master, {})[0])


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cached_unpersists_on_error(spark):
    with pytest.raises(KeyError), cached(spark.range(7)) as df:
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_concurrent_action_error_is_raised_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(divmod, 1, 0)
        submit(lambda: results.append(spark.range(3).count()))
    assert results == [3]


def stored(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_step_scope_drops_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with pytest.raises(KeyError), step_scope(spark):
        with step_scope(spark) as retain:
            first_df = materialize(spark.range(2))
            second_df = materialize(spark.range(3))
            result_df = retain(spark.range(4))
            drop_step_tables(first_df, unscoped_df)
            assert [stored(first_df), stored(second_df)] == [False, True]
        assert [stored(second_df), stored(result_df)] == [False, True]
        raise KeyError
    assert [stored(result_df), stored(unscoped_df)] == [False, True]
