"""Test that temporary sessions clean up their checkpoint and shuffle files."""

from functools import partial
from pathlib import Path
from time import monotonic, sleep
from urllib.parse import urlsplit

import pytest

from roofmatch.session import run_together
from roofmatch.storage.scratch import get_shared_folder, stage, temporary_session
from tests.support import Crash


def list_checkpoints(spark):
    return set(Path(urlsplit(get_shared_folder(spark)).path).glob("rdd-*"))


def test_temporary_session_removes_only_its_own_checkpoints(spark):
    existing_df = stage(spark.range(3))
    checkpoints_before = list_checkpoints(spark)
    with pytest.raises(Crash), temporary_session(spark) as session:
        staged_dfs = run_together(
            session, [partial(stage, session.range(n)) for n in (4, 5)]
        )
        assert len(list_checkpoints(spark) - checkpoints_before) == len(staged_dfs)
        raise Crash
    assert list_checkpoints(spark) <= checkpoints_before
    assert existing_df.count() == 3


def test_temporary_session_removes_shuffle_files_after_each_action(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with temporary_session(spark) as session:
        shuffled_df = session.range(100).repartition(3, "id")
        staged_df = stage(shuffled_df)
        deadline = monotonic() + 20
        while list_shuffle_files() - files_before and monotonic() < deadline:
            sleep(0.1)
        assert list_shuffle_files() <= files_before
        assert len(staged_df.collect()) == 100
