from __future__ import annotations

from unittest.mock import Mock

import pytest

from flightloom.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    run_concurrently,
    get_shared_folder,
    temporary_table,
)
from flightloom.sources.files import Folder


def mock_session(master: str, shared_folder: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = shared_folder
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_shared_folder():
    session = mock_session("yarn", "hdfs:///shared")
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_session(master, None))


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_temporary_table_deletes_only_its_own_files_on_exit(spark):
    materialized_df = materialize(spark.range(3))
    with temporary_table(spark.range(5)) as temp_df:
        assert temp_df.count() == 5
        folder, name = temp_df.inputFiles()[0].rsplit("/", 1)
    assert not Folder(spark, folder).exists(name)
    assert materialized_df.count() == 3


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "quick") == [
        3,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
