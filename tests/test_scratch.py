from unittest.mock import Mock

import pytest

from martloom.plans.search.reports import weekday_roas
from martloom.sources import scratch
from martloom.sources.files import HadoopFileSystem
from martloom.sources.scratch import shared_folder, staged


def mock_session_without_scratch_dir(master: str, configured_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_dir():
    session = mock_session_without_scratch_dir("yarn", "hdfs:///shared")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="all executors share"):
        shared_folder(mock_session_without_scratch_dir("yarn", None))
    local_session = mock_session_without_scratch_dir("local[2]", None)
    shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_staged_files_are_deleted_on_error(spark):
    with pytest.raises(InterruptedError), staged(spark.range(3)) as staged_df:
        staged_files = staged_df.inputFiles()
        raise InterruptedError
    assert staged_files
    assert not any(map(HadoopFileSystem(spark).exists, staged_files))


def test_read_only_report_does_not_require_shared_folder(spark, data_root, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", Mock(side_effect=RuntimeError))
    assert weekday_roas(spark, str(data_root / "sf0.001")).count() == 7
