from unittest.mock import Mock

import pytest

from trackatlas.sources.files import temporary_folder
from trackatlas.sources.scratch import SHARED_FOLDER_SETTING, get_shared_folder


def _mock_session(master: str, conf: dict) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_uses_configured_shared_folder():
    session = _mock_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
    assert get_shared_folder(session) == "hdfs:///shared"


def test_cluster_session_raises_without_shared_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(_mock_session("yarn", {}))


def test_local_session_falls_back_to_temporary_folder(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = _mock_session("local[2]", {})
    folder = get_shared_folder(session)
    assert folder.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "other").touch()
    with temporary_folder(spark, str(tmp_path), "work") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
    assert [path.name for path in tmp_path.iterdir()] == ["other"]
