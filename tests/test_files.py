"""Tests for filesystem operations and the storage location of intermediate results."""

from unittest.mock import Mock

import pytest

from candleflow import files
from candleflow.workspace import materialize, shared_root


def test_list_folder_returns_exact_entry_names(spark, tmp_path):
    assert (
        files.list_folder(spark, str(tmp_path))
        == files.list_folder(spark, f"{tmp_path}/absent")
        == []
    )
    names = sorted(["_hidden", "a, b", "symbol=%41", "two\nlines", "ZË "])
    for name in names:
        (tmp_path / name).mkdir()
    assert files.list_folder(spark, str(tmp_path)) == names


def test_move_fails_when_target_directory_exists(spark, tmp_path):
    for name in ("source", "target"):
        (tmp_path / name).mkdir()
    with pytest.raises(OSError, match="cannot move"):
        files.move(spark, f"{tmp_path}/source", f"{tmp_path}/target")


def test_staged_write_backs_up_existing_target(spark, tmp_path):
    (tmp_path / "table").write_text("someone else's")
    with files.staged(spark, f"{tmp_path}/table/") as staging_path:
        files.make_folder(spark, staging_path)
    assert (tmp_path / "table").is_dir()
    (backup_path,) = (tmp_path / files.REPLACED).iterdir()
    assert backup_path.read_text() == "someone else's"


def test_materialize_writes_to_checkpoint_directory(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_shared_root_requires_checkpoint_directory_on_cluster():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)
