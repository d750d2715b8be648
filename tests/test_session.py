"""The checkpoint folder: taken from the session, made once per context only in local mode."""

import pytest

from grantscope import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master, value=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    s = _Session("yarn", "hdfs:///shared/checkpoints/")
    assert session.checkpoint_root(s) == "hdfs:///shared/checkpoints"
    assert s.sparkContext.dir == "hdfs:///shared/checkpoints/"


def test_local_mode_without_setting_makes_one_folder():
    s = _Session("local[2]")
    first = session.checkpoint_root(s)
    assert first == session.checkpoint_root(s)
    assert session.scratch_path(s, "job") != session.scratch_path(s, "job")


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session("yarn"))
