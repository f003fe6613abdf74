"""Where jobs keep their files when the session names no shared folder."""

from __future__ import annotations

import pytest

from ripplet.session import run_dir, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, registered=None):
        self.master = master
        self.registered = registered

    def getCheckpointDir(self):
        return self.registered

    def setCheckpointDir(self, path):
        self.registered = f"file:{path}/app-1"


class _Session:
    def __init__(self, conf_value, master, registered=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, registered)


def test_setting_wins():
    assert shared_dir(_Session("hdfs://nn/ckpt/", "yarn")) == "hdfs://nn/ckpt"


def test_registered_folder_is_used():
    assert shared_dir(_Session(None, "yarn", "s3a://bucket/ckpt/app")) == "s3a://bucket/ckpt/app"


def test_local_session_gets_its_own_folder():
    session = _Session(None, "local[2]")
    first = shared_dir(session)
    assert first.startswith("file:") and shared_dir(session) == first
    assert run_dir(session, "job").startswith(first + "/ripplet/job/")


def test_cluster_without_shared_folder_fails():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(None, "yarn"))
