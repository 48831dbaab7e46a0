"""Where jobs write: the shared scratch folder named by the session."""

from __future__ import annotations

import pytest

from martwright import workspace


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """A stand-in session exposing only its configuration."""

    def __init__(self, values):
        self.conf = _Conf(values)


def test_shared_folder_comes_from_the_session():
    # The bucket path is made up for the test; nothing is written there.
    session = _Session({"spark.checkpoint.dir": "s3a://bucket/scratch/", "spark.master": "yarn"})
    assert workspace.shared_folder(session) == "s3a://bucket/scratch"
    first, second = workspace.fresh_location(session, "t"), workspace.fresh_location(session, "t")
    assert first != second and first.startswith("s3a://bucket/scratch/martwright/t-")


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(_Session({"spark.master": "yarn"}))


def test_missing_table_is_not_a_table(spark, scratch):
    assert not workspace.table_exists(spark, f"{scratch}/nothing-here")


def test_local_session_without_a_shared_folder_stores_tables(spark, monkeypatch):
    """A real session, with only that one setting hidden."""
    setting = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, *default: default[0] if key == "spark.checkpoint.dir" else setting(self, key, *default))
    folder = workspace.shared_folder(spark)
    assert folder == workspace.shared_folder(spark)
    assert workspace.stored(spark.range(3), "t").count() == 3
