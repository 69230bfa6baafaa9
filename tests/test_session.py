"""Work tables of a run can be removed, and only those."""

from __future__ import annotations

from chartwise import session


def test_only_this_runs_tables_are_removed(spark, monkeypatch):
    kept = session.materialize(spark.range(3), "kept")
    monkeypatch.setattr(session, "_RUN", "run-of-this-test")
    path = session.fresh_folder(spark, "x")
    assert "/run-of-this-test/x-" in path and session.materialize(spark.range(2), "gone").count() == 2
    session.remove_work_tables(spark)
    assert not session.path_exists(spark, path.rsplit("/", 1)[0])
    session.remove_work_tables(spark)
    assert kept.count() == 3
