"""Streams of landing export files: every line once, also when a batch is replayed."""

from __future__ import annotations

import os

import pytest

from chartwise.plans.exports import merge_and_shard
from chartwise.schema import DEFAULT_HEADER
from chartwise.streaming import chart_runs, jobs


def export(folder, name, countries, ending="\n"):
    """A made-up export: the header, a record per country and a line that is no record."""
    record = "t,n,a,1,0,0,{},2024-01-01,5,False,100,al,2020,0,0.5,1,-5,1,0.1,0,0,0,0,120,4"
    text = [DEFAULT_HEADER, *(record.format(c) for c in countries), "broken"]
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("".join(line + ending for line in text))


@pytest.fixture()
def incoming(workdir):
    folder = os.path.join(workdir, "incoming")
    os.mkdir(folder)
    export(folder, "a.csv", ["US", "IE"])
    export(folder, "b.csv", ["US"], "\r\n")
    return folder


def forget_last_commit(checkpoint):
    """As after a crash between a batch's write and its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_landing_replaces_a_replayed_batch(spark, incoming, workdir):
    table, bad, checkpoint = (f"{workdir}/{x}" for x in ("table", "bad", "checkpoint"))

    def run():
        jobs.start_landing(spark, incoming, table, bad, checkpoint, available_now=True, files_per_batch=1).awaitTermination()

    run()
    forget_last_commit(checkpoint)
    export(incoming, "c.csv", ["DE"])
    run()
    landed = [(r["file_name"], r["line_no"], r["country"]) for r in jobs.read_landed(spark, table).collect()]
    assert sorted(landed) == [("a.csv", 2, "US"), ("a.csv", 3, "IE"), ("b.csv", 2, "US"), ("c.csv", 2, "DE")]
    reasons = [(r["file_name"], r["line_no"], r["value"], r["reason"]) for r in spark.read.parquet(bad).select("file_name", "line_no", "value", "reason").collect()]
    assert sorted(reasons) == [("a.csv", 4, "broken", "few_fields"), ("b.csv", 3, "broken", "few_fields"), ("c.csv", 3, "broken", "few_fields")]


def test_profile_counts_a_replayed_batch_once(spark, incoming, workdir):
    updates, bad, checkpoint = (f"{workdir}/{x}" for x in ("updates", "bad", "checkpoint"))

    def run():
        for query in jobs.start_profile(spark, incoming, updates, bad, checkpoint, available_now=True, state_partitions=2):
            query.awaitTermination()

    run()
    forget_last_commit(f"{checkpoint}/totals")
    run()
    got = {r["country"]: r["n"] for r in jobs.read_profile(spark, updates, with_count=True).collect()}
    assert got == {"US": 2, "IE": 1}
    assert spark.read.parquet(bad).count() == 2


def test_positions_survive_a_replayed_batch(spark, incoming, workdir):
    landed, checkpoint = f"{workdir}/landed", f"{workdir}/checkpoint"

    def run():
        jobs.start_sharded_landing(spark, incoming, landed, checkpoint, available_now=True).awaitTermination()

    run()
    forget_last_commit(checkpoint)
    export(incoming, "c.csv", ["DE"])
    run()
    shards = jobs.current_shards(spark, landed).orderBy("row_index").collect()
    assert [r["row_index"] for r in shards] == list(range(10))
    assert [r["file_name"] for r in shards] == ["a.csv"] * 4 + ["b.csv"] * 3 + ["c.csv"] * 3
    assert [r["shard"] for r in shards] == [1, 1, 2, 2, 3, 3, 4, 4, 4, 4]


def test_ledger_is_read_once_in_a_run(spark, incoming, workdir, monkeypatch):
    landed, checkpoint = f"{workdir}/landed", f"{workdir}/checkpoint"
    looks = []
    found = jobs.path_exists
    monkeypatch.setattr(jobs, "path_exists", lambda *args: looks.append(args) or found(*args))

    def run():
        jobs.start_sharded_landing(spark, incoming, landed, checkpoint, available_now=True, files_per_batch=1).awaitTermination()

    export(incoming, "c.csv", ["DE"])
    run()
    assert len(looks) == 1
    export(incoming, "d.csv", ["FR"])
    forget_last_commit(checkpoint)
    run()
    assert len(looks) == 2
    assert sorted(r["row_index"] for r in jobs.current_shards(spark, landed).collect()) == list(range(13))


def test_damaged_ledger_stops_the_landing(spark, incoming, workdir):
    landed, checkpoint = f"{workdir}/landed", f"{workdir}/checkpoint"
    os.makedirs(f"{landed}/ledger")
    with open(f"{landed}/ledger/part-0.parquet", "wb") as part:
        part.write(b"damaged for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.start_sharded_landing(spark, incoming, landed, checkpoint, available_now=True).awaitTermination()


def test_batch_shards_agree(spark, sf0001):
    assert merge_and_shard(spark, sf0001).select("shard").distinct().count() == 4


def test_runs_grow_join_and_close(spark, workdir):
    incoming, updates, checkpoint = (os.path.join(workdir, x) for x in ("incoming", "updates", "checkpoint"))
    os.mkdir(incoming)

    def arrive(name, entries):
        # Made up for the test: short records with a track, a market and a day.
        text = [DEFAULT_HEADER, 't,"open', *(f"{track},n,a,1,0,0,{market},2024-01-{day}" for track, market, day in entries)]
        with open(os.path.join(incoming, name), "w") as f:
            f.write("\n".join(text))
        chart_runs.start_chart_runs(spark, incoming, updates, checkpoint, available_now=True, state_partitions=2).awaitTermination()
        found = chart_runs.read_chart_runs(spark, updates).collect()
        return sorted((r["market"], r["track_id"], r["first_day"].day, r["last_day"].day, r["n_days"], r["closed"]) for r in found)

    assert arrive("a.csv", [("t", "us", "01"), ("t", " US", "02"), ("t", "US", "04"), ("", "US", "09"), ("t", "US", "99")]) == [
        ("US", "t", 1, 2, 2, True), ("US", "t", 4, 4, 1, False)]
    forget_last_commit(checkpoint)
    # A late line joins two runs, a later chart without the track closes its run, and the empty market counts.
    assert arrive("b.csv", [("t", "US", "03"), ("u", "US", "05"), ("t", "", "04"), ("t", "US", "04")]) == [
        ("", "t", 4, 4, 1, False), ("US", "t", 1, 4, 4, True), ("US", "u", 5, 5, 1, False)]


def test_runs_are_kept_on_disk_and_settings_put_back(spark, incoming, workdir):
    before = {name: spark.conf.get(name, None) for name in [*jobs.DISK_STORE, "spark.sql.shuffle.partitions"]}
    query = chart_runs.start_chart_runs(spark, incoming, f"{workdir}/runs", f"{workdir}/checkpoint", available_now=True, state_partitions=2)
    query.awaitTermination()
    metrics = query.recentProgress[0].stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics)
    assert {name: spark.conf.get(name, None) for name in before} == before
