"""Structured Streaming jobs over a folder that export files land in.

Each file arrives whole (written elsewhere, then moved in).  Every job keeps
a checkpoint folder, so a stopped job restarts where it left off: the file
source's log lists the files already taken, and each sink below is
exactly-once:

* landing (`start_landing`) writes every micro-batch to its own
  batch_id=<n> folder with overwrite, so a replayed batch replaces itself;
* profiles (`start_profile`) keep per-key totals in Spark's state store
  (update mode) and write each batch's changed keys to their own folder;
  the current result is the newest row per key;
* quarantines of bad lines use the parquet file sink, which commits each
  batch once through its own log.

No watermark is set: a late record updates its own day's group and nothing
is dropped.  State holds one row per key, e.g. per (country, day) pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartwise.functions.text import drop_final_cr
from chartwise.operators.lines import bad_lines, classify_lines, good_lines
from chartwise.schema import DEFAULT_HEADER, MEASURES
from chartwise.session import path_exists
from chartwise.sources.text_files import number_lines, number_rows

# Files taken into one micro-batch at most; every start function takes another number.
FILES_PER_BATCH = 1000

LANDED_COLUMNS = (
    "file_name", "line_no", "track_id", "name", "artists", "country", "snapshot_date",
    "duration_ms", "energy", "loudness", "speechiness", "tempo",
)


def line_stream(spark: SparkSession, incoming: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming text lines of the files landing in `incoming`, oldest first."""
    return (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .load(incoming)
        .select(drop_final_cr(F.col("value")).alias("value"), "_metadata")
    )


def trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# For state with very many keys: RocksDB keeps it on disk, and each batch saves only what it changed.
# Spark's default store holds all keys in memory and writes them all out again every few batches.
DISK_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_settings(spark: SparkSession, state_partitions: int | None, store: dict[str, str] | None = None) -> Iterator[None]:
    """A streaming query copies the session's settings when it starts, so its state store and the
    number of its state partitions are set only around start() and then put back.  A query that
    restarts keeps the store and the number recorded in its checkpoint."""
    wanted = dict(store or {})
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_landing(spark: SparkSession, incoming: str, table: str, quarantine: str,
                  checkpoint: str, header: str = DEFAULT_HEADER,
                  available_now: bool = False, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Land good lines as typed rows in `table`; bad lines, with file and line
    number, in `quarantine`.  Both are folders of batch_id=<n> parts."""

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        classified = number_rows(batch, [c for c in batch.columns if c != "_metadata"], "line_no")
        good = good_lines(classified).select(
            "file_name", "line_no", "track_id", "name", "artists", "country", "snapshot_date",
            *[F.col(m).alias(c) for m, c in zip(MEASURES, LANDED_COLUMNS[7:])],
        )
        good.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        bad_lines(classified).select("file_name", "line_no", "value", "reason").write.mode(
            "overwrite"
        ).parquet(f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    # Lines are parsed in the stream, once for the good and the bad ones.
    writer = classify_lines(line_stream(spark, incoming, files_per_batch), header).writeStream.foreachBatch(land).option(
        "checkpointLocation", checkpoint
    )
    return trigger(writer, available_now).start()


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*LANDED_COLUMNS)


def start_profile(spark: SparkSession, incoming: str, updates: str, quarantine: str | None,
                  checkpoint: str, keys=("country",), header: str = DEFAULT_HEADER,
                  available_now: bool = False, state_partitions: int | None = None,
                  files_per_batch: int = FILES_PER_BATCH) -> list[StreamingQuery]:
    """Keep five-measure totals per key up to date as files land.

    Returns the running queries: the totals (update mode; each batch's changed
    keys go to updates/batch_id=<n>) and, if asked, the bad-line quarantine.

    state_partitions sets the number of state-store partitions when the query
    first starts (default: the session's shuffle partitions); a restart keeps the
    number recorded in its checkpoint.  State holds one small row per key, so a few
    partitions serve many thousands of keys."""
    lines = line_stream(spark, incoming, files_per_batch).select("value", F.col("_metadata.file_name").alias("file_name"))
    classified = classify_lines(lines, header)
    totals = good_lines(classified).groupBy(*keys).agg(
        *[F.sum(m).alias(f"{m}_sum") for m in MEASURES], F.count(F.lit(1)).alias("n")
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{updates}/batch_id={batch_id}"
        )

    with state_settings(spark, state_partitions):
        queries = [
            trigger(
                totals.writeStream.outputMode("update")
                .foreachBatch(write_updates)
                .option("checkpointLocation", f"{checkpoint}/totals"),
                available_now,
            ).start()
        ]
    if quarantine is not None:
        queries.append(
            trigger(
                bad_lines(classified).select("file_name", "value", "reason").writeStream
                .format("parquet")
                .option("path", quarantine)
                .option("checkpointLocation", f"{checkpoint}/quarantine")
                .outputMode("append"),
                available_now,
            ).start()
        )
    return queries


def read_profile(spark: SparkSession, updates: str, keys=("country",), with_count: bool = False) -> DataFrame:
    """Current means per key: the newest totals row of each key."""
    rows = spark.read.parquet(updates)
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[f"{m}_sum" for m in MEASURES], "n"), F.col("batch_id")).alias("t")
    )
    cols = [*keys, *[(F.col(f"t.{m}_sum") / F.col("t.n")).alias(f"avg_{m}") for m in MEASURES]]
    if with_count:
        cols.append(F.col("t.n").alias("n"))
    return latest.select(*cols)


def start_sharded_landing(spark: SparkSession, incoming: str, landed: str, checkpoint: str,
                          available_now: bool = False, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Land lines with a permanent global row index while files arrive.

    Each micro-batch numbers its own lines in (file_name, line_no) order and
    continues from the lines landed by earlier batches, which a small ledger
    (one row per batch: batch_id, offset, n) records.  A replayed batch finds
    its ledger row and reuses the same offset, so indexes never shift and no
    line is counted twice.  Lines go to landed/lines/batch_id=<n>."""
    from chartwise.operators.ordering import with_row_index

    ledger_path = f"{landed}/ledger"
    # Where the batch after the last one starts, once this run has landed a batch.
    next_offset: dict[int, int] = {}

    def recorded(batch_id: int) -> tuple[int, bool]:
        """The batch's offset by the ledger, and whether it has a row there."""
        if not path_exists(spark, ledger_path):
            return 0, False
        ledger = spark.read.parquet(ledger_path)
        mine = ledger.filter(F.col("batch_id") == batch_id).first()
        if mine:
            return int(mine["offset"]), True
        earlier = ledger.filter(F.col("batch_id") < batch_id).agg(F.coalesce(F.sum("n"), F.lit(0)))
        return int(earlier.first()[0]), False

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = number_lines(batch)
        # Only the first batch of a run can be a replayed one.
        offset, is_recorded = (next_offset[batch_id], False) if batch_id in next_offset else recorded(batch_id)
        indexed, n = with_row_index(lines)
        indexed.select(
            (F.col("row_index") + F.lit(offset)).alias("row_index"), "file_name", "line_no", "value"
        ).write.mode("overwrite").parquet(f"{landed}/lines/batch_id={batch_id}")
        if not is_recorded:
            entry = {"batch_id": batch_id, "offset": offset, "n": n}
            spark.range(0, 1, 1, 1).select(*[F.lit(v).cast("long").alias(k) for k, v in entry.items()]).write.mode(
                "append"
            ).parquet(ledger_path)
        next_offset.clear()
        next_offset[batch_id + 1] = offset + n
        batch.unpersist()

    writer = line_stream(spark, incoming, files_per_batch).writeStream.foreachBatch(land).option(
        "checkpointLocation", checkpoint
    )
    return trigger(writer, available_now).start()


def current_shards(spark: SparkSession, landed: str, n: int = 4) -> DataFrame:
    """The lines landed so far, cut into n consecutive shards of the current
    total (remainder in the last shard).  Boundaries move as lines arrive;
    each line's row_index does not."""
    from chartwise.operators.sharding import assign_shards

    ledger = spark.read.parquet(f"{landed}/ledger")
    total = int(ledger.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    lines = spark.read.parquet(f"{landed}/lines").select("row_index", "file_name", "line_no", "value")
    return assign_shards(lines, total, n, "last").select("shard", "row_index", "file_name", "line_no", "value")
