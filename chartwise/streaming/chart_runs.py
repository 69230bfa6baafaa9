"""Chart runs kept up to date while export files land.

State holds, for every market and track, the days on which the track charted: at most one
number per calendar day, whatever the number of lines.  A late line therefore extends, joins or adds
runs like any other, and a repeated line changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartwise.functions.records import split_raw, unquote
from chartwise.functions.text import drop_final_cr
from chartwise.operators.frames import freeze
from chartwise.operators.joins import sized_broadcast
from chartwise.plans.charts import counted_days
from chartwise.schema import COUNTRY_FIELD, DATE_FIELD
from chartwise.streaming.jobs import DISK_STORE, FILES_PER_BATCH, line_stream, state_settings, trigger


def runs_of(days: Column) -> Column:
    """The unbroken runs (first, last) of a sorted array of different day numbers."""
    firsts = F.filter(days, lambda day, i: ~F.get(days, i - 1).eqNullSafe(day - 1))
    lasts = F.filter(days, lambda day, i: ~F.get(days, i + 1).eqNullSafe(day + 1))
    return F.arrays_zip(firsts.alias("first"), lasts.alias("last"))


def chart_entries(lines: DataFrame) -> DataFrame:
    """track_id, country and snapshot_date of every line, NULL where it does not parse or ends before them.

    Only these three of a line's fields are unquoted."""
    raw = lines.select(split_raw(drop_final_cr(F.col("value")))["raw"].alias("raw"))
    wanted = {"track_id": 0, "country": COUNTRY_FIELD, "snapshot_date": DATE_FIELD}
    return freeze(raw.select(*[unquote(F.get("raw", F.lit(i))).alias(name) for name, i in wanted.items()]), wanted)


def start_chart_runs(spark: SparkSession, incoming: str, updates: str, checkpoint: str, available_now: bool = False,
                     state_partitions: int | None = None, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Follow every track's runs on every market's chart as files land in `incoming`.

    Each batch writes all runs of the tracks that it changed to updates/batch_id=<n>; a batch that runs
    again after a failure replaces its own part.  Lines that do not parse or name no track,
    market field or day are left out.  state_partitions is as for profiles."""
    entries = chart_entries(line_stream(spark, incoming, files_per_batch))
    charted = counted_days(entries).groupBy("market", "track_id").agg(F.collect_set(F.unix_date("day")).alias("days"))

    def write_runs(changed: DataFrame, batch_id: int) -> None:
        days = changed.select("market", "track_id", F.array_sort("days").alias("days"))
        days.select("market", "track_id", runs_of(F.col("days")).alias("runs")).write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    with state_settings(spark, state_partitions, DISK_STORE):
        writer = charted.writeStream.outputMode("update").foreachBatch(write_runs).option("checkpointLocation", checkpoint)
        return trigger(writer, available_now).start()


def read_chart_runs(spark: SparkSession, updates: str) -> DataFrame:
    """All runs so far.  A run is closed once its market has a chart of a later day: the track stayed away."""
    latest = spark.read.parquet(updates).groupBy("market", "track_id").agg(F.max_by("runs", "batch_id").alias("runs"))
    newest = latest.groupBy("market").agg(F.max(F.element_at("runs", -1)["last"]).alias("newest"))
    return latest.select("market", "track_id", F.inline("runs")).join(sized_broadcast(newest), "market").select(
        "market", "track_id", F.date_from_unix_date("first").alias("first_day"), F.date_from_unix_date("last").alias("last_day"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("n_days"), (F.col("last") < F.col("newest")).alias("closed"),
    )
