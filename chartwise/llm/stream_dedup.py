"""Exact deduplication as a stateful stream that never forgets a text.

Documents are landed once with a digest of their normalised text.  A Structured
Streaming query then keeps, for every digest, the identifier and place of the
first document and the number of copies.  Its state has no expiry and lives on
disk (RocksDB), so it may outgrow memory and survives a restart.  Equal digests
count as equal texts only after the full bytes have been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.tables import read_table
from chartwise.operators.joins import sized_broadcast
from chartwise.session import fresh_folder, materialize, path_exists

# Keyed state on local disk with a changelog in the checkpoint folder; its memory is
# shared by all partitions of an executor.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Many small stores would otherwise each reserve megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty.
    Single spaces, nearly all of the runs, are left as they are."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _place() -> Column:
    """Sorts copies of a text: by delivery, then identifier (null last), then row."""
    return F.struct("_delivery", F.col("_id").isNull().alias("none"), "_id", "_at")


def stream_digests(landed: DataFrame, memory: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the landed documents through keyed state: (_digest, first, copies).

    first is the copy that stays.  Partial results are formed before the shuffle, so a text
    with very many copies costs each task one row.  Every micro-batch writes the
    digests that it changed, and the last row of a digest is its state.  A later call with
    the same memory goes on from there and reads only what has landed since."""
    spark = landed.sparkSession
    held = (
        spark.readStream.schema(landed.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{memory}/landed/*")
        .select("_digest", _place().alias("place"))
        .groupBy("_digest")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    )

    def write_changes(changed: DataFrame, batch: int) -> None:
        # A batch that runs again after a failure replaces its own folder.
        changed.withColumn("in_batch", F.lit(batch)).write.mode("overwrite").parquet(f"{memory}/changes/batch-{batch}")

    with _settings(spark, STATE_SETTINGS):
        query = (
            held.writeStream.outputMode("update")
            .option("checkpointLocation", f"{memory}/state")
            .trigger(availableNow=True)
            .foreachBatch(write_changes)
            .start()
        )
        query.awaitTermination()
    # An empty first part gives the table its columns when no batch ran.
    none = spark.createDataFrame([], held.schema).withColumn("in_batch", F.lit(0))
    none.write.mode("overwrite").parquet(f"{memory}/changes/batch-none")
    written = spark.read.schema(none.schema).parquet(f"{memory}/changes/batch-*")
    latest = written.groupBy("_digest").agg(F.max_by(F.struct("first", "copies"), "in_batch").alias("state"))
    return latest.select("_digest", "state.first", "state.copies")


def _collisions(landed: DataFrame, held: DataFrame, text: Column) -> DataFrame:
    """Digests whose texts differ, found by comparing full bytes wherever digests meet.

    Texts that occur once are not moved.  The smallest and the largest text of a digest
    are equal exactly if all are, which needs one row per task and digest however many
    copies there are."""
    repeated = sized_broadcast(held.filter("copies > 1").select("_digest"))
    differ = (
        landed.join(repeated, "_digest", "left_semi")
        .groupBy("_digest").agg(F.min(text).alias("low"), F.max(text).alias("high"))
        .filter("low != high").select("_digest")
    )
    return materialize(differ, "digest-collisions")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000,
                memory: str | None = None, delivery: str = "") -> DataFrame:
    """One row per document: row (all its columns), keep_id, group_size, kept, digest.

    Texts are equal when they are identical after each run of white space became one
    space; a null text is an empty one, and all empty texts are equal.  The document
    with the smallest identifier stays; of repeated rows with that identifier, one
    stays.  A document without identifier stays only if no copy has one.

    With a memory folder, documents are also compared with those of all earlier deliveries,
    whose columns must be the same.  What stayed then stays: a copy in a later delivery goes,
    and keep_id names the earlier document.  Delivery names must sort in order of arrival.  A
    call that failed can be repeated under its name; its documents are not counted twice."""
    spark = docs.sparkSession
    memory = (memory or fresh_folder(spark, "text-memory")).rstrip("/")
    folder = f"{memory}/landed/delivery-{delivery}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("_id"))
        rows = rows.withColumn("_digest", digest(normalised(F.col("row")[text_col])))
        rows = rows.withColumns({"_delivery": F.lit(delivery), "_at": F.monotonically_increasing_id()})
        rows.write.mode("overwrite").parquet(folder)
    landed = spark.read.parquet(folder)
    everything = spark.read.schema(landed.schema).parquet(f"{memory}/landed/*")
    text = normalised(F.col("row")[text_col])
    # Written first, so that Spark can split the copies of one text over several tasks.
    held = materialize(stream_digests(landed, memory, files_per_batch), "text-groups")
    differ = _collisions(everything, held, text)

    def marked(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
        return rows.join(groups, keys).select(
            "row",
            F.col("first._id").alias("keep_id"),
            F.col("copies").alias("group_size"),
            ((F.col("_at") == F.col("first._at")) & (F.col("_delivery") == F.col("first._delivery"))).alias("kept"),
            F.col("_digest").alias("digest"),
        )

    if differ.isEmpty():
        return marked(landed, held, ["_digest"])
    # Texts that only share a digest are grouped by the text itself.
    apart = everything.join(differ, "_digest", "left_semi").withColumn("_text", text)
    groups = apart.groupBy("_digest", "_text").agg(F.min(_place()).alias("first"), F.count("*").alias("copies"))
    own = landed.join(differ, "_digest", "left_semi").withColumn("_text", text)
    return marked(landed, held.join(differ, "_digest", "left_anti"), ["_digest"]).unionByName(
        marked(own, groups, ["_digest", "_text"])
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", memory: str | None = None,
                delivery: str = "") -> DataFrame:
    """The documents that stay, with all their columns."""
    return mark_copies(docs, id_col, text_col, memory=memory, delivery=delivery).filter("kept").select("row.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_copies(docs).select(
        "row.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


# --- reference SQL (DuckDB) --------------------------------------------------

DOCUMENT_COPIES_SQL = (
    "WITH n AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS t FROM documents) "
    "SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, "
    "doc_id = min(doc_id) OVER same AS kept, sha256(t) AS text_sha256 FROM n WINDOW same AS (PARTITION BY t)"
)
