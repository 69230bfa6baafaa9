"""What belongs to a track: the song behind its track_ids, and its attributes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.operators.aggregates import most_frequent_texts
from chartwise.operators.components import connected_components
from chartwise.plans.charts import DAY_SQL, chart_day
from chartwise.session import materialize
from chartwise.sources.tables import load_table

# Titles match if at most one character in this many differs.
CHARS_PER_EDIT = 10
# Lengths of the pieces that titles are looked up by: the longer title's length decides.
# Two titles that match have an unchanged piece of the shorter one in common.
SHORT_PIECE, LONG_PIECE, LONG_TITLE = 4, 6, 20

ATTRIBUTES = ("name", "artists", "popularity", "is_explicit", "album_name", "album_release_date")


# --- one song under several track_ids ----------------------------------------

def song_title(name: Column) -> Column:
    """The name in lower case, without bracketed parts, blanks and control characters."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), r"\([^)]*+\)", ""), r"[\x00-\x20]+", "")


def _pieces(size: int, step: int) -> Column:
    """(size, piece, at): the title's pieces of a size, from every step-th position on."""
    starts = F.sequence(F.lit(1), F.length("title") - size + 1, F.lit(step))
    return F.transform(starts, lambda at: F.struct(
        F.lit(size).alias("size"), F.substr("title", at, F.lit(size)).alias("piece"), at.alias("at")))


def similar_titles(titles: DataFrame) -> DataFrame:
    """Pairs (artist, title, other) of different titles of one artist that hold the same
    digits in the same order and differ in at most a tenth of the longer one's characters.

    With d edits, one of the first d + 1 pieces into which the shorter title is cut stands
    unchanged in the longer one, at most d places away.  Only titles that share such a
    piece are compared, so an artist's titles are never all paired."""
    long_enough = titles.filter(F.length("title") >= CHARS_PER_EDIT - 1).withColumn("digits", F.regexp_replace("title", "[^0-9]", ""))
    length, none = F.length("title"), F.array().cast("array<struct<size:int,piece:string,at:int>>")
    cut = F.concat(
        F.when(length < LONG_TITLE, _pieces(SHORT_PIECE, SHORT_PIECE)).otherwise(none),
        F.when(length >= LONG_TITLE * (CHARS_PER_EDIT - 1) // CHARS_PER_EDIT, _pieces(LONG_PIECE, LONG_PIECE)).otherwise(none),
    )
    every = F.when(length < CHARS_PER_EDIT, none).when(length < LONG_TITLE, _pieces(SHORT_PIECE, 1)).otherwise(_pieces(LONG_PIECE, 1))
    shorter = long_enough.select("artist", "digits", F.col("title").alias("other"), F.inline(cut)).withColumnRenamed("at", "other_at")
    longer = long_enough.select("artist", "digits", "title", F.inline(every))
    edits = F.floor(F.length("title") / CHARS_PER_EDIT).cast("int")
    near = (
        (F.length("other") <= F.length("title")) & (F.length("title") - F.length("other") <= edits)
        & (F.abs(F.col("at") - F.col("other_at")) <= edits) & (F.col("title") != F.col("other"))
    )
    pairs = longer.join(shorter, ["artist", "digits", "size", "piece"]).filter(near).select("artist", "title", "other").distinct()
    distance = F.expr(f"levenshtein(title, other, cast(length(title) div {CHARS_PER_EDIT} as int))")
    return pairs.filter(distance >= 0)


def songs(tracks: DataFrame) -> DataFrame:
    """(track_id, song_id, n_tracks) for tracks with track_id, name and artists.

    Tracks that share an artist and have similar titles are one song, also over a chain
    of others; song_id is its smallest track_id.  An artist's tracks of one title are
    linked to the smallest of them, and titles are compared once."""
    artist = F.explode(F.filter(F.split(F.lower("artists"), ", "), lambda name: name != ""))
    by_artist = tracks.select("track_id", song_title(F.col("name")).alias("title"), artist.alias("artist")).filter("title != ''").distinct()
    by_artist = materialize(by_artist, "artist-titles")
    titles = materialize(by_artist.groupBy("artist", "title").agg(F.min("track_id").alias("first_id")), "titles")
    same = by_artist.join(titles, ["artist", "title"]).select(F.col("first_id").alias("a"), F.col("track_id").alias("b"))
    other = titles.select("artist", F.col("title").alias("other"), F.col("first_id").alias("b"))
    similar = similar_titles(titles.select("artist", "title")).join(titles, ["artist", "title"]).join(other, ["artist", "other"])
    links = same.unionByName(similar.select(F.col("first_id").alias("a"), "b")).filter("a != b").distinct()
    roots = connected_components(links).withColumnRenamed("node", "track_id")
    placed = materialize(tracks.select("track_id").join(roots, "track_id", "left").select(
        "track_id", F.coalesce("root", "track_id").alias("song_id")), "songs")
    return placed.join(placed.groupBy("song_id").agg(F.count(F.lit(1)).alias("n_tracks")), "song_id").select("track_id", "song_id", "n_tracks")


def track_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song of every track_id, so that re-releases and respelled titles count together.

    A track's name and artists are its records' most frequent ones."""
    rows = load_table(spark, tables_dir, "chart_rows").filter((F.col("track_id") != "") & (F.lower("track_id") != "track_id"))
    texts = most_frequent_texts(rows, ["track_id"], ["name", "artists"])
    pick = lambda c: F.max(F.when(F.col("attribute") == c, F.col("value"))).alias(c)
    named = texts.groupBy("track_id").agg(pick("name"), pick("artists"))
    return songs(rows.select("track_id").distinct().join(named, "track_id", "left"))


# --- attributes over time ----------------------------------------------------

def attribute_periods(values: DataFrame) -> DataFrame:
    """(track_id, attribute, valid_from, valid_to, value) from values by day: a period
    starts where the value differs from the last one before it and ends the day before the
    next; the latest has no end."""
    days = Window.partitionBy("track_id", "attribute").orderBy("day")
    changed = values.withColumn("before", F.lag("value").over(days)).filter("before is null or before != value")
    return changed.select(
        "track_id", "attribute", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(days), 1).alias("valid_to"), "value"
    )


def track_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of validity of each track's text attributes.

    A day's value is the most frequent one of the day's records in all markets."""
    rows = load_table(spark, tables_dir, "chart_rows").filter(F.col("track_id") != "").withColumn("day", chart_day())
    return attribute_periods(most_frequent_texts(rows.filter("day is not null"), ["track_id", "day"], ATTRIBUTES))


def run_track_attribute_history(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the periods, one folder per attribute, replacing earlier output."""
    history = track_attribute_history(spark, tables_dir)
    history.write.mode("overwrite").partitionBy("attribute").parquet(out_dir)
    return spark.read.parquet(out_dir)


def attributes_on_day(history: DataFrame, entries: DataFrame, attributes=ATTRIBUTES) -> DataFrame:
    """entries (track_id and day, a date, among their columns) with each attribute's value
    on that day; null before its first.

    The periods of a track that all have one day in common are brought side by side first,
    so each entry is joined once, whatever the number of attributes."""
    periods = history.filter(F.col("attribute").isin(list(attributes))).groupBy("track_id").agg(
        F.collect_list(F.struct("attribute", "valid_from", "valid_to", "value")).alias("_periods")
    )

    def on_day(attribute: str) -> Column:
        valid = lambda p: (p["attribute"] == attribute) & (p["valid_from"] <= F.col("day")) & (F.coalesce(p["valid_to"], F.col("day")) >= F.col("day"))
        return F.get(F.filter("_periods", valid), F.lit(0))["value"].alias(attribute)

    kept = [c for c in entries.columns if c not in attributes]
    return entries.join(periods, "track_id", "left").select(*kept, *map(on_day, attributes))


# --- reference SQL (DuckDB) --------------------------------------------------

TRACK_ATTRIBUTE_HISTORY_SQL = (
    f"WITH r AS (SELECT *, {DAY_SQL} AS day FROM chart_rows WHERE track_id <> ''), "
    "v AS (" + " UNION ALL ".join(
        f"SELECT track_id, '{a}' AS attribute, day, {a} AS value FROM r WHERE day IS NOT NULL AND {a} IS NOT NULL" for a in ATTRIBUTES
    ) + "), "
    "b AS (SELECT track_id, attribute, day, value FROM v GROUP BY track_id, attribute, day, value "
    "QUALIFY row_number() OVER (PARTITION BY track_id, attribute, day ORDER BY count(*) DESC, value) = 1), "
    "p AS (SELECT * FROM b QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY track_id, attribute ORDER BY day)) "
    "SELECT track_id, attribute, day AS valid_from, "
    "lead(day) OVER (PARTITION BY track_id, attribute ORDER BY day) - 1 AS valid_to, value FROM p"
)
