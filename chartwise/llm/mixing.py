"""Mix sources to target weights: capped water-filling and seeded repetitions.

Everything is DataFrame work: one row per source decides the targets, and the
repetitions follow from running totals over a seeded order of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.tables import read_table, unused_prefix
from chartwise.operators.joins import sized_broadcast
from chartwise.session import materialize

# A word is a run of anything but blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"
# The seeded order of a source's documents is cut into this many runs, so that no
# task sorts a whole source.
ORDER_RUNS = 4096


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(weights: list[float]) -> Column:
    """Weights dealt in turn to the sources in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Water-filling over (source, source_size, weight): adds `target`.

    The mix takes share x all sizes.  Each source gets its weight's part of it, but
    no more than max_epochs x its size; what is above goes to the others by weight
    until none is above.  The sources that end at their cap are those with the
    lowest cap for their weight, so one pass in that order finds the level at which
    the rest settle.  One row per source: the table is as small as the list of
    sources, whatever their sizes."""
    order = [F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("_cap", F.lit(float(max_epochs)) * F.col("source_size"))
        .withColumn("_all", F.lit(float(share)) * F.sum("source_size").over(everyone))
        .withColumn("_left", F.col("_all") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("weight").over(onward))
        .withColumn("_open", F.col("_cap") > F.col("_level") * F.col("weight"))
        # The first source that stays below its cap sets the level for all that follow.
        .withColumn("_place", F.row_number().over(Window.orderBy(*order)))
        .withColumn("_level", F.min(F.when(F.col("_open"), F.struct("_place", "_level"))).over(everyone)["_level"])
        .withColumn("target", F.when(F.col("_open"), F.col("_level") * F.col("weight")).otherwise(F.col("_cap")))
        .drop("_cap", "_all", "_left", "_level", "_open", "_place")
    )


def seeded_place(seed: int, id_col: str = "doc_id") -> Column:
    """A document's place in its source's seeded order, a number of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)


def take_words(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How much the mix takes of each document: adds source_size, target, times and part.

    sizes has doc_id, source and size.  A source is taken as often as its target
    holds it whole (times); the rest is met by one more repetition of documents in a
    seeded order, the last of them in part, so each source meets its target to the word.
    part counts the words of that repetition.  The order is cut into runs whose totals
    are added up first: a source with a third of all rows is spread over thousands of
    small groups."""
    whole = F.floor(F.col("target") / F.col("source_size"))
    targets = targets.select(
        F.col("source").alias("_name"), "source_size", "target",
        F.when(F.col("source_size") > 0, whole).otherwise(0).cast("long").alias("times"),
    ).withColumn("_rest", F.round("target").cast("long") - F.col("times") * F.col("source_size"))
    keyed = sizes.withColumn("_draw", seeded_place(seed)).withColumn(
        "_run", F.shiftright("_draw", 63 - ORDER_RUNS.bit_length() + 1)
    )
    runs = keyed.groupBy("source", "_run").agg(F.sum("size").alias("_total"))
    earlier = Window.partitionBy("source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("source").alias("_source"), F.col("_run").alias("_of"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"),
    )
    runs = runs.join(sized_broadcast(targets), F.col("_source").eqNullSafe(F.col("_name")))
    inside = (
        Window.partitionBy("source", "_run").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("_before") + F.coalesce(F.col("_inside"), F.lit(0))
    return (
        keyed.withColumn("_inside", F.sum("size").over(inside))
        .join(runs, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_run") == F.col("_of")))
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - start)))
        .select(*sizes.columns, "source_size", "target", "times", "part")
    )


def mix_sizes(sizes: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """Mix documents given as (doc_id, source, size).

    A null source is a source of its own; documents of size 0 are taken 0 times;
    repeated rows are documents of their own; an empty table gives an empty mix."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", cycled_weights(weights))
    return take_words(sizes, fill_targets(sources, share, max_epochs), seed).withColumn(
        "taken", F.col("times") * F.col("size") + F.col("part")
    )


def repeat_documents(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """The mix itself: documents with all their columns, repeated as the mix takes them.

    Whole repetitions are whole rows.  In each source one document may be repeated in
    part; its text then ends after the words taken.  A source that is taken less than
    once has no whole copy of that document, so there it comes whole or not at all,
    whichever is nearer the target.  Per source, the place of that document in the seeded
    order tells which others come once more, so the texts stay where they are.  Documents
    without words are left out; rows that repeat the document taken in part are treated
    like it."""
    place = seeded_place(seed)
    mix = mix_sizes(docs.select("doc_id", "source", n_words().alias("size")), weights, share, max_epochs, seed)
    spots = mix.groupBy("source", place.alias("place"), "doc_id").agg(
        F.max("times").alias("times"), F.max("part").alias("part"), (2 * F.sum("part") >= F.sum("size")).alias("mostly")
    )
    last = F.max(F.when(F.col("part") > 0, F.struct("place", "doc_id", "part", "mostly")))
    own = unused_prefix(docs)
    ends = spots.groupBy(F.col("source").alias(f"{own}source")).agg(F.max("times").alias(f"{own}times"), last.alias(f"{own}last"))
    ends = materialize(ends, "mix-ends")
    end, whole_times = F.col(f"{own}last"), F.col(f"{own}times")
    is_last = (place == end["place"]) & F.col("doc_id").eqNullSafe(end["doc_id"])
    in_part = is_last & (whole_times > 0)
    once_more = (place <= end["place"]) & (~is_last | (end["mostly"] & (whole_times == 0)))
    times = whole_times + F.when(once_more, 1).otherwise(0)
    first_words = F.expr(
        rf"regexp_extract(text, concat('^(?:[\\x20\\x09-\\x0D]*+[^\\x20\\x09-\\x0D]++){{', {own}last.part, '}}+'), 0)"
    )
    texts = F.concat(F.array_repeat("text", times.cast("int")), F.when(in_part, F.array(first_words)).otherwise(F.array()))
    found = docs.filter(n_words() > 0).join(sized_broadcast(ends), F.col("source").eqNullSafe(F.col(f"{own}source")))
    return found.withColumn(f"{own}texts", texts).withColumn("text", F.explode(f"{own}texts")).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix that holds one and a half times all
    words, sources weighted 3, 1, 2 in turn and none repeated more than twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", n_words().alias("size"))
    return mix_sizes(docs, [3.0, 1.0, 2.0], share=1.5, max_epochs=2.0).drop("source", "times", "part")
