"""Mix sources of documents to target weights by systematic sampling.

Each source gets a share of all words by its weight.  Within a source every
document is expected ``target / size`` times.  The running sum of these copies,
plus one random offset per source, crosses an integer for each copy taken.
Documents run in order of size, so the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SLICES = 64  # equal-sized documents of one source spread over so many tasks


def count_words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    # One mark per word: a list of all words would take many times the memory of a long text.
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "w"), " \t\n\v\f\r", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source its ``source_size`` and ``target``, from one row per source with its size.

    Sources by code point, null last, take the weights in turn.  A target is
    at most ``most`` times the source; what is above is shared among the others
    by weight.  So each target is the lesser of that bound and weight times one
    common level, which the sources ordered by bound / weight determine.
    The table has one row per source, and its windows run over these rows only.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    by_bound = Window.partitionBy(F.lit(0)).orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    below = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    bound = F.col("source_size") * float(most)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(below), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    )
    # The level is that of the first source whose bound is not below it.
    fits = F.when(bound >= F.col("level") * F.col("weight"), F.col("place"))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("level", level)
        .withColumn("place", F.row_number().over(by_bound))
        .withColumn("level", F.min_by("level", fits).over(everything))
        .select("source", "source_size", F.least(bound, F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def plan_copies(docs: DataFrame, text: str = "text", source: str = "source", weights: tuple[float, ...] = WEIGHTS,
                most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Add column ``mix``: size, source_size, target and copies of each document.

    Null texts have size 0 and null sources form a source of their own.  Equal
    rows may swap their copies between runs, which leaves the result the same.
    An existing column ``mix`` is replaced.
    """
    size = count_words(F.col(text))
    # Bands of sizes within five percent, so that there are few of them.
    band = F.floor(F.log2(size + 1) * 16).cast("int")
    slot = F.struct(
        F.col(source).cast("string").alias("source"),
        band.alias("band"),
        F.pmod(F.xxhash64(*[F.col(c) for c in docs.columns if c != text], size), F.lit(SLICES)).alias("slice"),
        size.alias("size"),
    )
    sized = docs.withColumn("mix", slot)
    slots = sized.groupBy("mix.source", "mix.band", "mix.slice").agg(
        F.count(F.lit(1)).alias("n"), F.sum("mix.size").alias("words")
    )
    aims = targets(slots.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    before = Window.partitionBy("source").orderBy("band", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).alias("s").join(
        aims.alias("a"), F.col("s.source").eqNullSafe(F.col("a.source"))
    ).select("s.source", "s.band", "s.slice", "s.start", "a.source_size", "a.target")

    mine = Window.partitionBy("mix.source", "mix.band", "mix.slice").orderBy(
        "mix.size", F.xxhash64(*[F.col(c) for c in docs.columns if c != text])
    )
    rate = F.when(F.col("p.source_size") > 0, F.col("p.target") / F.col("p.source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.col("p.source")), F.lit(1 << 20)) + 0.5) / float(1 << 20)
    rank = F.col("p.start") + F.col("place")
    copies = F.least(F.floor(offset + rank * rate) - F.floor(offset + (rank - 1) * rate), F.lit(most))
    same = [F.col(f"d.mix.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("source", "band", "slice")]
    mix = F.struct(
        F.col("d.mix.size").alias("size"), F.col("p.source_size").alias("source_size"),
        F.col("p.target").alias("target"), copies.cast("int").alias("copies"),
    )
    placed = sized.select(F.struct("*").alias("d"), F.row_number().over(mine).alias("place"))
    # Each document has its slot; as a left join it can only broadcast the small table of slots.
    return placed.join(starts.alias("p"), same[0] & same[1] & same[2], "left").select(
        *[F.col(f"d.`{c}`") for c in docs.columns if c != "mix"], mix.alias("mix")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, in its own columns."""
    planned = plan_copies(docs, **options)
    return planned.where("mix.copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select(docs.columns)
