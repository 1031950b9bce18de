"""Mix document sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, at most ``MOST_COPIES``
times its own; what a small source cannot take is shared out again by weight.
The whole part of the share over the source's size is certain copies of each of
its documents.  For the rest, a document's probability of inclusion ``p`` grows
with the root of its length, so that long documents are repeated sooner than
fragments, and is set so that all of them together expect the words that are
missing.  Every document draws ``u`` and is ranked by its random odds over its
odds of inclusion, ``(u / (1 - u)) / (p / (1 - p))``, and the lowest ranks are
taken until the source's words are used up.  The last place goes to the
document whose size fits best what is still missing.

``u`` comes from a hash of the document, so reruns agree.  The cut in a source
is found from sums over slices of the ranking, then inside one slice, so a
source with a third of all documents never meets in one task.  All decisions
fit in one row per source.

Defined cases: a null or empty text has size 0 and takes no words; a null
source is a source of its own, the last one; rows that repeat a ``doc_id`` and
a size are taken or left together; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlane.llm import frames

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SLICES = 4096
BROADCAST_SOURCES = 100_000


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words that the mix takes of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources weigh ``weights`` in turn,
    by code point, null last.  With sources in order of limit over weight, the
    level to which all fill up is the highest that any prefix of full sources
    leaves to the others.
    """
    everyone = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    filling = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str) -> Column:
        return F.coalesce(F.sum(name).over(filling), F.lit(0))

    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
            .withColumn("limit", MOST_COPIES * F.col("source_size"))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everyone) - before("limit"))
                        / (F.sum("weight").over(everyone) - before("weight")))
            .withColumn("level", F.max("level").over(everyone))
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _pull() -> Column:
    """How much a document's length speaks for it; alike for lengths between two powers of two."""
    return F.pow(F.lit(2.0), F.floor(F.log2("size")) / 2)


def _most() -> Column:
    """The highest probability in a source; below 1, so that chance has a part in every rank."""
    return (1 + F.col("p")) / 2


def _levels(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``level`` of each source: probabilities ``level * pull``, up to the highest, expect ``rest`` words.

    With the longest documents first, it is the highest level that any prefix
    of them at the highest probability leaves to the others.
    """
    longer = Window.partitionBy("source").orderBy(F.desc("pull"))
    words = sized.where("size > 0").groupBy("source", _pull().alias("pull")).agg(F.sum("size").alias("words"))
    full = F.coalesce(F.sum("words").over(longer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(F.col("pull") * F.col("words")).over(longer.rowsBetween(0, Window.unboundedFollowing))
    return (_joined(words, plan.select("source", "p", "rest"))
            .withColumn("level", (F.col("rest") - _most() * full) / others)
            .groupBy("source").agg(F.max("level").alias("level")))


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the one row of each document's source, and rank the document in it."""
    plan = plan.withColumnRenamed("source", "plan_source")
    u = (F.pmod(F.xxhash64("doc_id", "size", F.lit(11)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    own = F.least(_most(), F.col("level") * _pull())
    rank = F.when((F.col("p") > 0) & (F.col("size") > 0), u / (1 - u) * (1 - own) / own)
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
            .withColumn("rank", F.struct(rank.alias("odds"), F.coalesce("doc_id", F.lit(-1)).alias("id"),
                                         F.col("size").alias("size")))
            .withColumn("slice", F.floor(SLICES * F.col("rank.odds") / (1 + F.col("rank.odds")))))


def _plan(sized: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """One row per source: its target, certain copies, and where the ranking is cut."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = frames.settle(source_targets(sized, weights).withColumn("whole", F.floor(ratio))
                         .withColumn("p", ratio - F.col("whole"))
                         .withColumn("rest", F.col("p") * F.col("source_size")))
    plan = frames.settle(_joined(plan, _levels(sized, plan)))
    small = frames.is_small(plan, BROADCAST_SOURCES)
    hold = F.broadcast if small else lambda df: df
    ranked = _with_plan(sized, hold(plan)).where("p > 0 and size > 0")

    upto = Window.partitionBy("source").orderBy("slice")
    cut = (ranked.groupBy("source", "slice", "rest").agg(F.sum("size").alias("words"))
           .withColumn("before", F.sum("words").over(upto) - F.col("words"))
           .where("before <= rest and before + words > rest")
           .groupBy("source").agg(F.min(F.struct("slice", "before")).alias("cut"))
           .select("source", F.col("cut.slice").alias("cut"), F.col("cut.before").alias("before")))
    plan = frames.settle(_joined(plan, cut))
    in_slice = (_with_plan(sized, hold(plan)).where("size > 0 and slice = cut")
                .withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
                .where("upto <= rest").groupBy("source")
                .agg(F.max("rank").alias("last"), F.max("upto").alias("upto")))
    plan = frames.settle(_joined(plan, in_slice).withColumn(
        "missing", F.col("rest") - F.coalesce("upto", "before")))
    fit = F.abs(F.col("missing") - F.col("size"))
    closing = (_with_plan(sized, hold(plan)).where(~_chosen() & (F.col("size") > 0) & (fit < F.col("missing")))
               .groupBy("source").agg(F.min_by("rank", F.struct(fit.alias("fit"), "rank")).alias("closing")))
    return hold(frames.settle(_joined(plan, closing)))


def _joined(plan: DataFrame, more: DataFrame) -> DataFrame:
    more = more.withColumnRenamed("source", "more_source")
    return plan.join(more, F.col("source").eqNullSafe(F.col("more_source")), "left").drop("more_source")


def _chosen() -> Column:
    """Whether the ranking takes one more copy of a document, apart from the closing one."""
    return F.coalesce((F.col("slice") < F.col("cut"))
                      | (F.col("slice") == F.col("cut")) & (F.col("rank") <= F.col("last")), F.lit(False))


def _copies() -> Column:
    closing = F.coalesce(F.col("rank") == F.col("closing"), F.lit(False))
    return (F.col("whole") + (_chosen() | closing).cast("int")).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix (``doc_id``, ``source``, ``text`` and more), each once, with its ``copies``."""
    names = docs.columns
    clear = docs.select(F.struct(*names).alias("row"), "doc_id", "source", _size().alias("size"))
    plan = _plan(frames.settle(clear.select("doc_id", "source", "size")), weights)
    return (_with_plan(clear, plan).withColumn("copies", _copies()).where("copies > 0")
            .select(*(F.col("row")[x].alias(x) for x in names if x != "copies"), "copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document: its size, its source's size and target, and the words taken."""
    docs = frames.read_table(spark, tables_dir, "documents")
    sized = frames.settle(docs.select("doc_id", "source", _size().alias("size")))
    return _with_plan(sized, _plan(sized, WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken"))
