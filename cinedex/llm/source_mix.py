"""Mix sources to target weights over the course of a training run.

Every source has a weight for each phase of the run.  The integral of its weight is its share
of all words; a source too small for its share is repeated up to a limit and the rest goes to
the others.  A source hands out its documents in a fixed pseudo-random order.  The point of the
run at which its cumulative demand reaches a document is that document's training position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.llm.steps import stored
from cinedex.session import read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: One list of phase weights per source, dealt to the sources in name order and repeated.  The
#: phases are equally long; the lists average 5, 2 and 1.
WEIGHTS = ((8.0, 5.0, 2.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))
MOST_REPEATS = 3
#: Documents of one source that are put in order together.
ROWS_PER_GROUP = 100_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``size``.  Sources are ordered by name, null last.  Together the
    targets equal all words; none exceeds ``most_repeats`` times its source.  The excess of the
    small sources goes to the others by weight, which amounts to one common level per unit of
    weight: the level at which the capped and the uncapped targets add up.
    """
    mean = F.element_at(F.array(*[F.lit(sum(w) / len(w)) for w in weights]), F.col("slot") + 1)
    everything = Window.partitionBy()
    below = Window.orderBy("fill", "number").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
            .withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("slot", (F.col("number") % len(weights)).cast("int"))
            .withColumn("weight", mean)
            .withColumn("most", F.lit(float(most_repeats)) * F.col("source_size"))
            .withColumn("fill", F.col("most") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0)))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(below), F.lit(0.0))) / F.col("open_weight"))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "number", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.when(F.col("fill") <= F.col("level"), F.col("most")).otherwise(F.col("level") * F.col("weight")))
            .select("source", "source_size", "n_docs", "number", "slot", "target"))


def _position(share, weights):
    """Point of the run, 0 to 1, at which a source has delivered ``share`` of its target."""
    chosen = None
    for slot, phases in enumerate(weights):
        done, expr = 0.0, F.lit(1.0)
        steps = []
        for k, w in enumerate(phases):
            part = w / sum(phases)
            if part:
                steps.append((done + part, (F.lit(float(k)) + (share - done) / part) / len(phases)))
            done += part
        for upto, at in reversed(steps):
            expr = F.when(share <= upto, at).otherwise(expr)
        chosen = F.when(F.col("slot") == slot, expr) if chosen is None else chosen.when(F.col("slot") == slot, expr)
    return chosen


def mix_sources(docs: DataFrame, weights=WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How many words of every document a mix takes, and when.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per input row, in the
    order of first use: ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words
    taken, repeats counted) and ``positions`` (points of the run, one per use; null if unused).
    A source is read in whole passes; the last pass ends in the middle of a document if the target
    does, so each source's ``taken`` adds up to its target.  Null and blank texts have no words and
    are never used.  A null source is a source of its own.  The order depends on the rows alone, so
    reruns agree.
    """
    sizes = docs.select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size"))
    sizes = stored(sizes, "document-sizes")
    sources = stored(source_targets(sizes, weights, most_repeats), "source-targets")
    # Groups of a source are ranges of the pseudo-random order, so their sums give every group its start.
    order = F.xxhash64("doc_id", "size")
    groups = F.ceil(F.col("n_docs") / ROWS_PER_GROUP)
    rows = (sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("order", order)
            .withColumn("group", F.floor((F.shiftrightunsigned("order", 11) / F.lit(float(1 << 53))) * groups)))
    in_group = Window.partitionBy("number", "group").orderBy(F.shiftrightunsigned("order", 11), "order", "doc_id", "size")
    earlier = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("number", "group").agg(F.sum("size").alias("words"))
              .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words"))
    before = F.col("start") + F.sum("size").over(in_group.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    wanted = F.round("target").cast("bigint")

    def used_at(done):
        return _position(F.least(F.lit(1.0), (done * F.col("source_size") + F.col("before") + F.col("size") / 2) / wanted), weights)

    mixed = (rows.join(starts, ["number", "group"]).withColumn("before", before)
             .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0))
             .withColumn("last", F.greatest(F.lit(0), F.least(
                 F.col("size"), wanted - F.col("passes") * F.col("source_size") - F.col("before"))))
             .withColumn("taken", F.col("passes") * F.col("size") + F.col("last"))
             .withColumn("uses", F.col("passes") + F.when(F.col("last") > 0, 1).otherwise(0))
             .withColumn("positions", F.when(F.col("taken") > 0, F.transform(F.expr("sequence(0L, uses - 1)"), used_at))))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.col("positions")[0].asc_nulls_last(), "doc_id"))


def training_sequence(mixed: DataFrame) -> DataFrame:
    """One row per use of a document, in training order: ``position``, ``doc_id`` and its ``use`` from 0."""
    return (mixed.select("doc_id", F.posexplode("positions").alias("use", "position"))
            .select("position", "doc_id", "use").orderBy("position", "doc_id", "use"))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document, in the order of first use."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
