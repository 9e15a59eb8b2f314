"""Mixing of sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in name order, repeating.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# A source's queue and the common schedule are summed in so many slices each.
SLICES = 4096


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Share the total size by weight, no source above ``most_repeats`` times its own size.

    Sources go by code point, null last.  What a full source can't take is shared again
    among the others by weight.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    left, targets = float(sum(sizes.values())), {}
    while len(targets) < len(order):
        open_weight = sum(weight[name] for name in order if name not in targets)
        full = [name for name in order if name not in targets
                and left * weight[name] / open_weight >= most_repeats * sizes[name]]
        if not full:
            targets |= {name: left * weight[name] / open_weight for name in order if name not in targets}
        for name in full:
            targets[name] = float(most_repeats * sizes[name])
        left -= sum(targets[name] for name in full)
    return targets


def _queued(rows: DataFrame) -> DataFrame:
    """Add ``queued``: the words of a row's source up to and including it, in shuffled order.

    Slices of each source's queue are summed first, so no task sorts more than a slice.
    """
    rows = rows.withColumn("slice", F.floor(F.col("draw") * SLICES))
    before = Window.partitionBy("queue").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy("queue", "slice").agg(F.sum("size").alias("sum"))
              .select("queue", "slice", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("queue", "slice").orderBy("draw", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("within", F.sum("size").over(within)).join(slices, ["queue", "slice"])
            .withColumn("queued", F.col("before") + F.col("within")).drop("slice", "before", "within"))


def _finish(turn: Column) -> Column:
    """When a document's given turn ends, in virtual time; every source meets its target at 1.

    Null for a source without words, which has no target to meet.
    """
    return F.try_divide(F.col("queued") + turn * F.col("source_size"), F.col("target"))


def _in_time(finish: Column) -> Column:
    return finish - F.try_divide("size", "target") <= 1


def _turn(finish: Column) -> Column:
    """A turn's place in the global order; turns that end together go by source, then as shuffled."""
    return F.struct(finish.alias("finish"), "queue", "draw")


def _last_taken(turns: DataFrame, budget: int) -> tuple[float, int, float]:
    """The place of the last turn, in global order, that the budget covers.

    Turns are summed by ranges of the finish time; only the range in which the budget
    runs out is sorted.
    """
    turns = turns.withColumn("range", F.floor(F.least("finish", F.lit(2.0)) * SLICES))
    sums = Window.orderBy("range")
    ranges = turns.groupBy("range").agg(F.sum("size").alias("sum")).withColumn("total", F.sum("sum").over(sums))
    over = ranges.where(F.col("total") > budget).orderBy("range").first()
    if over is None:
        return float("inf"), 0, 0.0
    order = Window.partitionBy("range").orderBy("finish", "queue", "draw").rowsBetween(Window.unboundedPreceding, 0)
    last = (turns.where(F.col("range") == over["range"]).withColumn("running", F.sum("size").over(order))
            .where(F.col("running") + (over["total"] - over["sum"]) <= budget)
            .agg(F.max(_turn(F.col("finish")))).first()[0])
    return tuple(last) if last else (over["range"] / SLICES, -1, 0.0)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                seed: int = 7) -> DataFrame:
    """Say how often the mix takes each document so that sources meet their target sizes.

    Returns (doc_id, text_hash, size, source_size, target, copies, taken): the text's
    words, its source's words and target, how many times the document is taken and the
    words this gives.

    Documents of a source queue in a shuffled order, again from the front after the last
    one, up to ``most_repeats`` rounds.  A document's virtual finish time is the source's
    words up to and including it, divided by the source's target.  The documents of all
    sources are then taken by finish time until the budget, the size of all documents,
    is used up.  The order depends on ids, texts and the seed only, so reruns agree.

    Null and empty texts have size 0 and are taken as their turn comes; a source that has
    no others is taken once.  Rows that repeat queue one behind the other.  A null source is a source.  Extra columns are ignored.
    One row per source, which has a weight of its own, passes through the driver.
    """
    sized = stored(documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, most_repeats)
    sources = documents.sparkSession.createDataFrame(
        [(i, name, sizes[name], target) for i, (name, target) in enumerate(targets.items())],
        "queue int, name string, source_size long, target double")
    rows = (sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("draw", F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(1 << 48)) / (1 << 48)))
    queue = stored(_queued(rows))
    turns = (queue.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
             .withColumn("finish", _finish(F.col("round"))).where(_in_time(F.col("finish"))))
    last = _last_taken(turns, sum(sizes.values()))
    last = F.struct(*(F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(
        last, {"finish": "double", "queue": "int", "draw": "double"}.items())))
    copies = F.lit(0).cast("long")
    for turn in range(most_repeats):
        finish = _finish(F.lit(turn))
        taken = _in_time(finish) & (_turn(finish) <= last)
        copies += taken.cast("long")
    return (queue.withColumn("copies", F.when(F.col("target") > 0, copies).otherwise(F.lit(1)))
            .select("doc_id", "text_hash", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns unchanged."""
    taken = (mix_sources(documents).where("copies > 0").groupBy("doc_id", "text_hash")
             .agg(F.max("copies").cast("int").alias("copies")))
    rows = documents.select(F.struct("*").alias("document"))
    same = (F.col("document.doc_id").eqNullSafe(taken["doc_id"])
            & (F.xxhash64("document.text") == taken["text_hash"]))
    return (rows.join(taken, same).select("document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("document.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the whole ``documents`` table: each document's words and how many of them are taken."""
    return mix_sources(read_table(spark, root, "documents")).drop("text_hash")
