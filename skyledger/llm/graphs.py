"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one ordered type, in either direction, repeats and
    self-links allowed; a link with a null end is ignored.  Returns (node, component)
    for each node that is linked with another one.

    Large-star and small-star steps alternate: the first ties all larger neighbours of
    a node to its smallest neighbour, the second does the same with its smaller ones.
    Minima combine before the shuffle and the joins can split a hot node, so a hub with
    very many links isn't gathered anywhere.  The number of steps grows with the
    logarithm of the longest chain.
    """
    one, two = (F.col(f"`{name}`") for name in links.columns)
    links = links.where(one.isNotNull() & two.isNotNull() & (one != two))
    links = stored(links.select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low")).distinct())
    before = None
    while True:
        links = stored(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionAll(least.select("high", F.col("least").alias("low"))).distinct()
