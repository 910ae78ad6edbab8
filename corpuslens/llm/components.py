"""Connected components of a graph held as a table of links.

Alternating star contractions: every node's larger neighbours are linked to
the smallest node it knows, then every node and its smaller neighbours are.
The graph turns into stars around the smallest node of each component after
a number of rounds logarithmic in the component's size. Links stay in shared
tables; only a count and a checksum of each round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.staging import staged

MAX_ROUNDS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a long, b long)`` that is not itself a root.

    ``root`` is the smallest node of the component. Self-links, repeated links
    and links with a NULL end are ignored; no links give no rows.
    """
    links = staged(_ordered(links.select("a", "b")), "component-links")
    before = None
    for _ in range(MAX_ROUNDS):
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = staged(_ordered(_to_smallest(both, keep_larger=True)), "component-links")
        links = staged(_ordered(_to_smallest(links, keep_larger=False)), "component-links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.hash("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with ``a > b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest node among ``a`` and its neighbours."""
    smallest = staged(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "component-smallest")
    hops = links.join(smallest, "a")
    if keep_larger:
        return hops.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hops.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        smallest.select("a", F.col("m").alias("b"))
    )
