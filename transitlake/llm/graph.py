"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.plans.workspace import shared_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node, root``.

    ``links`` has columns ``a`` and ``b``. Every round takes the smallest root among
    the neighbours and then follows that root's own root, so long chains shorten
    quickly. Rounds are cut by checkpoints in the shared folder.
    """
    shared_dir(links.sparkSession)
    both = (links.select("a", "b").union(links.select("b", "a")).where("a <> b")
            .distinct().checkpoint())
    roots = both.groupBy("a").agg(F.min("b").alias("root")).select(
        F.col("a").alias("node"), F.least("a", "root").alias("root")).checkpoint()
    while True:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy(both["a"].alias("node"))
                .agg(F.min("root").alias("near")))
        closer = (roots.join(near, "node")
                  .select("node", "root", F.least("root", "near").alias("next")))
        own = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        moved = (closer.join(own, "next")
                 .select("node", F.least("next", "beyond").alias("root"),
                         (F.least("next", "beyond") != F.col("root")).alias("moved"))
                 .checkpoint())
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots
