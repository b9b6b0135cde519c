"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.session import materialized


def _nearest_smaller(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("least"))


def _only_stars(links: DataFrame) -> bool:
    """Whether every id links to one smaller id at most, and hubs link to none."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("hub")).unionByName(
        links.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("hub"))
    )
    seen = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("hub").alias("hub"))
    return seen.where("up + hub > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has long columns ``a`` and ``b`` in any direction; the result has
    ``id`` and ``component`` for each id that has a link to another one.
    Alternating steps hang every id's larger, then its smaller neighbours
    under the least of them, until only stars are left; a star's hub is the
    least id.  Each step is written to shared storage.  The number of steps
    grows with the logarithm of the longest chain, and an id with very many
    links only ever meets a minimum.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialized(links.distinct(), "links")
    while not _only_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _nearest_smaller(both).select("a", F.least("a", "least").alias("least"))
        large = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ).distinct()
        least = _nearest_smaller(large)
        small = (
            large.join(least, "a")
            .where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))
        )
        links = materialized(small.where("a <> b").distinct(), "links")
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    hubs = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.unionByName(hubs)
