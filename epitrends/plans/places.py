"""Places whose names are so alike that one may be a misspelling of the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitrends.plans.analyses import DATE

BETWEEN = "\x1f"  # parts country and province; no name holds it


def misspelt_place_names(obs: DataFrame) -> DataFrame:
    """Pairs of places one or two letters apart, with the number of days on which both report.

    Names are compared without letter case and outer spaces, a missing province
    as an empty one.  Two names within two edits become equal when at most two
    letters are taken out of each, so each name is entered under all such
    remainders and only names that share one are compared: no name meets all
    others, and none that is near is missed.
    """
    names = {c: F.lower(F.trim(F.coalesce(c, F.lit("")))) for c in ("country", "province")}
    days = obs.where(F.col("country").isNotNull()).select(*[v.alias(c) for c, v in names.items()], DATE) \
        .groupBy("country", "province").agg(F.collect_set(DATE).alias("days"))
    places = days.select(F.struct("country", "province").alias("place"))
    name = F.concat("place.country", F.lit(BETWEEN), "place.province")
    entered = places.select("place", F.explode(F.array_distinct(_remainders(name))).alias("key"))
    pairs = entered.withColumnRenamed("place", "a").join(entered.withColumnRenamed("place", "b"), "key").where("a < b") \
        .select("a", "b", (F.levenshtein("a.country", "b.country") + F.levenshtein("a.province", "b.province")).alias("distance")) \
        .where("distance <= 2").distinct()
    for side in ("a", "b"):
        own = days.select(F.struct("country", "province").alias(side), F.col("days").alias(f"days_{side}"))
        pairs = pairs.join(own, side)
    return pairs.select(
        *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in ("a", "b") for c in ("country", "province")],
        "distance", F.size(F.array_intersect("days_a", "days_b")).cast("long").alias("shared_days"))


def _remainders(name: Column) -> Column:
    """Hashes of what is left of a name without up to two of its letters."""
    size = F.length(name)

    def without(i: Column, j: Column) -> Column:  # letters are numbered from 1; 0 takes out none
        return F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, j - i - 1),
                                   F.substring(name, j + 1, size)))

    return F.flatten(F.transform(F.sequence(F.lit(0), size), lambda i: F.transform(
        F.sequence(i, size), lambda j: without(i, j))))
