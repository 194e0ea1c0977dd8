"""Corrections proposed for vendor tests whose city or ZIP is not on the county lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions import strip_ws
from caseflow.operators.joins import lookup_flag
from caseflow.operators.matching import deletion_variants


def _with_variants(names: DataFrame, column: str, deletions: int) -> DataFrame:
    """Adds ``variant``: the name and what is left of it after up to so many deletions."""
    rows = names.withColumn("variant", F.col(column))
    for _ in range(deletions):
        rows = rows.withColumn("variant", F.explode(deletion_variants(F.col("variant")))).distinct()
    return rows


def nearest_listed_city(names: DataFrame, cities: DataFrame, max_distance: int = 2) -> DataFrame:
    """``city`` and ``suggested_city``: the listed city fewest edits away, if within ``max_distance``.

    Two names within that distance share a variant made by as many deletions,
    so only names that share one are compared. Names longer than any listed
    city could match have no variants made.
    """
    listed = cities.select(F.col("city").alias("listed")).where(F.col("listed").isNotNull()).distinct()
    longest = listed.select(F.max(F.char_length("listed"))).scalar()
    near = names.select("city").distinct().where(F.char_length("city") <= longest + max_distance)
    pairs = _with_variants(near, "city", max_distance).join(_with_variants(listed, "listed", max_distance), "variant")
    distance = F.levenshtein("city", "listed")
    return pairs.where(distance <= max_distance).groupBy("city").agg(
        F.min(F.struct(distance.alias("distance"), "listed"))["listed"].alias("suggested_city"))


def suggest_address_corrections(review: DataFrame, cities: DataFrame, zips: DataFrame,
                                max_distance: int = 2) -> DataFrame:
    """A county city and ZIP for each vendor test held back for address review, where one is near.

    A ZIP is suggested if it is listed once its extension is cut off and the
    zeros lost in front are back. Of a vendor id with several addresses the
    first in text order is taken.
    """
    tests = review.groupBy("vendor_id").agg(F.min(F.struct("city", "zip")).alias("a")).select("vendor_id", "a.*")
    near = nearest_listed_city(tests, cities, max_distance)
    base = F.substring_index(strip_ws(F.col("zip")), "-", 1)
    filled = F.when(base != "", F.when(F.char_length(base) < 5, F.lpad(base, 5, "0")).otherwise(base))
    flagged = lookup_flag(tests.withColumn("filled", filled), "zip", zips, "zip", "zip_listed")
    flagged = lookup_flag(flagged, "filled", zips, "zip", "filled_listed")
    suggested = F.when(F.col("zip_listed") == 1, F.col("zip")).when(F.col("filled_listed") == 1, F.col("filled"))
    found = flagged.withColumn("suggested_zip", suggested).join(near, "city", "left")
    resolved = F.col("suggested_city").isNotNull() & F.col("suggested_zip").isNotNull()
    return found.select("vendor_id", "city", "suggested_city", "zip", "suggested_zip", resolved.alias("resolved"))


def apply_address_corrections(vendor: DataFrame, corrections: DataFrame) -> DataFrame:
    """The raw vendor feed with the city and ZIP that reviewers confirmed (``vendor_id``, ``city``, ``zip``).

    Every row of a corrected test takes the new values; where one is null, the old value stays. Residency is
    tested afterwards as for any test, so a correction by itself admits none, and applying the same corrections
    again changes nothing. Of several corrections of one test the last in text order counts.
    """
    confirmed = corrections.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(F.max(F.struct("city", "zip")).alias("confirmed"))
    joined = vendor.join(confirmed, vendor["participant_id"] == confirmed["vendor_id"], "left")
    return joined.withColumns({
        "customer_address_city": F.coalesce("confirmed.city", "customer_address_city"),
        "zipcode": F.coalesce("confirmed.zip", "zipcode")}).select(*vendor.columns)
