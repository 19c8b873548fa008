"""Geocode free-text locations by joining them to a gazetteer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.people import normalize_location
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import top_n

# Shorter names are too likely to be within one edit of a different place.
MIN_FUZZY_MATCH_LENGTH = 5

_PLACE_COLUMNS = ["place_id", "country", "lat", "lon"]


def _deduplicate_places(gazetteer: DataFrame) -> DataFrame:
    """Deduplicate places by normalized name, keeping the lowest `place_id`."""
    normalized = gazetteer.withColumn("place", normalize_location("place"))
    return top_n(normalized, ["place"], ["place_id"], 1).drop("rank")


def geocode_locations(users: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add `location_lat` and `location_lon` where the full location matches a place name."""
    places = _deduplicate_places(gazetteer).selectExpr(
        "place AS _place", "lat AS location_lat", "lon AS location_lon"
    )
    # Salt null join keys to avoid skew. The leading space prevents matches, as places are trimmed.
    salted_key = F.concat(F.lit(" "), F.hash("login").cast("string"))
    keyed_users = users.withColumn(
        "_place", F.coalesce(normalize_location("location"), salted_key)
    )
    return lookup_join(keyed_users, places, ["_place"], "left").drop("_place")


def _deletion_variant_hashes(column: str) -> Column:
    """Return the hashes of a name and its single-character deletion variants.

    Two names that are at most one edit apart share a variant, so an equi-join finds them.
    """

    def hash_variant(position: Column) -> Column:
        return F.xxhash64(
            F.concat(F.left(column, position), F.substr(column, position + 2))
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.length(column)), hash_variant)
    )


def _find_best_place_matches(candidates: DataFrame, places: DataFrame) -> DataFrame:
    """Return each candidate's exact match, or else the fuzzy match with the lowest `place_id`."""
    max_place_length = places.select(F.max(F.length("place"))).scalar()
    variants = (
        candidates.filter(F.length("candidate") <= max_place_length + 1)
        .distinct()
        .withColumn("variant", F.explode(_deletion_variant_hashes("candidate")))
    )
    max_edits = (F.length("candidate") >= MIN_FUZZY_MATCH_LENGTH).cast("int")
    matches = (
        variants.join(
            places.withColumn("variant", F.explode(_deletion_variant_hashes("place"))),
            "variant",
        )
        .withColumn("edits", F.levenshtein("candidate", "place"))
        .filter(F.col("edits") <= max_edits)
    )
    best_matches = top_n(matches, ["candidate"], ["edits", "place_id"], 1)
    return best_matches.select("candidate", "edits", *_PLACE_COLUMNS)


def match_places(users: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Match locations to places, allowing multi-part locations and an edit distance of one.

    The full location is tried first, then its comma- or slash-separated parts from left to
    right. Adds `place_id`, `country`, `lat`, `lon` and `match_kind` (`equal`, `near` or `none`).
    Matching runs once per distinct location, regardless of how many users share it.
    """
    names = F.array_prepend(F.split("location", "[,/]"), F.col("location"))
    candidates = (
        users.select("location")
        .distinct()
        .select("location", F.posexplode(names).alias("preference", "candidate"))
        .withColumn("candidate", normalize_location("candidate"))
        .filter(F.col("candidate") != "")
    )
    matches = _find_best_place_matches(
        candidates.select("candidate"), _deduplicate_places(gazetteer)
    )
    best_matches = top_n(
        lookup_join(candidates, matches, ["candidate"]), ["location"], ["preference"], 1
    )
    match_kind = (
        F.when(F.col("edits") == 0, "equal")
        .when(F.col("edits") == 1, "near")
        .otherwise("none")
    )
    return (
        lookup_join(
            users,
            best_matches.select("location", "edits", *_PLACE_COLUMNS),
            ["location"],
            "left",
        )
        .withColumn("match_kind", match_kind)
        .drop("edits")
    )
