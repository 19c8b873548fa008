"""Reports on the geographic distribution of users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.people import BOTS
from threadmill.operators.geocoding import match_places
from threadmill.plans.wide import build_wide_table
from threadmill.reports.people import aggregate_engagement
from threadmill.sources.tracker import Tracker


def geocode_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each profile, handling multi-part locations and minor misspellings."""
    tracker = Tracker(spark, data_dir)
    geocoded = match_places(
        tracker.profiles().select("login", "location"), tracker.read("gazetteer")
    )
    return geocoded.select(
        "login", "location", "match_kind", "place_id", "country", "lat", "lon"
    )


def country_engagement(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Count users, issues, comments and reactions received per repo and country."""
    user_countries = geocode_free_text(spark, data_dir).select("login", "country")
    return aggregate_engagement(
        Tracker(spark, data_dir), user_countries, "country", bots
    )


def commenter_map_grid(
    spark: SparkSession, data_dir: str, cell_degrees: int = 5
) -> DataFrame:
    """Count comments, issues and commenters per repo and grid cell, for plotting on a map.

    Each comment is expanded into two rows, one keyed by issue and one by author. A single
    aggregation then deduplicates both, so each commenter counts once in the mean coordinates.
    """
    lat = F.col("comment_user_location_lat")
    lon = F.col("comment_user_location_lon")
    cell_keys = ["repo", "cell_lat", "cell_lon"]
    issue_row = (F.col("number"), F.lit(None), F.lit(None), F.lit(None))
    author_row = (F.lit(None), F.col("comment_user_login"), lat, lon)
    return (
        build_wide_table(Tracker(spark, data_dir), geocode=True)
        .filter(lat.between(-90, 90) & lon.between(-180, 180))
        .select(
            "repo",
            (F.floor(lat / cell_degrees) * cell_degrees).cast("int").alias("cell_lat"),
            (F.floor(lon / cell_degrees) * cell_degrees).cast("int").alias("cell_lon"),
            F.stack(F.lit(2), *issue_row, *author_row).alias(
                "number", "login", "lat", "lon"
            ),
        )
        .groupBy(*cell_keys, "number", "login", "lat", "lon")
        .count()
        .groupBy(*cell_keys)
        .agg(
            F.sum(F.when(F.isnotnull("number"), F.col("count"))).alias("n_comments"),
            F.count("number").alias("n_issues"),
            F.count("login").alias("n_people"),
            F.avg("lat").alias("mean_lat"),
            F.avg("lon").alias("mean_lon"),
        )
    )
