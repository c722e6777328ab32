"""Skater similarity and clustering by shot speed, skating speed, distance and zone time."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.operators.clusters import StandardisedFeatures, k_means, standardise
from rinkflow.operators.neighbours import find_nearest_neighbours
from rinkflow.operators.reshape import alias_expressions
from rinkflow.session import job
from rinkflow.sources.inputs import read_unretracted_feed
from rinkflow.sources.responses import get_latest_documents
from rinkflow.warehouse import Warehouse

PROFILE_SCHEMA = """
    topShotSpeed struct<imperial double>, skatingSpeed struct<speedMax struct<imperial double>>,
    distanceMaxGame struct<imperial double>, zoneTimeDetails struct<offensiveZonePctg double>"""

PROFILE_FEATURES = {
    "top_shot_mph": "doc.topShotSpeed.imperial",
    "top_speed_mph": "doc.skatingSpeed.speedMax.imperial",
    "max_game_miles": "doc.distanceMaxGame.imperial",
    "offensive_zone_pctg": "doc.zoneTimeDetails.offensiveZonePctg",
}


def skater_profiles(responses: DataFrame) -> StandardisedFeatures:
    """Standardise the features of each skater whose latest detail response has all of them."""
    latest = get_latest_documents(responses, PROFILE_SCHEMA, ["player_id"])
    complete = latest.selectExpr(
        "player_id", *alias_expressions(PROFILE_FEATURES)
    ).dropna()
    return standardise(complete, "player_id", list(PROFILE_FEATURES))


@job
def similar_skaters(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each skater's nearest neighbours by tracking profile."""
    profiles = skater_profiles(read_unretracted_feed(spark, data_dir, "skater_detail"))
    neighbours = find_nearest_neighbours(profiles.points, count)
    return neighbours.toDF("player_id", "similar_rank", "similar_id", "distance")


@job
def skater_style_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, styles: int = 4
) -> DataFrame:
    """Cluster skaters into playing styles with k-means on their tracking profiles.

    Scaling parameters and centroids are saved under `models/skater_styles` to score new skaters.
    """
    profiles = skater_profiles(read_unretracted_feed(spark, data_dir, "skater_detail"))
    assignments, centroids = k_means(profiles, styles)
    Warehouse(spark, output_dir).models("skater_styles").record(
        {
            "features": list(PROFILE_FEATURES),
            "means": profiles.means,
            "deviations": profiles.deviations,
            "centres": centroids.tolist(),
        }
    )
    return assignments.toDF("player_id", "style_id", "distance")
