"""Reports on shop visits. Delivery is at-least-once, so each report deduplicates visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tallyhouse.functions.columns import is_true
from tallyhouse.functions.geo import (
    UNITS_PER_MILE,
    haversine_distance,
    is_valid_coordinate,
)
from tallyhouse.functions.text import is_blank
from tallyhouse.functions.urls import url_host, url_parameter, url_path
from tallyhouse.operators.ordering import with_previous
from tallyhouse.operators.proximity import join_within_distance
from tallyhouse.operators.spines import Spine, fill_spine
from tallyhouse.runtime import materialize

CAMPAIGN_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign")
VISITOR_KEY = ("client_id", "customer_id")
COORDINATE_COLUMNS = ("latitude", "longitude")


def is_checkout() -> Column:
    return is_true(col("event_name") == "checkout")


def url_parts(visits: DataFrame) -> DataFrame:
    """Extract each visit's page host, page path, referrer host and campaign parameters."""
    return visits.select(
        "visit_id",
        url_host("page_url").alias("page_host"),
        url_path("page_url").alias("page_path"),
        url_host("referrer_url").alias("referrer_host"),
        *(url_parameter("page_url", name).alias(name) for name in CAMPAIGN_PARAMETERS),
    ).distinct()


def attribution(visits: DataFrame) -> DataFrame:
    """Count visits, checkouts and known customers per shop host, campaign source and medium."""
    group_columns = {
        "page_host": url_host("page_url"),
        "utm_source": url_parameter("page_url", "utm_source"),
        "utm_medium": url_parameter("page_url", "utm_medium"),
    }
    deduped = (
        visits.withColumns(group_columns)
        .select(
            "visit_id", *group_columns, *VISITOR_KEY, is_checkout().alias("is_checkout")
        )
        .distinct()
    )
    known_ids = [when(~is_blank(name), col(name)) for name in VISITOR_KEY]
    counts = deduped.groupBy(*group_columns).agg(
        count("*").alias("visit_count"),
        count_if("is_checkout").alias("checkout_count"),
        count_distinct(*known_ids).alias("customer_count"),
    )
    return counts.withColumn(
        "checkout_rate", col("checkout_count") / col("visit_count")
    )


def traffic(visits: DataFrame, spine: Spine) -> DataFrame:
    """Count visits and checkouts per spine period, including periods with no visits."""
    deduped = visits.select(
        "visit_id", "visited_at", is_checkout().alias("is_checkout")
    ).distinct()
    measures = {"visit_count": count("*"), "checkout_count": count_if("is_checkout")}
    return fill_spine(deduped, "visited_at", spine, measures)


def travel_distances(
    visits: DataFrame, units: tuple[str, ...] = (*UNITS_PER_MILE,)
) -> DataFrame:
    """Return the distance between consecutive geolocated visits for each known customer."""
    lag_columns = {
        f"previous_{name}": name for name in ("visit_id", *COORDINATE_COLUMNS)
    }
    endpoints = ("previous_latitude", "previous_longitude", *COORDINATE_COLUMNS)
    distances = [
        haversine_distance(*endpoints, unit).alias(f"distance_{unit}") for unit in units
    ]
    geolocated = (
        visits.where(
            is_valid_coordinate(*COORDINATE_COLUMNS)
            & ~is_blank("client_id")
            & ~is_blank("customer_id")
        )
        .select(*VISITOR_KEY, "visited_at", "visit_id", *COORDINATE_COLUMNS)
        .dropna(subset=["visited_at"])
        .distinct()
    )
    visit_pairs = with_previous(
        geolocated, VISITOR_KEY, ["visited_at", "visit_id"], lag_columns
    )
    visit_pairs = visit_pairs.dropna(subset=["previous_visit_id"])
    return visit_pairs.select("visit_id", "previous_visit_id", *distances)


def visits_near_checkouts(visits: DataFrame, radius_km: float) -> DataFrame:
    """Pair each checkout with every other visit within the radius."""
    geolocated = visits.where(is_valid_coordinate(*COORDINATE_COLUMNS))
    deduped = materialize(
        geolocated.select(
            "visit_id", *COORDINATE_COLUMNS, is_checkout().alias("buys")
        ).distinct()
    )

    def prefix_columns(df: DataFrame, prefix: str) -> tuple[DataFrame, tuple[str, str]]:
        names = (f"{prefix}_visit_id", f"{prefix}_latitude", f"{prefix}_longitude")
        return df.select("visit_id", *COORDINATE_COLUMNS).toDF(*names), names[1:]

    checkouts = prefix_columns(deduped.where("buys"), "checkout")
    candidates = prefix_columns(deduped, "near")
    return (
        join_within_distance(*checkouts, *candidates, radius_km, "km")
        .where("checkout_visit_id != near_visit_id")
        .select(
            "checkout_visit_id", "near_visit_id", col("distance").alias("distance_km")
        )
    )
