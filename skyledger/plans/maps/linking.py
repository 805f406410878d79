"""Link weather rows to poll location ids, handling name variants and missing names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_km, is_valid_coordinate
from skyledger.jobs import job
from skyledger.operators.joins import lookup_join
from skyledger.operators.proximity import ProximitySearch
from skyledger.operators.ranking import first_row_per_key
from skyledger.plans.maps.locations import SITE_KEY, site_columns, with_sites
from skyledger.schema import (
    COUNTRY,
    EPOCH,
    LAT,
    LON,
    NAME,
    PLACE_KEY,
    POLL_EPOCH,
    REGION,
    TIMESTAMP_COLUMN,
)
from skyledger.sources.datasets import read_table, read_weather
from skyledger.sources.tables import store
from skyledger.workspace import materialize, resolve_output_folder

_OBSERVED_LOCATION_KEY = (*PLACE_KEY, LAT, LON)
_LISTED_SITE_KEY = ("listed_lat", "listed_lon")
_MATCH_COLUMNS = ("name", "region", "country")

# Sentinel join keys for a missing region or country. Normalized text is lowercase, so it cannot collide with them.
_ROW_LACKS_IT, _ENTRY_LACKS_IT = "ROW", "ENTRY"


def link_to_locations(
    weather: DataFrame, locations: DataFrame, radius_km: float = 2
) -> DataFrame:
    """Match each row to at most one poll location, adding ``location_id`` and the ``matched_by`` method.

    A ``name`` match also requires region and country to agree where both sides have them, ignoring ASCII case and
    surrounding spaces. Unmatched rows fall back to ``position`` within the radius, then to ``none``. Candidates
    are ranked by distance (nulls last), then by id. Each distinct place and position is matched only once.
    """
    distinct_locations = (
        weather.select(*_OBSERVED_LOCATION_KEY).distinct().withColumns(site_columns())
    )
    observed_locations = materialize(
        distinct_locations.withColumn("point", F.monotonically_increasing_id())
    )
    poll_locations = with_sites(locations, *PLACE_KEY)
    name_matches = materialize(_match_by_name(observed_locations, poll_locations))
    unmatched = observed_locations.join(name_matches, "point", "anti")
    matches = materialize(
        observed_locations.join(
            name_matches.union(
                _match_by_position(unmatched, poll_locations, radius_km)
            ),
            "point",
        )
    )
    matches = matches.select(*_OBSERVED_LOCATION_KEY, "location_id", "matched_by")
    return lookup_join(
        weather,
        matches,
        _OBSERVED_LOCATION_KEY,
        [EPOCH, POLL_EPOCH, TIMESTAMP_COLUMN],
        "left",
    ).fillna({"matched_by": "none"})


def _normalize_match_text(column: str) -> Column:
    return F.nullif(
        F.translate(F.trim(column), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def _with_join_keys(df: DataFrame, other_side_sentinel: str) -> DataFrame:
    """Explode each row into up to four join keys, so an equi-join treats a missing region or country as a wildcard."""
    keyed = df.withColumn("name", _normalize_match_text(NAME)).filter(
        F.col("name").isNotNull()
    )
    for key, text in (
        ("region", _normalize_match_text(REGION)),
        ("country", _normalize_match_text(COUNTRY)),
    ):
        keys = F.when(text.isNull(), F.lit([_ROW_LACKS_IT, _ENTRY_LACKS_IT]))
        keyed = keyed.withColumn(
            key, F.explode(keys.otherwise(F.array(text, F.lit(other_side_sentinel))))
        )
    return keyed


def _match_by_name(
    observed_locations: DataFrame, poll_locations: DataFrame
) -> DataFrame:
    lookup = (
        _with_join_keys(poll_locations, _ROW_LACKS_IT)
        .groupBy(*_MATCH_COLUMNS, *SITE_KEY)
        .agg(F.min("location_id"))
    )
    lookup = lookup.toDF(*_MATCH_COLUMNS, *_LISTED_SITE_KEY, "location_id")
    candidates = lookup_join(
        _with_join_keys(observed_locations, _ENTRY_LACKS_IT),
        lookup,
        _MATCH_COLUMNS,
        ["point"],
    )
    distance = F.when(
        is_valid_coordinate(*SITE_KEY) & is_valid_coordinate(*_LISTED_SITE_KEY),
        distance_km(*SITE_KEY, *_LISTED_SITE_KEY),
    )
    nearest = first_row_per_key(
        candidates, ["point"], [distance.asc_nulls_last(), "location_id"]
    )
    return nearest.select("point", "location_id", F.lit("name").alias("matched_by"))


def _match_by_position(
    observed_locations: DataFrame, poll_locations: DataFrame, radius_km: float
) -> DataFrame:
    sites = materialize(
        poll_locations.filter(is_valid_coordinate(*SITE_KEY))
        .groupBy(*SITE_KEY)
        .agg(F.min("location_id").alias("point"))
    )
    nearest = ProximitySearch(sites, radius_km).nearest(
        observed_locations.filter(is_valid_coordinate(*SITE_KEY)), 1
    )
    return nearest.select("origin", "point", F.lit("position"))


@job
def link_rows_to_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table enriched with poll location ids, and return row counts per place and location."""
    linked = link_to_locations(
        read_weather(spark, data_dir), read_table(spark, data_dir, "poll_locations")
    )
    stored = store(linked, f"{resolve_output_folder(spark, output_dir)}/table")
    return stored.groupBy(*PLACE_KEY, "location_id", "matched_by").agg(
        F.count("*").alias("row_count")
    )
