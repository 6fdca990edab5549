"""Predict a filing's census tract from its address text.

The model is a lookup table of known locations and their most common tract. An address is assigned the
tract of the nearest known house number on its street, falling back to the most common tract of its
ZIP code, then its town, then all addresses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import text
from tractile.operators import counts
from tractile.operators.point_join import ShapeIndex
from tractile.operators.ranking import with_preceding_total
from tractile.operators.skew import salted_join
from tractile.sources.inputs import InputTables
from tractile.sources.table import Table
from tractile.workspace import materialize, new_scratch_path

# One in this many addresses is held out of training for evaluation.
HOLDOUT_MODULUS = 5

_BUILDING_KEY = ["place", "number", "zip", "town"]
_FALLBACK_PLACES_SQL = "array(concat('zip ', zip), concat('town ', town), 'anywhere')"


def with_address_components(addresses: DataFrame) -> DataFrame:
    """Add the ``place`` (street and town), house ``number``, ``zip`` and ``town`` of a normalised ``address``."""
    # The format is "number street[ apt n], town, state zip", optionally followed by a semicolon and a note.
    parts = addresses.selectExpr(
        "*", "split(substring_index(address, ';', 1), ',', 3) AS parts"
    )
    street_sql = (
        "trim(substring_index(trim(LEADING '0123456789' FROM parts[0]), ' apt ', 1))"
    )
    return parts.selectExpr(
        *addresses.columns,
        "bigint(concat('0', regexp_extract(parts[0], '^([0-9]{1,18})'))) AS number",
        "coalesce(trim(get(parts, 1)), '') AS town",
        r"regexp_extract(coalesce(get(parts, 2), ''), r'\b([a-z0-9][0-9]{4})\b') AS zip",
        f"concat_ws(',', {street_sql}, town) AS place",
    )


def _majority_vote_tract(votes: DataFrame, *group_cols: str) -> DataFrame:
    totals = votes.groupBy(*group_cols, "tract").agg(expr("sum(votes) AS votes"))
    return totals.groupBy(*group_cols).agg(
        expr("min(struct(-votes, tract)).tract AS tract")
    )


def fit_tract_model(train_df: DataFrame) -> DataFrame:
    """Build the lookup table of ``place``, ``number``, ``zip`` and ``tract``.

    ``train_df`` holds rows from :func:`with_address_components`, labelled with a ``tract``.
    """
    votes = materialize(
        train_df.groupBy(*_BUILDING_KEY, "tract").agg(expr("count(*) AS votes"))
    )
    fallbacks = votes.selectExpr(
        f"explode({_FALLBACK_PLACES_SQL}) AS place", "tract", "votes"
    ).filter("NOT endswith(place, ' ')")
    buildings = _majority_vote_tract(votes, "place", "number", "zip")
    return buildings.unionByName(
        _majority_vote_tract(fallbacks, "place"), allowMissingColumns=True
    )


def predict_tracts(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_tract`` to rows from :func:`with_address_components`."""
    queries = addresses.select(*_BUILDING_KEY).distinct()
    buildings = queries.unionByName(
        model.filter("number IS NOT NULL"), allowMissingColumns=True
    )
    # Rank known buildings along each street so that every queried building falls between two consecutive ranks.
    buildings = buildings.selectExpr("*", "tract IS NULL AS is_asked")
    buildings = materialize(
        with_preceding_total(
            buildings,
            ["place"],
            ["number", "zip", "is_asked"],
            weight="bigint(NOT is_asked)",
        )
    )
    known = buildings.filter("NOT is_asked").selectExpr(
        "place", "preceding AS position", "struct(number, zip, tract) AS k"
    )
    neighbour_keys = buildings.filter("is_asked").selectExpr(
        *_BUILDING_KEY, "explode(array(preceding - 1, preceding)) AS position"
    )
    # Of the two known neighbours, prefer a matching ZIP code, then the closer house number.
    best_match_sql = "min(IF(k IS NULL, NULL, struct(k.zip != zip, abs(k.number - number), k.tract))).tract AS predicted_tract"
    street_matches = materialize(
        salted_join(neighbour_keys, known, ["place", "position"], "left")
        .groupBy(*_BUILDING_KEY)
        .agg(expr(best_match_sql))
    )
    unmatched = street_matches.filter("predicted_tract IS NULL")
    unmatched = unmatched.selectExpr(
        *_BUILDING_KEY, f"posexplode({_FALLBACK_PLACES_SQL}) AS (rank, wider)"
    )
    candidates = salted_join(
        unmatched,
        model.filter("number IS NULL").selectExpr("place AS wider", "tract"),
        ["wider"],
    )
    fallbacks = candidates.groupBy(*_BUILDING_KEY).agg(
        expr("min_by(tract, rank) AS predicted_tract")
    )
    return salted_join(
        addresses,
        street_matches.filter("predicted_tract IS NOT NULL").union(fallbacks),
        _BUILDING_KEY,
        "left",
    )


def address_tract_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn the tracts of streets, house numbers and ZIP codes, for filings that were never geocoded.

    An address's true tract is the one containing the most of its geocoded records. The model is trained on
    addresses that are not ``held_out``, written to the ``output`` table and applied to all addresses.
    """
    inputs = InputTables(spark, data_dir)
    address_points = materialize(
        counts.with_coordinates(inputs["eviction_cases"])
        .groupBy(text.normalize_text("defendant_address").alias("address"), "x", "y")
        .agg(expr("count(*) AS votes"), expr("min(case_id) AS first_case"))
    ).filter("address IS NOT NULL")
    index = ShapeIndex.build(
        inputs["block_groups"].selectExpr("left(geoid, 11) AS tract", "geom"), ["tract"]
    )
    point_tracts = index.containing(
        address_points.select("x", "y").distinct()
    ).distinct()
    addresses = (
        salted_join(address_points, point_tracts, ["x", "y"], "left")
        .groupBy("address", "tract")
        .agg(expr("sum(votes) AS votes"), expr("min(first_case) AS first_case"))
        .groupBy("address")
        .agg(
            expr("min(IF(tract IS NULL, NULL, struct(-votes, tract))).tract AS tract"),
            expr(f"min(first_case) % {HOLDOUT_MODULUS} = 0 AS held_out"),
        )
    )
    addresses = materialize(with_address_components(addresses))

    model_table = Table(spark, output or new_scratch_path(spark, "address_tract_model"))
    model_table.overwrite(
        fit_tract_model(addresses.filter("NOT held_out AND tract IS NOT NULL"))
    )
    predictions = predict_tracts(addresses, model_table.read())
    return predictions.selectExpr(
        "address", "tract AS true_tract", "held_out", "predicted_tract"
    )
