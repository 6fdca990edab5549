"""End-to-end pipeline from source file ingestion to published maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import geometry, rates
from tractile.operators import counts
from tractile.operators.census import COUNTY_KEY, TENURE_COLUMNS
from tractile.operators.counts import REPORTING_YEARS
from tractile.plans.case_upkeep import filing_upsert
from tractile.plans.common import (
    COUNTY_PATH_SQL,
    filter_by_county,
    with_census_and_filings,
)
from tractile.plans.eviction_maps import MAP_ORDER, build_map_features
from tractile.plans.loads import load_shapefile_layer
from tractile.sources.documents import write_documents
from tractile.sources.inputs import InputTables
from tractile.workspace import materialize, new_scratch_path


def publish_deliveries(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    output: str | None = None,
    feed: str | None = None,
    state: str | None = None,
    county: str | None = None,
    years: range = REPORTING_YEARS,
) -> DataFrame:
    """Ingest the shapefiles in ``folder`` and the court feed into tables, then publish one map per county.

    Writes the ``block_groups``, ``block_groups_quarantine`` and ``cases`` tables and the ``maps`` directory
    under ``output``. Maps use the most recently loaded area per geoid and the latest record per case.
    Rerunning with the same ``output`` fully overwrites the documents. Returns the published figures.
    """
    output = output or new_scratch_path(spark, "publish_deliveries")
    load_shapefile_layer(spark, folder, "block_groups", output)
    filing_upsert(spark, data_dir, output, feed)
    inputs = InputTables(
        spark,
        data_dir,
        {"block_groups": f"{output}/block_groups", "eviction_cases": f"{output}/cases"},
    )

    latest_areas = (
        inputs["block_groups"]
        .filter("geoid IS NOT NULL")
        .groupBy("geoid")
        .agg(expr("max_by(struct(*), gid) AS row"))
    )
    areas = materialize(filter_by_county(latest_areas.select("row.*"), state, county))
    areas = materialize(
        with_census_and_filings(inputs, areas, years).filter(rates.is_inhabited())
    )
    features = materialize(
        build_map_features(areas, years).select(
            *COUNTY_KEY, "section", "id", "gid", "feature"
        )
    )
    write_documents(
        features, f"{output}/maps", COUNTY_PATH_SQL, order=f"{MAP_ORDER}, gid"
    )

    yearly_counts = counts.explode_yearly_counts(
        areas.withColumn("centre", geometry.centroid()), years
    )
    rate = rates.filing_rate(places=0).alias("filing_rate")
    return yearly_counts.select(
        "geoid", "filing_year", *TENURE_COLUMNS, "n_filings", rate, "centre.*"
    )
