"""Jobs that validate, repair and update boundary layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import geojson, geometry, text
from tractile.operators import counts, merging, repair, shape_join
from tractile.operators.conflation import resolve_slivers, snap_to_borders
from tractile.operators.counts import REPORTING_YEARS
from tractile.operators.point_join import ShapeIndex
from tractile.operators.validity import STRUCTURAL_ERROR_SQL, with_validity
from tractile.sources import shapefile
from tractile.sources.inputs import InputTables
from tractile.sources.table import Table
from tractile.workspace import materialize, new_scratch_path

# A geometry is unchanged if the symmetric difference of its versions is at most this fraction of the old area.
SAME_SHAPE_TOLERANCE = 0.0001

# Start position (1-based) and length of each geoid component.
_GEOID_PARTS = {
    "statefp": (1, 2),
    "countyfp": (3, 3),
    "tractce": (6, 6),
    "blkgrpce": (12, 1),
}
_GEOID_PART_EXPRS = [
    f"substr(geoid, {start}, {length}) AS {name}"
    for name, (start, length) in _GEOID_PARTS.items()
]


def _load_put_edits(inputs: InputTables) -> DataFrame:
    return (
        inputs["boundary_edits"].filter("edit_kind = 'put'").dropDuplicates(["edit_id"])
    )


def validate_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits by ``edit_id`` and add a rejection ``reason``, which is null for accepted edits."""
    reason_sql = """CASE WHEN geoid IS NULL THEN 'no_geoid' WHEN edit_kind = 'drop' THEN NULL
        WHEN edit_kind = 'put' THEN nullif(status, 'valid') ELSE 'unknown_kind' END AS reason"""
    return with_validity(edits.dropDuplicates(["edit_id"])).selectExpr(
        "* EXCEPT (status)", reason_sql
    )


def _get_latest_accepted_edits(
    validated_edits: DataFrame, *group_columns: str
) -> DataFrame:
    """Return ``edited_at``, ``edit_id`` and ``geom`` (null for drops) of each group's latest accepted edit."""
    latest_edit_sql = "max_by(struct(edited_at, edit_id, IF(edit_kind = 'put', geom, NULL) AS geom), struct(edited_at, edit_id))"
    return (
        validated_edits.filter("reason IS NULL")
        .groupBy(*group_columns)
        .agg(expr(f"{latest_edit_sql} AS edit"))
        .selectExpr(*group_columns, "edit.*")
    )


def geometry_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each hand-drawn geometry's first validation error and write invalid rows to ``output/quarantine``."""
    validated_edits = materialize(
        with_validity(_load_put_edits(InputTables(spark, data_dir)))
    )
    quarantine = Table(
        spark, f"{output or new_scratch_path(spark, 'geometry_validation')}/quarantine"
    )
    quarantine.overwrite(validated_edits.filter("status != 'valid'"))
    return validated_edits.selectExpr("edit_id", "geoid", "status")


def geometry_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hand-drawn outlines to valid geometries of the enclosed area, rounded to nine decimals.

    The outcome is 'unchanged', 'repaired', or 'lost' if no area is enclosed or a vertex is invalid.
    """
    edits = _load_put_edits(InputTables(spark, data_dir)).select("edit_id", "geom")
    outcome_sql = "CASE WHEN status = 'valid' THEN 'unchanged' WHEN geom IS NULL THEN 'lost' ELSE 'repaired' END AS outcome"
    repaired = repair.make_valid(edits, "edit_id").select(
        "edit_id", expr(outcome_sql), geometry.area().alias("area"), "geom"
    )
    return repair.round_and_repair(repaired).select(
        "edit_id", "outcome", "area", geojson.shape_to_geojson().alias("geometry")
    )


def boundary_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each area's latest accepted edit into the copy of the block groups in ``output/layer``.

    Rejected edits are written to ``output/quarantine`` with the reason. Only edits newer than an area's
    stored edit are applied, so replayed and late-arriving edits are safe. To support this, deleted areas
    remain in the table as tombstones marked ``dropped``.
    """
    inputs = InputTables(spark, data_dir)
    output = output or new_scratch_path(spark, "boundary_merge")
    layer = Table(spark, f"{output}/layer", key=["geoid"])
    if not layer.exists():
        default_edit_exprs = (
            "timestamp(NULL) AS edited_at",
            "bigint(NULL) AS edit_id",
            "false AS dropped",
        )
        layer.overwrite(inputs["block_groups"].selectExpr("*", *default_edit_exprs))
    validated_edits = materialize(validate_edits(inputs["boundary_edits"]))
    Table(spark, f"{output}/quarantine").overwrite(
        validated_edits.filter("reason IS NOT NULL")
    )

    edit_exprs = ("geom", "edited_at", "edit_id", "geom IS NULL AS dropped")
    layer.upsert(
        merging.with_existing_row(
            layer,
            _get_latest_accepted_edits(validated_edits, "geoid"),
            ["gid", "namelsad", "edited_at", "edit_id"],
        )
        .filter("struct(edited_at, edit_id) > struct(stored.edited_at, stored.edit_id)")
        .selectExpr(
            "stored.gid", "geoid", *_GEOID_PART_EXPRS, "stored.namelsad", *edit_exprs
        )
    )
    metrics = {"n_vertices": geometry.n_vertices(), "area": geometry.area()}
    return (
        layer.read()
        .filter("NOT dropped")
        .withColumns(metrics)
        .selectExpr("geoid", "gid", "edit_id", *metrics)
    )


def layer_edition_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a new layer edition into the copy of the block groups in ``output`` and report each area's status.

    The status is 'added', 'changed', 'same' or 'not_delivered'; only added and changed areas are written.
    Incoming records are deduplicated by geoid, keeping the last by dataset and record number.
    """
    inputs = InputTables(spark, data_dir)
    layer = Table(
        spark, output or new_scratch_path(spark, "layer_edition_upsert"), key=["geoid"]
    )
    if not layer.exists():
        layer.overwrite(inputs["block_groups"])
    files = inputs["boundary_files"]
    existing = layer.read()
    incoming = materialize(
        shapefile.read_records(files, shapefile.inspect_datasets(files))
        .selectExpr(
            "*", "json_tuple(attributes, 'geoid', 'namelsad') AS (geoid, namelsad)"
        )
        .filter("geoid IS NOT NULL")
        .groupBy("geoid")
        .agg(
            expr("max_by(struct(namelsad, geom), struct(dataset, record_no)) AS record")
        )
        .selectExpr("geoid", "record.*")
    )

    intersections = shape_join.intersect_versions(
        existing, incoming.filter(f"{STRUCTURAL_ERROR_SQL} IS NULL"), "geoid"
    )
    symmetric_difference_sql = "old_area + new_area - 2 * coalesce(shared_area, 0)"
    status_sql = f"""CASE WHEN is_old IS NULL THEN 'added' WHEN is_new IS NULL THEN 'not_delivered'
        WHEN coalesce(old_area, new_area) IS NULL OR {symmetric_difference_sql} <= {SAME_SHAPE_TOLERANCE} * old_area THEN 'same'
        ELSE 'changed' END AS status"""
    report = materialize(
        existing.select(
            "geoid", "gid", expr("true AS is_old"), geometry.area().alias("old_area")
        )
        .join(
            incoming.select(
                "geoid", expr("true AS is_new"), geometry.area().alias("new_area")
            ),
            "geoid",
            "full",
        )
        .join(intersections, "geoid", "left")
        .selectExpr("geoid", "gid", status_sql, "old_area", "new_area")
    )
    changes = incoming.join(report.filter("status IN ('added', 'changed')"), "geoid")
    layer.upsert(
        changes.selectExpr("gid", "geoid", *_GEOID_PART_EXPRS, "namelsad", "geom")
    )
    return report.drop("gid")


def filings_by_boundary_date(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Count filings per area and year using the boundary version in effect on the filing date."""
    inputs = InputTables(spark, data_dir)
    validated_edits = validate_edits(inputs["boundary_edits"]).withColumn(
        "since", text.utc_date("edited_at")
    )
    # Keep at most one version per area and day to bound the window partition size for frequently edited areas.
    daily_edits = _get_latest_accepted_edits(validated_edits, "geoid", "since").select(
        "geoid", "since", "geom"
    )
    versions = daily_edits.union(
        inputs["block_groups"].selectExpr("geoid", "date(NULL)", "geom")
    )
    versions = materialize(
        versions.selectExpr(
            "*", "lead(since) OVER (PARTITION BY geoid ORDER BY since) AS until"
        )
    )

    daily_counts = (
        counts.filter_geocoded_filings(inputs["eviction_cases"], years)
        .groupBy("x", "y", "filing_date")
        .count()
    )
    return (
        ShapeIndex.build(versions, ["geoid", "since", "until"])
        .containing(
            daily_counts,
            where="(since IS NULL OR since <= filing_date) AND (until IS NULL OR filing_date < until)",
        )
        .groupBy("geoid", expr("year(filing_date) AS filing_year"))
        .agg(expr("sum(count) AS n_filings"))
    )


def district_conflation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0001
) -> DataFrame:
    """Snap council district boundaries to census boundaries within ``tolerance`` degrees and remove slivers.

    Edges that cut through a block group are not moved. Returns a valid geometry for every district,
    with counts of moved and inserted vertices and the area before and after. Districts thin enough
    to collapse when snapped keep their original geometry.
    """
    inputs = InputTables(spark, data_dir)
    districts = inputs["council_districts"]
    block_groups = inputs["block_groups"]
    snapped = repair.make_valid(
        snap_to_borders(districts, block_groups, tolerance), "gid"
    ).filter("geom IS NOT NULL")
    conflated = snapped.drop("geom").join(
        resolve_slivers(snapped, block_groups, tolerance).hint("merge"), "gid"
    )
    change_columns = ["n_moved", "n_inserted", "max_shift"]
    joined = (
        districts.withColumnRenamed("geom", "original")
        .join(conflated.hint("merge"), "gid", "left")
        .fillna(0, change_columns)
        .withColumn("geom", expr("coalesce(geom, original)"))
    )
    result_columns = {
        "area_before": geometry.area("original"),
        "area": geometry.area(),
        "geometry": geojson.shape_to_geojson(),
    }
    return joined.withColumns(result_columns).selectExpr(
        "gid", "city", "district_no", *change_columns, *result_columns
    )
