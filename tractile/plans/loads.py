"""Jobs that ingest delivered files into tables and quarantine invalid input."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, from_json, year

from tractile.functions import geometry, text
from tractile.sources import filing_csv, key_lists, shapefile
from tractile.sources.feature_collections import read_feature_collections
from tractile.sources.inputs import InputTables
from tractile.sources.layer_store import NAD83, WGS84, read_layer, write_layer
from tractile.sources.table import Table
from tractile.streaming.feed import process_available_batches
from tractile.workspace import materialize, new_scratch_path

# No court record we receive predates this; earlier dates are placeholders entered by clerks.
EARLIEST_FILING_DATE = "2000-01-01"

_LAYER_COLUMNS = ("dataset", "record_no", "gid", "srid", "geom", *geometry.BOUNDS)


def srid_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each delivered dataset's SRID from its metadata, and report how it must be handled on load."""
    metadata = shapefile.filter_dataset_files(
        InputTables(spark, data_dir)["boundary_files"]
    )
    metadata = metadata.filter(
        f"endswith(path, '.{shapefile.METADATA_EXTENSION}')"
    ).withColumn("srid", shapefile.extract_declared_srid())
    treatment_sql = f"""CASE WHEN srid IS NULL THEN 'unknown' WHEN srid = {WGS84} THEN 'keep'
        WHEN srid = {NAD83} THEN 'reproject' ELSE 'unsupported' END"""
    return metadata.selectExpr("dataset", "srid", f"{treatment_sql} AS treatment")


def shapefile_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivered shapefile datasets can be loaded, and why the others fail validation."""
    datasets = shapefile.inspect_datasets(
        InputTables(spark, data_dir)["boundary_files"]
    )
    return datasets.selectExpr(
        "dataset",
        "status",
        "n_files",
        "n_bytes",
        "n_records",
        "n_deleted",
        "n_null_shapes",
    )


def load_shapefile_layer(
    spark: SparkSession, folder: str, table: str, warehouse: str | None = None
) -> DataFrame:
    """Load the shapefiles under ``folder`` into the stored layer ``warehouse/table``, in WGS 84.

    The layer has a column for every attribute that a dataset declares; names that collide with the layer's
    own columns get the prefix ``dbf_``. Invalid datasets are recorded in ``<table>_quarantine`` with the
    reason. Each run fully overwrites both tables, so it is safe to rerun after an interruption.
    """
    path = f"{warehouse or new_scratch_path(spark, 'warehouse')}/{table}"
    files = shapefile.read_dataset_blocks(spark, folder)
    datasets = materialize(shapefile.inspect_datasets(files))
    Table(spark, f"{path}_quarantine").overwrite(
        datasets.filter("status != 'ok'").selectExpr("dataset", "status")
    )

    layer = shapefile.read_records(files, datasets, numbered=True)
    attribute_types = shapefile.infer_attribute_schema(datasets)
    attribute_schema = f"struct<{', '.join(f'{text.quoted(name)}: {data_type}' for name, data_type in attribute_types.items())}>"
    attribute_exprs = (
        f"attributes.{text.quoted(name)} AS {text.quoted(f'dbf_{name}' if name in _LAYER_COLUMNS else name)}"
        for name in attribute_types
    )
    layer = layer.withColumn("attributes", from_json("attributes", attribute_schema))
    write_layer(
        materialize(
            layer.selectExpr(
                "dataset", "record_no", "gid", *attribute_exprs, "srid", "geom"
            )
        ),
        path,
    )
    return read_layer(spark, path)


def load_geojson_layer(
    spark: SparkSession,
    folder: str,
    table: str,
    properties: str,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the FeatureCollections under ``folder`` into the stored layer ``warehouse/table``.

    ``properties`` is the DDL schema of the feature properties to load, e.g. ``"city string"``. Shells are
    oriented counter-clockwise and holes clockwise, and ``n_reversed`` counts the reversed rings.
    Documents that are not GeoJSON are recorded in ``<table>_quarantine`` with the reason.
    """
    path = f"{warehouse or new_scratch_path(spark, 'warehouse')}/{table}"
    features, rejected = read_feature_collections(spark, folder)
    Table(spark, f"{path}_quarantine").overwrite(rejected)
    layer = features.withColumn(
        "properties", from_json("properties", properties)
    ).select(
        "id",
        "properties.*",
        "source_type",
        geometry.count_misoriented_rings().alias("n_reversed"),
        geometry.orient_rings().alias("geom"),
    )
    write_layer(layer, path)
    return read_layer(spark, path)


def load_filing_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally load the CSV files in ``folder`` into ``output/filings``, partitioned by filing year.

    Rows that cannot be parsed or have an invalid date are written to ``output/rejected`` with the reason.
    Previously loaded files are skipped. Returns summary counts for each year and for the rejected rows.
    """
    output = output or new_scratch_path(spark, "filing_load")
    accepted = Table(spark, f"{output}/filings", partition_by=["filing_year"])
    rejected = Table(spark, f"{output}/rejected")
    reason_sql = f"""CASE WHEN unparsed IS NOT NULL THEN 'unparsed' WHEN filing_date IS NULL THEN 'no_date'
        WHEN filing_date < DATE '{EARLIEST_FILING_DATE}' THEN 'too_early'
        WHEN filing_date > received_on THEN 'after_receipt' END AS reason"""
    filing_stream = filing_csv.stream_filing_files(spark, folder).withColumn(
        "received_on", text.utc_date("received_at")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        valid_rows = batch.filter("reason IS NULL").withColumn(
            "filing_year", year("filing_date")
        )
        accepted.append(
            valid_rows.drop("reason", "unparsed").hint("rebalance", "filing_year"),
            batch_id,
        )
        rejected.append(batch.filter("reason IS NOT NULL"), batch_id)

    process_available_batches(
        filing_stream.selectExpr("* EXCEPT (received_on)", reason_sql),
        write_batch,
        output,
    )
    stored_rows = (
        accepted.read()
        .selectExpr("*", "string(filing_year) AS destination")
        .unionByName(
            rejected.read().selectExpr("*", "'rejected' AS destination"),
            allowMissingColumns=True,
        )
    )
    return stored_rows.groupBy("destination").agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT case_id) AS n_cases"),
        expr("count(defendant_address) AS n_addresses"),
        count_if(geometry.is_valid_point()).alias("n_points"),
        expr("coalesce(sum(length(defendant_address)), 0) AS address_chars"),
    )


def resolve_key_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the key lists in ``folder/<layer>/`` and resolve each distinct key to the gid of the matching area.

    The gid is null for unmatched keys, and for layers other than 'state' and 'zip'.
    """
    inputs = InputTables(spark, data_dir)
    requests = key_lists.read_key_files(spark, folder).selectExpr(
        "substr(path, instr(path, '/') + 1) AS path",
        "substring_index(path, '/', 1) AS layer",
        "content",
    )
    area_lookups = (
        inputs[table].selectExpr(f"'{layer}' AS layer", f"{column} AS area_key", "gid")
        for layer, (table, column) in key_lists.KEY_COLUMNS.items()
    )
    keys = key_lists.parse_request_keys(requests).join(
        reduce(DataFrame.union, area_lookups), ["layer", "area_key"], "left"
    )
    return keys.selectExpr("path", "area_key", "layer", "n_listed", "gid")
