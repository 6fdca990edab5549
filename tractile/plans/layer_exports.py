"""Exports of whole boundary layers and shapefile deliveries as GeoJSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import geojson, geometry
from tractile.operators.census import COUNTY_KEY
from tractile.operators.features import concat_layers, with_attributes, with_feature
from tractile.plans.common import COUNTY_PATH_SQL
from tractile.sources import shapefile
from tractile.sources.documents import FEATURE_COLLECTION, write_documents
from tractile.sources.feature_collections import validate_written_documents
from tractile.sources.files import Folder, encode_file_name
from tractile.sources.inputs import BOUNDARY_LAYERS, InputTables
from tractile.sources.layer_store import to_wgs84
from tractile.sources.table import Table
from tractile.workspace import materialize, new_scratch_path


def county_feature_collections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only_county: str | None = None,
) -> DataFrame:
    """Publish the block groups as ``output/documents/<state>/<county>.geojson``, and return their index.

    Each document is read back and validated, and the results are upserted into ``output/index``.
    ``only_county``, a five-digit state and county FIPS code, refreshes only that document and its index entry.
    """
    output = output or new_scratch_path(spark, "county_feature_collections")
    folder, only_document = f"{output}/documents", ""
    layer = InputTables(spark, data_dir).with_all_columns("block_groups")
    if only_county is not None:
        state, county = only_county[:2], only_county[2:]
        layer = layer.filter((layer.statefp == state) & (layer.countyfp == county))
        only_document = f"{state}/{county}{FEATURE_COLLECTION.ending}"
        if layer.isEmpty():
            raise ValueError(f"County {only_county} has no block groups")
    features = with_feature(with_attributes(layer), "attributes").selectExpr(
        *COUNTY_KEY, "gid", "feature"
    )
    write_documents(materialize(features), folder, COUNTY_PATH_SQL, order="gid")

    validation_results = validate_written_documents(spark, folder, only_document)
    expected = layer.groupBy(*COUNTY_KEY).agg(expr("count(*) AS n_expected"))
    expected = expected.withColumn(
        "document", encode_file_name(COUNTY_PATH_SQL, FEATURE_COLLECTION.ending)
    )
    raise_error_sql = "raise_error(concat(document, ' is not whole GeoJSON'))"
    validated_count_sql = (
        f"IF(parses AND n_features = n_expected, n_features, {raise_error_sql})"
    )
    index = Table(spark, f"{output}/index", key=COUNTY_KEY)
    index.upsert(
        expected.join(validation_results, "document", "left").selectExpr(
            *COUNTY_KEY,
            f"{validated_count_sql} AS n_features",
            "n_null_geometries",
            "n_vertices",
            *geometry.BOUNDS,
            "document",
        )
    )
    return index.read().drop("document")


def layer_concat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write states, ZIP areas, block groups and council districts as one sequence of features.

    The files in ``output`` hold one feature per line and are ordered by file name.
    """
    inputs = InputTables(spark, data_dir)
    features = concat_layers(
        {name: inputs.with_all_columns(name) for name in BOUNDARY_LAYERS}
    )
    with Folder(
        spark, output or new_scratch_path(spark, "layer_concat")
    ).new_edition() as staging_path:
        features.select("feature").write.text(staging_path)
    return features


def convert_shapefiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert each valid shapefile dataset under ``folder`` to ``output/documents/<dataset>.geojson``.

    Returns one row per document. Skipped datasets are recorded with the reason in ``output/skipped``.
    """
    output = output or new_scratch_path(spark, "converted_shapefiles")
    files = shapefile.read_dataset_blocks(spark, folder)
    datasets = materialize(shapefile.inspect_datasets(files))
    Table(spark, f"{output}/skipped").overwrite(
        datasets.filter("status != 'ok'").selectExpr("dataset", "status")
    )

    records = to_wgs84(shapefile.read_records(files, datasets)).withColumn(
        "geom", geometry.round_coordinates()
    )
    features = records.withColumns(
        {"geometry": geojson.shape_to_geojson(), **geometry.bounds()}
    ).select(
        "dataset",
        "record_no",
        *geometry.BOUNDS,
        geometry.n_polygons().alias("n_polygons"),
        geometry.n_vertices().alias("n_vertices"),
        expr("try_cast(get_json_object(attributes, '$.pop') AS bigint) AS total_pop"),
        geojson.feature_to_geojson("record_no", "geometry", "attributes").alias(
            "feature"
        ),
    )
    valid_datasets = datasets.filter("status = 'ok'").select("dataset")
    features = materialize(
        features.unionByName(valid_datasets, allowMissingColumns=True)
    )
    write_documents(features, f"{output}/documents", "dataset", order="record_no")
    return features.groupBy("dataset").agg(
        expr("count(record_no) AS n_features"),
        expr("count(record_no) - count(n_vertices) AS n_null_geometries"),
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("n_polygons", "n_vertices", "total_pop")
        ),
        *geometry.aggregate_bounds(),
    )
