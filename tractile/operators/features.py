"""Serialize rows with geometries as GeoJSON features."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tractile.functions import geojson, geometry
from tractile.functions.text import quoted
from tractile.operators.ranking import with_row_number


def with_feature(
    layer: DataFrame,
    properties: Sequence[str] | str = (),
    written: Column | None = None,
) -> DataFrame:
    """Add ``feature``, a GeoJSON Feature string with the row's ``id``, geometry and the given properties.

    ``properties`` names several columns or a single struct column. ``geom`` is replaced with the output geometry
    ``written`` (by default, ``geom`` rounded to nine decimals), and ``n_vertices`` and ``area`` are computed from it.
    Null properties are preserved, and a null shape is serialized as a null geometry.
    """
    layer = layer.withColumn(
        "geom", geometry.round_coordinates() if written is None else written
    )
    json_cols = {
        "_geometry": geojson.shape_to_geojson(),
        "_properties": geojson.record_to_json(properties),
    }
    output_cols = {
        "n_vertices": geometry.n_vertices(),
        "area": geometry.area(),
        "feature": geojson.feature_to_geojson("id", "_geometry", "_properties"),
    }
    return layer.withColumns(json_cols).withColumns(output_cols).drop(*json_cols)


def with_attributes(layer: DataFrame) -> DataFrame:
    """Add ``id`` (``gid`` as a string) and ``attributes`` (all columns except ``gid`` and ``geom``) to a boundary layer."""
    columns_sql = ", ".join(
        quoted(name) for name in layer.columns if name not in ("gid", "geom")
    )
    return layer.withColumns(
        {"id": expr("string(gid)"), "attributes": expr(f"struct({columns_sql})")}
    )


def concat_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Union the features of layers with different schemas, sorted by layer and then by ``gid``.

    Properties are serialized to JSON before the union, so no feature gains another layer's columns.
    """

    def normalize_layer(layer_no: int, name: str, layer: DataFrame) -> DataFrame:
        layer = with_attributes(layer)
        property_names = sorted(layer.schema["attributes"].dataType.names)
        null_count_sql = " + ".join(
            [
                "0",
                *(
                    f"int(attributes.{quoted(field)} IS NULL)"
                    for field in property_names
                ),
            ]
        )
        return layer.select(
            lit(layer_no).alias("layer_no"),
            lit(name).alias("layer"),
            "gid",
            "id",
            lit(",".join(property_names)).alias("property_names"),
            expr(f"{null_count_sql} AS n_null_properties"),
            geojson.record_to_json("attributes").alias("properties"),
            "geom",
        )

    combined = reduce(
        DataFrame.union,
        (
            normalize_layer(layer_no, *item)
            for layer_no, item in enumerate(layers.items())
        ),
    )
    features = (
        combined.orderBy("layer_no", "gid")
        .withColumn("geom", geometry.round_coordinates())
        .withColumns(
            {
                "geometry": geojson.shape_to_geojson(),
                "n_vertices": coalesce(geometry.n_vertices(), lit(0)),
            }
        )
        .withColumn(
            "feature", geojson.feature_to_geojson("id", "geometry", "properties")
        )
    )
    detail_cols = ("property_names", "n_null_properties", "n_vertices", "feature")
    numbered = with_row_number(
        features.selectExpr("layer", "id", *detail_cols), "feature_no"
    )
    return numbered.selectExpr("layer", "id", "feature_no", *detail_cols)
