"""Read and validate GeoJSON FeatureCollections of polygons.

Documents with one feature per line, as written by :mod:`tractile.sources.documents`, are read in
splits and can be any size. Documents in any other layout are parsed as whole files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import geometry
from tractile.sources.documents import FEATURE_COLLECTION
from tractile.sources.files import list_files, read_binary_files, read_lines
from tractile.workspace import materialize, materialize_with_metrics

_FEATURE_SCHEMA = "type string, id string, properties string, geometry struct<type:string>, _corrupt_record string"
_POLYGON_SCHEMA = "array<array<array<double>>>"

# True if a document consists of a header, one feature per line (all but the last ending in a comma) and a footer.
_IS_LINE_LAYOUT_SQL = """min_by(role, place) = 'head' AND max_by(role, place) = 'tail'
    AND count_if(role IN ('head', 'tail', 'other')) = 2 AND count_if(role = 'last') <= 1
    AND coalesce(max_by(role, IF(role IN ('item', 'last'), place, NULL)), 'last') = 'last'"""


def _parse_features(df: DataFrame) -> DataFrame:
    """Replace the JSON ``text`` column with ``id``, ``properties``, ``source_type``, ``geom`` and any ``problem``."""

    def coordinates_sql(schema: str) -> str:
        return f"from_json(text, 'geometry struct<coordinates:{schema}>').geometry.coordinates"

    positions_sql = f"""CASE feature.geometry.type WHEN 'Polygon' THEN array({coordinates_sql(_POLYGON_SCHEMA)})
        WHEN 'MultiPolygon' THEN {coordinates_sql(f"array<{_POLYGON_SCHEMA}>")} END"""
    vertices_sql = "transform(ring, v -> named_struct('x', get(v, 0), 'y', get(v, 1)))"
    is_valid_ring_sql = "size(ring) >= 4 AND ring[0] = element_at(ring, -1) AND forall(ring, v -> v.x + v.y IS NOT NULL)"
    validation_error_sql = f"""CASE
        WHEN feature._corrupt_record IS NOT NULL OR NOT feature.type <=> 'Feature' THEN 'not_a_feature'
        WHEN feature.geometry IS NULL THEN NULL
        WHEN feature.geometry.type NOT IN ('Polygon', 'MultiPolygon') THEN 'unsupported_geometry'
        WHEN forall(geom, polygon -> forall(polygon, ring -> {is_valid_ring_sql})) THEN NULL
        ELSE 'bad_coordinates' END AS problem"""
    return (
        df.selectExpr(
            "*",
            f"from_json(text, '{_FEATURE_SCHEMA}', map('mode', 'PERMISSIVE')) AS feature",
        )
        .selectExpr(
            "*",
            f"transform({positions_sql}, polygon -> transform(polygon, ring -> {vertices_sql})) AS geom",
        )
        .selectExpr(
            "* EXCEPT (text, feature)",
            "feature.id",
            "feature.properties",
            "feature.geometry.type AS source_type",
            validation_error_sql,
        )
    )


def _read_lines(folder: str, files: DataFrame) -> DataFrame:
    """Return one row per line with its ``document``, byte offset (``place``), ``role`` and parsed feature."""
    lines = (
        read_lines(folder, files)
        .selectExpr("*", "string(line) AS value")
        .select(
            expr("path AS document"),
            "place",
            expr("trim(TRAILING ',' FROM value) AS text"),
            expr(
                f"""CASE WHEN value = '{FEATURE_COLLECTION.head}' THEN 'head'
            WHEN value = '{FEATURE_COLLECTION.tail}' THEN 'tail' WHEN NOT startswith(value, '{{') THEN 'other'
            WHEN endswith(value, '}},') THEN 'item' WHEN endswith(value, '}}') THEN 'last' ELSE 'other' END AS role"""
            ),
        )
    )
    return _parse_features(lines).selectExpr(
        "*", "role IN ('item', 'last') AS is_feature"
    )


def validate_written_documents(
    spark: SparkSession, folder: str, name: str = ""
) -> DataFrame:
    """Read back and validate the feature-per-line documents in ``folder``, or only ``name`` if given.

    Returns one row per ``document`` with a ``parses`` flag, ``n_features``, ``n_null_geometries``,
    ``n_vertices`` and the bounding box.
    """
    lines = _read_lines(folder, list_files(spark, folder, name))
    lines = lines.withColumns(
        {"n_vertices": geometry.n_vertices(), **geometry.bounds()}
    )
    return lines.groupBy("document").agg(
        expr(
            f"{_IS_LINE_LAYOUT_SQL} AND count_if(is_feature AND problem IS NOT NULL) = 0 AS parses"
        ),
        expr("count_if(is_feature) AS n_features"),
        expr("count_if(is_feature) - count(n_vertices) AS n_null_geometries"),
        expr("coalesce(sum(n_vertices), 0) AS n_vertices"),
        *geometry.aggregate_bounds(),
    )


def read_feature_collections(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the features of all valid documents under a folder, and the rejected documents with their ``problem``.

    Features have the columns ``document``, ``id``, ``properties`` (JSON text), ``source_type`` and ``geom``.
    Polygons are promoted to multipolygons. A document is rejected if any of its features is invalid.
    """
    columns = ["document", "id", "properties", "source_type", "geom", "problem"]
    files = list_files(spark, folder)
    lines = materialize(_read_lines(folder, files))
    is_line_layout = expr(
        f"{_IS_LINE_LAYOUT_SQL} AND count_if(is_feature AND problem = 'not_a_feature') = 0 AS by_lines"
    )
    fallback_documents = (
        lines.groupBy("document")
        .agg(is_line_layout)
        .filter("NOT by_lines")
        .select("document")
    )
    fallback_documents, metrics = materialize_with_metrics(
        fallback_documents, n=expr("count(*)")
    )
    features = lines.filter("is_feature").selectExpr(*columns)
    if metrics["n"]:
        fallback_rows = read_binary_files(
            spark,
            folder,
            files.join(fallback_documents.toDF("path"), "path", "left_semi"),
        )
        fallback_rows = _parse_features(_explode_document_features(fallback_rows))
        fallback_rows = fallback_rows.withColumn(
            "problem", expr("IF(is_collection, problem, 'not_a_feature_collection')")
        )
        features = materialize(
            features.join(fallback_documents, "document", "left_anti").union(
                fallback_rows.selectExpr(*columns)
            )
        )
    rejected = (
        features.filter("problem IS NOT NULL")
        .groupBy("document")
        .agg(expr("min(problem) AS problem"))
    )
    return features.drop("problem").join(rejected, "document", "left_anti"), rejected


def _explode_document_features(documents: DataFrame) -> DataFrame:
    """Return one ``text`` row per feature, or one row with null text if a document is not a FeatureCollection."""
    parsed = documents.selectExpr(
        "path AS document",
        "inline(array(from_json(string(content), 'type string, features array<string>, _corrupt_record string')))",
    )
    is_collection_sql = "_corrupt_record IS NULL AND type <=> 'FeatureCollection' AND features IS NOT NULL"
    return parsed.selectExpr(
        "document",
        f"{is_collection_sql} AS is_collection",
        f"explode(IF({is_collection_sql}, features, array(NULL))) AS text",
    )
