"""Validate shapefile datasets and read their records as rows.

The input is either one row per file with a relative ``path`` and its ``content``, or the file blocks
returned by :func:`read_dataset_blocks`. A *dataset* is a path without its extension. Files are streamed,
so Python memory usage does not grow with file size. They are split into chunks of records before the
shuffle, so that decoding is distributed across many tasks even when dataset sizes are skewed.
"""

import json
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions.geometry import SHAPE_TYPE
from tractile.kernels import esri, ragged
from tractile.kernels.shapes import Shapes
from tractile.operators.batches import Expansion, apply_arrow_udf, expand_rows
from tractile.operators.ranking import with_preceding_total
from tractile.sources.files import (
    split_into_blocks,
    list_files,
    read_blocks,
    scan_files,
)
from tractile.sources.layer_store import NAD83, WGS84

METADATA_EXTENSION = "shp.iso.xml"
REQUIRED_EXTENSIONS = ("shp", "dbf", METADATA_EXTENSION)
RECORDS_PER_CHUNK = 200
MAX_ATTRIBUTES = 2000

_FILE_COLUMNS = {"dataset": "string", "ending": "string"}
_IS_TEXT_SQL = f"ending IN ('cpg', '{METADATA_EXTENSION}')"
_EXTENSION_PATTERN = r"\.(shp\.iso\.xml|shp|shx|dbf|cpg)\z"
_FIELD_TYPE = pa.struct(
    {"name": pa.string(), "type": pa.string(), "start": pa.int32(), "stop": pa.int32()}
)
_SUMMARY_TYPE = pa.struct(
    {
        "n_records": pa.int64(),
        "flagged": pa.list_(pa.int32()),
        "fields": pa.list_(_FIELD_TYPE),
    }
)


def filter_dataset_files(files: DataFrame) -> DataFrame:
    """Filter to shapefile component files, and add ``dataset`` and ``ending`` (file extension) columns."""
    return files.filter(f"path RLIKE r'{_EXTENSION_PATTERN}'").selectExpr(
        "*",
        f"regexp_replace(path, r'{_EXTENSION_PATTERN}', '') AS dataset",
        f"regexp_extract(path, r'{_EXTENSION_PATTERN}') AS ending",
    )


def read_dataset_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dataset files under a folder as blocks for :func:`inspect_datasets` and :func:`read_records`."""
    return read_blocks(
        folder, filter_dataset_files(list_files(spark, folder)), whole=_IS_TEXT_SQL
    )


def _ensure_blocks(files: DataFrame) -> DataFrame:
    files = filter_dataset_files(files)
    return (
        files
        if {"n_bytes", "place"} <= set(files.columns)
        else split_into_blocks(files, whole=_IS_TEXT_SQL)
    )


def extract_declared_srid(content_sql: str = "content") -> Column:
    """Extract the first EPSG code in a metadata file's reference system element, ignoring codes elsewhere."""
    tag = "gmd:referenceSystemIdentifier"
    xml_without_comments = (
        f"regexp_replace(string({content_sql}), '(?s)<!--.*?-->', '')"
    )
    elements = rf"regexp_extract_all({xml_without_comments}, r'(?s)<{tag}(?:\s[^>]*)?(?<!/)>(.*?)</{tag}\s*>')"
    return expr(
        rf"try_cast(regexp_extract(array_join({elements}, '|'), r'EPSG::\s*([0-9]+)') AS int)"
    )


def _summarize_file(ending: str, stream: BinaryIO, n_bytes: int | None) -> dict | None:
    """Return the record count, indices of null shapes or deleted rows, and DBF fields, or None if unreadable."""
    if n_bytes is None or ending not in ("shp", "dbf"):
        return None
    n_records, flagged_indices = 0, []
    try:
        if ending == "shp":
            fields, flags = None, (
                not esri.parse_shape_rings(record)[0]
                for record in esri.read_shape_records(stream, n_bytes)
            )
        else:
            fields, records = esri.read_attribute_records(stream, n_bytes)
            flags = (record.startswith(esri.DBF_DELETED) for record in records)
        for flag in flags:
            if flag:
                flagged_indices.append(n_records)
            n_records += 1
    except esri.PARSE_ERRORS:
        return None
    return {"n_records": n_records, "flagged": flagged_indices, "fields": fields}


def _inspect_file(
    dataset: str,
    ending: str,
    srid: int | None,
    encoding: str | None,
    stream: BinaryIO,
    n_bytes: int | None,
) -> Iterator[tuple]:
    yield dataset, ending, srid, encoding, n_bytes, _summarize_file(
        ending, stream, n_bytes
    )


def _codec_names(declared: pa.Array) -> pa.Array:
    return pa.array(map(esri.codec_name, declared.to_pylist()), pa.string())


def inspect_datasets(files: DataFrame) -> DataFrame:
    """Return one row per dataset with its ``status``, sizes and the metadata :func:`read_records` needs.

    The status is the first of 'missing_file', 'damaged', 'count_mismatch' and 'bad_srid' that
    applies, or 'ok'. Attributes in an unknown encoding cannot be read, so they count as damaged.
    Each file is inspected in the task that reads it, and only its summary is shuffled.
    """
    derived_columns = {
        "srid": extract_declared_srid(
            f"IF(ending = '{METADATA_EXTENSION}', content, NULL)"
        ),
        "encoding": expr("IF(ending = 'cpg', make_valid_utf8(string(content)), NULL)"),
        "content": expr("IF(ending IN ('shp', 'dbf'), content, NULL)"),
    }
    blocks = _ensure_blocks(files).withColumns(derived_columns)
    passthrough_columns = _FILE_COLUMNS | {"srid": "int32", "encoding": "string"}
    datasets = (
        scan_files(
            blocks,
            _inspect_file,
            passthrough_columns,
            **passthrough_columns,
            n_bytes="int64",
            summary=_SUMMARY_TYPE,
        )
        .groupBy("dataset")
        .agg(
            expr("int(count(*)) AS n_files"),
            expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
            expr(
                f"count_if(ending IN {REQUIRED_EXTENSIONS} AND n_bytes IS NOT NULL) AS n_required"
            ),
            expr("first(IF(ending = 'shp', summary, NULL), true) AS shp"),
            expr("first(IF(ending = 'dbf', summary, NULL), true) AS dbf"),
            expr("max(encoding) AS encoding"),
            expr("max(srid) AS srid"),
        )
        .withColumn("encoding", apply_arrow_udf(_codec_names, "string", "encoding"))
    )
    status_sql = f"""CASE
        WHEN n_required < {len(REQUIRED_EXTENSIONS)} THEN 'missing_file'
        WHEN shp IS NULL OR dbf IS NULL OR encoding IS NULL THEN 'damaged'
        WHEN shp.n_records != dbf.n_records THEN 'count_mismatch'
        WHEN srid IN ({NAD83}, {WGS84}) THEN 'ok' ELSE 'bad_srid' END AS status"""
    return datasets.selectExpr(
        "dataset",
        status_sql,
        "n_files",
        "n_bytes",
        "IF(status = 'ok', dbf.n_records, NULL) AS n_records",
        "IF(status = 'ok', bigint(size(dbf.flagged)), NULL) AS n_deleted",
        "IF(status = 'ok', bigint(size(array_except(shp.flagged, dbf.flagged))), NULL) AS n_null_shapes",
        "srid",
        "encoding",
        "dbf.fields",
        "dbf.flagged AS deleted",
    )


def _split_into_chunks(
    dataset: str, ending: str, stream: BinaryIO, n_bytes: int
) -> Iterator[tuple]:
    with suppress(*esri.PARSE_ERRORS):
        records = (
            esri.read_shape_records(stream, n_bytes)
            if ending == "shp"
            else esri.read_attribute_records(stream, n_bytes)[1]
        )
        for chunk_index, chunk in enumerate(batched(records, RECORDS_PER_CHUNK)):
            yield dataset, ending, chunk_index * RECORDS_PER_CHUNK, list(chunk)


def _decode_chunks(chunks: pa.RecordBatch) -> Iterator[Expansion]:
    record_keys = []
    attributes = []
    ring_row_indices = []
    ring_sizes = []
    points = []
    for chunk_index, chunk in enumerate(chunks.to_pylist()):
        fields, codec = [esri.DbfField(**field) for field in chunk["fields"]], chunk[
            "encoding"
        ]
        active_indices = [
            i
            for i, record in enumerate(chunk["dbf"])
            if not record.startswith(esri.DBF_DELETED)
        ]
        for gid, i in enumerate(active_indices, chunk["preceding"] + 1):
            values = {
                field.name: esri.parse_attribute_value(chunk["dbf"][i], field, codec)
                for field in fields
            }
            attributes.append(
                json.dumps(values, ensure_ascii=False, separators=(",", ":"))
            )
            sizes, vertices = esri.parse_shape_rings(chunk["shp"][i])
            ring_row_indices += [len(record_keys)] * len(sizes)
            ring_sizes += sizes
            points.append(vertices)
            record_keys.append((chunk_index, chunk["skipped"] + i + 1, gid))
    if record_keys:
        chunk_index, record_no, gid = np.array(record_keys).T
        rings = (
            np.concatenate(points),
            ragged.counts_to_offsets(ring_sizes),
            np.array(ring_row_indices, np.int64),
        )
        geom = Shapes.from_rings(*rings, len(record_keys), shell_sign=-1).to_arrow()
        yield chunk_index, {
            "record_no": record_no.astype(np.int32),
            "gid": gid,
            "attributes": attributes,
            "geom": geom,
        }


def read_records(
    files: DataFrame, datasets: DataFrame, numbered: bool = False
) -> DataFrame:
    """Read the non-deleted records of the ``datasets`` that :func:`inspect_datasets` marked 'ok'.

    Columns are ``dataset``, ``record_no`` (the 1-based position in the file), the declared ``srid``,
    ``attributes`` as a JSON object, and ``geom``, with clockwise rings treated as shells. If ``numbered``
    is set, also add ``gid``, a 1-based global row number ordered by dataset and position.
    """
    valid_datasets = datasets.filter("status = 'ok' AND n_records > 0")
    if numbered:
        valid_datasets = with_preceding_total(
            valid_datasets, [], ["dataset"], "n_records - n_deleted"
        )
    chunk_metadata = valid_datasets.selectExpr(
        "*", f"explode(sequence(0, n_records - 1, {RECORDS_PER_CHUNK})) AS skipped"
    ).selectExpr(
        "dataset",
        "skipped",
        "srid",
        "encoding",
        "fields",
        f"{'preceding + skipped - size(filter(deleted, i -> i < skipped))' if numbered else '0'} AS preceding",
    )
    blocks = _ensure_blocks(files).filter(
        "ending IN ('shp', 'dbf') AND n_bytes IS NOT NULL"
    )
    chunks = (
        scan_files(
            blocks,
            _split_into_chunks,
            _FILE_COLUMNS,
            **_FILE_COLUMNS,
            skipped="int64",
            records=pa.list_(pa.binary()),
        )
        .groupBy("dataset", "skipped")
        .agg(
            *(
                expr(
                    f"first(IF(ending = '{extension}', records, NULL), true) AS {extension}"
                )
                for extension in ("shp", "dbf")
            )
        )
        .join(chunk_metadata.hint("merge"), ["dataset", "skipped"])
    )
    decoded_schema = f"record_no int, gid long, attributes string, geom {SHAPE_TYPE}"
    records = expand_rows(chunks, _decode_chunks, ["dataset", "srid"], decoded_schema)
    return records if numbered else records.drop("gid")


def infer_attribute_schema(datasets: DataFrame) -> dict[str, str]:
    """Return the name and Spark type of every attribute declared by an 'ok' dataset.

    When types conflict across datasets, bigint and double widen to double; any other mix becomes string.
    """
    declared = (
        datasets.filter("status = 'ok'")
        .selectExpr("posexplode(fields) AS (position, field)")
        .groupBy("field.name")
        .agg(
            expr("sort_array(collect_set(field.type)) AS types"),
            expr("avg(position) AS position"),
        )
        .orderBy("position", "name")
        .take(MAX_ATTRIBUTES + 1)
    )
    if len(declared) > MAX_ATTRIBUTES:
        raise ValueError(
            f"The datasets declare more than {MAX_ATTRIBUTES} different attributes"
        )
    type_promotions = {("bigint", "double"): "double"}
    return {
        name: (
            types[0] if len(types) == 1 else type_promotions.get(tuple(types), "string")
        )
        for name, types, _ in declared
    }
