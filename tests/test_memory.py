"""Tests that Python worker memory stays bounded regardless of file or table size."""

import io
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.drawing import box
from tests.shapefiles import dataset, shp_bytes, write_files
from tractile.operators.batches import apply_arrow_udf, expand_rows
from tractile.plans import loads
from tractile.sources import files, shapefile
from tractile.sources.table import Table

SHELL = box(0, 0, 9, 9)[::-1]


def test_shapefile_inspection_and_chunking_stream_records():
    content = shp_bytes([[SHELL]] * 5000)
    tracemalloc.start()
    try:
        summary = shapefile._summarize_file("shp", io.BytesIO(content), len(content))
        chunks = shapefile._split_into_chunks(
            "large", "shp", io.BytesIO(content), len(content)
        )
        n_chunked_records = sum(len(records) for *_, records in chunks)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert summary["n_records"] == n_chunked_records == 5000
    assert peak_bytes < len(content) / 4


def test_records_spanning_blocks_load_from_directories_and_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "BLOCK_BYTES", 61)
    shapes = [[box(0, 0, k + 1, 1)[::-1]] for k in range(9)]
    rows = [(k, "Peña", k) for k in range(9)]
    delivery = (
        dataset("sound", shapes, rows, deleted=[4])
        | dataset("cut", shapes, rows)
        | {"sound.shx": bytes(172)}
    )
    # Intentionally truncate this file so its dataset is quarantined.
    delivery["cut.shp"] = delivery["cut.shp"][:-8]
    input_dir = write_files(tmp_path / "in", delivery)
    blocks = (
        shapefile.read_dataset_blocks(spark, input_dir)
        .filter("NOT endswith(path, '.xml')")
        .collect()
    )
    assert max(len(block.content) for block in blocks) == 61

    loaded_df = loads.load_shapefile_layer(spark, input_dir, "areas", str(tmp_path))
    files_df = spark.createDataFrame(
        list(delivery.items()), "path string, content binary"
    )
    for layer_df in (
        loaded_df,
        shapefile.read_records(files_df, shapefile.inspect_datasets(files_df)),
    ):
        actual = layer_df.selectExpr(
            "dataset", "record_no", "array_max(geom[0][0].x)"
        ).collect()
        assert sorted(actual) == [("sound", k, k) for k in range(1, 10) if k != 5]
    assert Table(spark, f"{tmp_path}/areas_quarantine").read().collect() == [
        ("cut", "damaged")
    ]


def test_binary_files_are_reassembled_from_blocks_on_write(spark, tmp_path):
    contents = {
        str(size): random.Random(size).randbytes(size)
        for size in (0, 1, files.BLOCK_BYTES, 5_000_001)
    }
    files_df = spark.createDataFrame(
        list(contents.items()), "path string, content binary"
    ).coalesce(1)
    assert (
        files.split_into_blocks(files_df).selectExpr("max(length(content))").first()[0]
        == files.BLOCK_BYTES
    )
    files.write_binary_files(files_df, str(tmp_path))
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == contents


@pytest.mark.parametrize("kind", ["column", "rows"])
def test_arrow_batch_size_is_bounded_for_wide_rows(spark, kind):
    def get_buffer_sizes(edges: pa.Array) -> pa.Array:
        return pa.array([edges.get_total_buffer_size()] * len(edges), pa.int64())

    def emit_buffer_sizes(batch: pa.RecordBatch):
        yield np.arange(len(batch)), {"held": get_buffer_sizes(batch["edges"])}

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    wide_df = spark.range(3000, numPartitions=1).selectExpr(
        "binary(lpad(string(id), 8000)) AS edges"
    )
    if kind == "column":
        result_df = wide_df.select(
            apply_arrow_udf(get_buffer_sizes, "bigint", "edges").alias("held")
        )
    else:
        result_df = expand_rows(wide_df, emit_buffer_sizes, [], "held bigint")
    n_rows, max_batch_bytes = result_df.selectExpr("count(*)", "max(held)").first()
    assert n_rows == 3000 and max_batch_bytes < 4 * 2**20
