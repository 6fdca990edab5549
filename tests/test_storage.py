import json
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import count, expr

from tests.shapefiles import write_files
from tractile.sources import files as files_module
from tractile.sources import table as table_module
from tractile.sources.documents import RECORD_ARRAY, write_documents
from tractile.sources.files import (
    Folder,
    encode_file_name,
    list_files,
    read_binary_files,
    read_lines,
    write_binary_files,
)
from tractile.sources.table import Table
from tractile.workspace import IterationCheckpointer, get_checkpoint_dir


@pytest.fixture
def tiny_partitions(spark):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(conf_key, "20k")
    yield
    spark.conf.unset(conf_key)


@pytest.mark.usefixtures("tiny_partitions")
def test_large_document_written_by_multiple_tasks_preserves_order(spark, tmp_path):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id",
        "IF(id % 100 = 0, 'a/small', 'large') AS name",
        "to_json(struct(id)) AS record",
    )
    df = df.union(
        spark.range(1).selectExpr(
            "id", "explode(array('empty', 'large', NULL))", "NULL"
        )
    )
    write_documents(
        df, str(tmp_path), "name", "record", order="id % 3, id", envelope=RECORD_ARRAY
    )

    documents = {
        name: json.loads((tmp_path / f"{name}.json").read_bytes())
        for name in ("a/small", "large", "empty")
    }
    small_ids, large_ids = (
        [record["id"] for record in documents[name]] for name in ("a/small", "large")
    )
    assert (
        small_ids == sorted(range(0, 30_000, 100), key=lambda n: n % 3)
        and documents["empty"] == []
    )
    assert large_ids == sorted(
        (n for n in range(30_000) if n % 100), key=lambda n: n % 3
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "a",
        "empty.json",
        "large.json",
        "~null.json",
    ]


def test_failed_write_preserves_existing_documents_and_leaves_no_partial_output(
    spark, tmp_path
):
    (tmp_path / "0.geojson").write_text("earlier")
    with pytest.raises(Exception, match="boom"):
        write_documents(
            spark.range(100),
            str(tmp_path),
            "string(id % 5)",
            "IF(id = 77, raise_error('boom'), '{}')",
        )
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("0.geojson", "earlier")
    ]


def test_encoded_file_names_are_unique_and_prevent_path_traversal(spark, tmp_path):
    labels = [
        None,
        "",
        "~null",
        "../up",
        "/root",
        "a//b",
        "a/b",
        "_hidden",
        ".",
        "a b",
        "a+b",
        "é*:?",
        "x" * 300,
        "x" * 301,
    ]
    files_df = spark.createDataFrame(
        [(label, repr(label)) for label in labels], "label string, content string"
    ).coalesce(1)
    write_binary_files(
        files_df.withColumn("path", encode_file_name("label", ".txt")),
        str(tmp_path / "in"),
    )
    actual = read_binary_files(spark, str(tmp_path / "in")).collect()
    assert sorted(row.content.decode() for row in actual) == sorted(map(repr, labels))
    with pytest.raises(ValueError, match="outside"):
        Folder(spark, str(tmp_path / "in")).write("../inner", b"")


@pytest.mark.parametrize("share", [0, 1000], ids=["rewritten", "merged"])
def test_upserts_replace_and_delete_all_rows_per_key_across_compaction(
    spark, tmp_path, monkeypatch, share
):
    monkeypatch.setattr(table_module, "MAX_PENDING_SHARE", share)
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 2)
    table = Table(spark, str(tmp_path), key=["k"])
    steps = {
        "(1, 'a', false), (1, 'b', false), (2, 'c', false), (9, '', true)": [
            (1, "a"),
            (1, "b"),
            (2, "c"),
        ],
        "(1, 'd', false), (3, 'e', false)": [(1, "d"), (2, "c"), (3, "e")],
        "(2, '', true), (3, '', true), (3, 'f', false)": [(1, "d"), (3, "f")],
        "(8, '', true)": [(1, "d"), (3, "f")],
        "(2, 'g', false)": [(1, "d"), (2, "g"), (3, "f")],
        "(1, '', true)": [(2, "g"), (3, "f")],
    }
    for values, expected in steps.items():
        table.upsert(spark.sql(f"VALUES {values} AS changes(k, v, _deleted)"))
        assert sorted(table.read().collect()) == expected


def test_replayed_batches_and_failed_writes_leave_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    for batch_id in (0, 0, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    snapshot_df = table.read()
    with pytest.raises(Exception, match="boom"):
        table.overwrite(
            spark.range(9).select(expr("IF(id = 8, raise_error('boom'), id) AS id"))
        )
    assert sorted(table.read().collect()) == [(0,), (1,)]
    table.overwrite(spark.range(0))
    assert (table.read().count(), snapshot_df.count()) == (0, 2)


def test_checkpointer_keeps_only_latest_iteration_and_resets_size_estimates(
    spark, capsys
):
    state_df = spark.range(100)
    checkpointer = IterationCheckpointer()
    files = []
    for _ in range(4):
        state_df, metrics = checkpointer.advance(
            state_df.join(state_df.selectExpr("id"), "id"), n=count("*")
        )
        files.append(Path(urlparse(state_df.inputFiles()[0]).path))
    state_df.explain("cost")
    assert metrics == {"n": 100} and re.search(
        r"sizeInBytes=[0-9.]+ (B|KiB)", capsys.readouterr().out
    )
    assert [file.exists() for file in files] == [False, False, False, True]


def test_new_edition_replaces_previous_output_on_success_and_keeps_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "_notes").write_text("mine")
    for text in ("first", "second"):
        with Folder(spark, str(tmp_path)).new_edition() as staging_path:
            spark.sql(f"SELECT '{text}'").write.text(staging_path)
    with pytest.raises(Exception, match="boom"), Folder(
        spark, str(tmp_path)
    ).new_edition() as staging_path:
        spark.sql("SELECT string(raise_error('boom'))").write.text(staging_path)
    assert (
        spark.read.text(str(tmp_path)).collect() == [("second",)]
        and (tmp_path / "_notes").exists()
    )


@pytest.mark.parametrize("split_bytes", [1, 3, 100])
def test_lines_are_read_once_for_any_split_size(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(files_module, "SPLIT_BYTES", split_bytes)
    folder = write_files(
        tmp_path, {"a": b"ab\n\ncdefgh\ni", "_b/c": b"x\n", "empty": b""}
    )
    lines = (
        read_lines(folder, list_files(spark, folder))
        .orderBy("path", "place")
        .drop("place")
        .collect()
    )
    assert lines == [
        ("_b/c", b"x"),
        ("a", b"ab"),
        ("a", b""),
        ("a", b"cdefgh"),
        ("a", b"i"),
        ("empty", b""),
    ]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
