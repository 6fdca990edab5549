"""File system utilities for reading files into DataFrames and accessing them from Python tasks."""

import io
import json
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import NativeFile, RecordBatch, fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.pandas.types import from_arrow_schema

from tractile.operators.batches import (
    SLICE_BYTES,
    configure_arrow_batch_size,
    release_memory,
)
from tractile.workspace import (
    resolve_hadoop_path,
    materialize,
    execute_for_side_effects,
    spread,
)

SPLIT_BYTES = 2**25
BLOCK_BYTES = 2**20

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_STAGING_PATH_PATTERN = re.compile(
    r"(^|/)_([0-9a-f]{32}\.draft|drafts-[0-9a-f]{32})(/|$)"
)
_VERSION_MANIFEST_FILE = "_edition.json"


class Folder:
    """A folder on any file system supported by both Spark and Arrow. Serializable for use in tasks."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
        self.uri = hadoop_fs.makeQualified(hadoop_path).toString()
        if self.uri.startswith("file:"):
            self._system, self._root = fs.LocalFileSystem(), re.sub(
                _SCHEME_AND_HOST, "", self.uri
            )
        else:
            self._system, self._root = fs.FileSystem.from_uri(
                re.sub("^s3a:", "s3:", self.uri)
            )

    def _path(self, name: str) -> str:
        path = posixpath.normpath(f"{self._root}/{name}")
        if not f"{path}/".startswith(f"{self._root}/"):
            raise ValueError(f"{name!r} lies outside {self.uri}")
        return path

    def _new_path(self, name: str) -> str:
        path = self._path(name)
        self._system.create_dir(posixpath.dirname(path))
        return path

    def make(self, subfolder: str = ".") -> None:
        self._system.create_dir(self._path(subfolder))

    def exists(self, name: str) -> bool:
        return self._system.get_file_info(self._path(name)).type != fs.FileType.NotFound

    def names(self, subfolder: str = ".") -> list[str]:
        listing = self._system.get_file_info(
            fs.FileSelector(self._path(subfolder), allow_not_found=True)
        )
        return sorted(entry.base_name for entry in listing)

    def n_bytes(self, subfolder: str) -> int:
        listing = self._system.get_file_info(
            fs.FileSelector(self._path(subfolder), recursive=True)
        )
        return sum(entry.size for entry in listing if entry.is_file)

    def open(self, name: str) -> NativeFile:
        return self._system.open_input_file(self._path(name))

    def create(self, name: str) -> NativeFile:
        return self._system.open_output_stream(
            self._new_path(name), compression=None, buffer_size=2**16
        )

    def move(self, name: str, new_name: str) -> None:
        self._system.move(self._path(name), self._new_path(new_name))

    def read_json(self, name: str) -> dict:
        with self.open(name) as source:
            return json.loads(source.read())

    def write(self, name: str, content: bytes) -> None:
        self.write_from(name, io.BytesIO(content))

    def write_from(self, name: str, stream: BinaryIO) -> None:
        """Write a stream to a file atomically, so readers never see partial content."""
        staging_path = f"_{uuid.uuid4().hex}.draft"
        with self.create(staging_path) as sink:
            shutil.copyfileobj(stream, sink)
        self.move(staging_path, name)

    def write_json(self, name: str, content: dict) -> None:
        self.write(name, json.dumps(content, indent=1).encode())

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Yield the name of a new staging directory that is hidden from readers and deleted on exit."""
        staging_dir = f"_drafts-{uuid.uuid4().hex}"
        self.make(staging_dir)
        try:
            yield staging_dir
        finally:
            self._system.delete_dir(self._path(staging_dir))

    @contextmanager
    def new_edition(self) -> Iterator[str]:
        """Yield a staging URI for a Spark writer, and move its files into this folder once the write succeeds.

        Files from the previous version are archived in a hidden subfolder. Other files are left untouched.
        """
        with self.drafts() as staging_dir:
            yield f"{self.uri}/{staging_dir}/new"
            archive_dir = f"_superseded-{uuid.uuid4().hex}"
            new_names = self.names(f"{staging_dir}/new")
            previous_names = (
                self.read_json(_VERSION_MANIFEST_FILE)["names"]
                if self.exists(_VERSION_MANIFEST_FILE)
                else []
            )
            for name in filter(self.exists, previous_names):
                self.move(name, f"{archive_dir}/{name}")
            if conflicts := list(filter(self.exists, new_names)):
                raise FileExistsError(
                    f"{self.uri} already has {conflicts}, which are not of an earlier edition"
                )
            self.write_json(_VERSION_MANIFEST_FILE, {"names": new_names})
            for name in new_names:
                self.move(f"{staging_dir}/new/{name}", name)

    def entries(self, name: str, recursive: bool) -> Iterator[tuple[str, int | None]]:
        """Yield the relative path and size of the file ``name``, or of each entry in that subfolder.

        Staging paths are skipped. Folders have a size of ``None``.
        """
        listing = [self._system.get_file_info(self._path(name))]
        if not listing[0].is_file:
            listing = self._system.get_file_info(
                fs.FileSelector(self._path(name), recursive=recursive)
            )
        for entry in listing:
            if not _STAGING_PATH_PATTERN.search(
                relative_path := posixpath.relpath(entry.path, self._root)
            ):
                yield relative_path, entry.size


class _BlockStream(io.RawIOBase):
    """A stream that starts with the block ``first`` and lazily reads the remaining blocks from ``rows``."""

    def __init__(self, first: bytes, rows: Iterator[tuple], n_bytes: int):
        self._block = io.BytesIO(first)
        self._rows = rows
        self._n_bytes = n_bytes
        self._place = 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (n_read := self._block.readinto(buffer)) and self._place < self._n_bytes
        ):
            *_, offset, content = next(self._rows, (None, None))
            if offset != self._place:
                raise RuntimeError(
                    "The blocks of a file must stay together and in order"
                )
            self._block = io.BytesIO(content)
        self._place += n_read
        return n_read


def _payload_bytes(value: object) -> int:
    if isinstance(value, list):
        return sum(map(_payload_bytes, value))
    return len(value) if isinstance(value, bytes) else 0


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], columns: dict
) -> DataFrame:
    """Apply ``func`` to each partition's rows. ``columns`` maps output column names to Arrow types."""
    schema = pa.schema(list(columns.items()))

    def map_batches(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        buffered_rows, n_bytes = [], 0
        for row in func(
            input_row
            for batch in batches
            for input_row in zip(*batch.to_pydict().values())
        ):
            buffered_rows.append(row)
            n_bytes += 256 + _payload_bytes(row[-1])
            if n_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
                buffered_rows, n_bytes = [], 0
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
        release_memory()

    configure_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def _flat_map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], **columns: str
) -> DataFrame:
    """Flat-map ``func`` over each row's unpacked values. ``columns`` maps output column names to Arrow types."""
    return _map_partitions(
        rows,
        lambda partition: (row for input_row in partition for row in func(*input_row)),
        columns,
    )


def list_files(spark: SparkSession, folder: str, only: str = ".") -> DataFrame:
    """List the relative ``path`` and ``n_bytes`` of every file under a folder, or under its subpath ``only``.

    Spark's built-in readers skip empty files and names starting with '_' or '.', and fail on some other
    names, so tasks traverse the subfolders directly. If ``folder`` is a file, ``path`` is its base name.
    """
    source = Folder(spark, folder)
    columns = {"name": "string", "n_bytes": "int64"}
    top_level_entries = _flat_map_rows(
        spark.range(1, numPartitions=1),
        lambda _: source.entries(only, recursive=False),
        **columns,
    )
    all_entries = _flat_map_rows(
        spread(top_level_entries.select("name"), "name"),
        lambda name: source.entries(name, recursive=True),
        **columns,
    )
    path = when(col("name") == ".", posixpath.basename(source.uri)).otherwise(
        col("name")
    )
    return materialize(
        spread(
            all_entries.where("n_bytes IS NOT NULL").withColumn("path", path), "name"
        )
    )


def read_binary_files(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Read the ``path`` and raw ``content`` of every file under a folder, or of ``files`` from :func:`list_files`."""
    source = Folder(spark, folder)

    def read_file(name: str, path: str) -> Iterator[tuple]:
        with source.open(name) as stream:
            yield path, stream.read()

    files = list_files(spark, folder) if files is None else files
    return _flat_map_rows(
        files.select("name", "path"), read_file, path="string", content="binary"
    )


def _block_size_sql(whole: str) -> str:
    return f"IF({whole}, greatest(n_bytes, 1), {BLOCK_BYTES})"


def split_into_blocks(files: DataFrame, whole: str = "false") -> DataFrame:
    """Split ``content`` into consecutive block rows with their byte offset (``place``) and file size (``n_bytes``).

    Content is not split if it is null, fits in ``BLOCK_BYTES`` or matches the SQL predicate ``whole``.
    """
    return (
        files.withColumn("n_bytes", expr("bigint(length(content))"))
        .withColumn(
            "place",
            expr(
                f"explode(sequence(0, greatest(n_bytes - 1, 0), {_block_size_sql(whole)}))"
            ),
        )
        .withColumn(
            "content",
            expr(f"substring(content, int(place + 1), int({_block_size_sql(whole)}))"),
        )
    )


def read_blocks(folder: str, files: DataFrame, whole: str = "false") -> DataFrame:
    """Read ``files`` from :func:`list_files` in blocks, returning ``path`` and the :func:`split_into_blocks` columns."""
    source = Folder(files.sparkSession, folder)

    def read_file_blocks(name: str, path: str, block_bytes: int) -> Iterator[tuple]:
        with source.open(name) as stream:
            n_bytes = stream.size()
            for offset in range(0, max(n_bytes, 1), block_bytes):
                yield path, n_bytes, offset, stream.read(
                    min(block_bytes, n_bytes - offset)
                )

    files_with_block_size = files.selectExpr(
        "name", "path", f"{_block_size_sql(whole)} AS block_bytes"
    )
    return _flat_map_rows(
        files_with_block_size,
        read_file_blocks,
        path="string",
        n_bytes="int64",
        place="int64",
        content="binary",
    )


def scan_files(
    blocks: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_columns: Iterable[str],
    **columns: str | pa.DataType,
) -> DataFrame:
    """Flat-map ``func`` over each file. ``columns`` maps output column names to Arrow types.

    ``func`` receives the values of ``input_columns``, a file stream and the file size, so it never needs to
    load the whole file. ``blocks`` must come from :func:`split_into_blocks` or :func:`read_blocks`, with no
    shuffle in between.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *values, n_bytes, offset, content in rows:
            if offset == 0:
                yield from func(
                    *values,
                    io.BufferedReader(_BlockStream(content, rows, n_bytes)),
                    n_bytes,
                )

    return _map_partitions(
        blocks.select(*input_columns, "n_bytes", "place", "content"),
        scan_partition,
        columns,
    )


def read_lines(folder: str, files: DataFrame) -> DataFrame:
    """Read ``files`` from :func:`list_files` as rows of ``path``, byte offset (``place``) and raw ``line``.

    Large files are split across tasks. An empty file produces one empty line.
    """
    source = Folder(files.sparkSession, folder)
    split_bytes = SPLIT_BYTES

    def read_split(name: str, path: str, start: int) -> Iterator[tuple]:
        with io.BufferedReader(source.open(name), 2**20) as stream:
            offset = stream.seek(start - 1) + len(stream.readline()) if start else 0
            while offset < start + split_bytes and (
                (line := stream.readline()) or not offset
            ):
                yield path, offset, line.removesuffix(b"\n")
                offset += len(line) or 1

    splits = files.selectExpr(
        "name",
        "path",
        f"explode(sequence(0, greatest(n_bytes - 1, 0), {split_bytes})) AS start",
    )
    return _flat_map_rows(
        spread(splits, "name", "start"),
        read_split,
        path="string",
        place="int64",
        line="binary",
    )


def write_binary_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its relative ``path`` under a folder."""
    target = Folder(files.sparkSession, folder)
    target.make()

    def write_file(path: str, stream: BinaryIO, _: int) -> Iterator[tuple]:
        target.write_from(path, stream)
        yield (path,)

    blocks = split_into_blocks(files.selectExpr("path", "binary(content) AS content"))
    execute_for_side_effects(scan_files(blocks, write_file, ["path"], path="string"))


def encode_file_name(label: str, ending: str) -> Column:
    """Encode a label from the data as a safe relative path. Distinct labels map to distinct paths.

    Slashes create subfolders, and other special characters are percent-encoded. Segments that are empty or
    that readers would treat as hidden, such as '..', are prefixed with a tilde. Overlong segments are
    truncated and suffixed with a hash.
    """
    encoded_sql = (
        "regexp_replace(replace(url_encode(part), '*', '%2A'), '^(?![^._])', '~')"
    )
    truncated_sql = f"IF(length({encoded_sql}) > 200, concat(left({encoded_sql}, 120), '~', sha2(part, 256)), {encoded_sql})"
    path_sql = (
        f"array_join(transform(split({label}, '/'), part -> {truncated_sql}), '/')"
    )
    return expr(f"concat(coalesce({path_sql}, '~null'), '{ending}')")
