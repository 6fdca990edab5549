"""A sink for multi-row JSON documents: FeatureCollections and arrays of records.

Documents are never held in memory or collected into a single group. Rows are sorted into balanced range
partitions, and each task streams its partition to hidden staging files, so a large document is staged in
parts by several tasks. Only after all rows are written are the parts concatenated, if necessary, and
renamed into place. A staging failure therefore leaves no output, and readers never see a partial document.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from tractile.kernels import ragged
from tractile.sources.files import Folder, encode_file_name
from tractile.workspace import execute_for_side_effects, spread

_COPY_CHUNK_BYTES = 2**24
_STAGED_FILE_SCHEMA = pa.schema(
    {"document": pa.string(), "draft": pa.string(), "n_bytes": pa.int64()}
)


class DocumentFormat(NamedTuple):
    """A document's file extension, header line and footer line. Items are written in between, one per line."""

    ending: str
    head: str
    tail: str


FEATURE_COLLECTION = DocumentFormat(
    ".geojson", '{"type":"FeatureCollection","features":[', "]}"
)
RECORD_ARRAY = DocumentFormat(".json", "[", "]")


def write_documents(
    df: DataFrame,
    folder: str,
    label: str,
    item: str = "feature",
    order: str = "id",
    envelope: DocumentFormat = FEATURE_COLLECTION,
) -> None:
    """Write one file under ``folder`` per distinct ``label`` value, named by :func:`encode_file_name`.

    ``item`` is the JSON text of a row. A null item only ensures that the row's document is created.
    Items are sorted by ``order``, a comma-separated list of columns. Other files in the folder are
    left untouched. Sorting scans the input twice, so materialize it if it is expensive to compute.
    """
    target = Folder(df.sparkSession, folder)
    items = df.selectExpr(
        f"{label} AS document",
        f"binary({item}) AS item",
        f"struct({order}) AS position",
    )
    sorted_items = items.orderBy("document", "position").drop("position")
    with target.drafts() as staging_dir:

        def stage_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk for batch in batches for chunk in _iter_document_chunks(batch)
            )
            staged_files = []
            for document, document_chunks in groupby(
                chunks, key=lambda chunk: chunk[0]
            ):
                staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
                n_bytes = _write_document(
                    target,
                    staging_path,
                    ([text] for _, text in document_chunks if text),
                    envelope,
                )
                staged_files.append(
                    {"document": document, "draft": staging_path, "n_bytes": n_bytes}
                )
            yield pa.RecordBatch.from_pylist(staged_files, _STAGED_FILE_SCHEMA)

        def commit_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for document, parts in zip(*batch.to_pydict().values()):
                    staging_path = parts[0]["draft"]
                    if len(parts) > 1:
                        staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
                        bodies = (
                            _read_body(target, part, envelope)
                            for part in parts
                            if part["n_bytes"]
                        )
                        _write_document(target, staging_path, bodies, envelope)
                    # On a task retry, an earlier attempt may already have moved the staging file.
                    if target.exists(staging_path) or not target.exists(document):
                        target.move(staging_path, document)
                yield batch.select(["document"])

        staged_parts = sorted_items.mapInArrow(
            stage_partition, from_arrow_schema(_STAGED_FILE_SCHEMA)
        ).selectExpr("*", "spark_partition_id() AS task")
        execute_for_side_effects(
            spread(staged_parts, "document")
            .groupBy("document")
            .agg(
                expr("sort_array(collect_list(struct(task, draft, n_bytes))) AS parts")
            )
            .withColumn("document", encode_file_name("document", envelope.ending))
            .mapInArrow(commit_documents, "document string")
        )


def _iter_document_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str | None, bytes]]:
    """Return a (document, concatenated items) pair for each document in a sorted batch."""
    runs = pc.run_end_encode(batch["document"])
    items = batch["item"]
    offsets = ragged.counts_to_offsets(ragged.numbers(items.is_valid()))[
        [0, *runs.run_ends.to_pylist()]
    ]
    joined = pc.binary_join(
        ragged.nest(items.drop_null(), offsets), pa.scalar(b",\n", items.type)
    )
    return zip(runs.values.to_pylist(), joined.to_pylist())


def _write_document(
    target: Folder,
    name: str,
    items: Iterable[Iterable[bytes]],
    envelope: DocumentFormat,
) -> int:
    """Write a complete document from chunked items and return the size of its body in bytes."""
    with target.create(name) as sink:
        body_offset = sink.write(f"{envelope.head}\n".encode())
        for index, chunks in enumerate(items):
            if index:
                sink.write(b",\n")
            sink.writelines(chunks)
        n_bytes = sink.tell() - body_offset
        sink.write(b"\n" * bool(n_bytes) + f"{envelope.tail}\n".encode())
    return n_bytes


def _read_body(target: Folder, part: dict, envelope: DocumentFormat) -> Iterator[bytes]:
    """Yield the body of a staging file in chunks, excluding its header and footer."""
    with target.open(part["draft"]) as source:
        source.seek(len(envelope.head) + 1)
        for offset in range(0, part["n_bytes"], _COPY_CHUNK_BYTES):
            yield source.read(min(_COPY_CHUNK_BYTES, part["n_bytes"] - offset))
