"""Binary parsers for polygon shapefiles (ESRI, 1998) and their dBASE attribute tables."""

import math
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

SHP_MAGIC, SHP_HEADER_BYTES = 9994, 100
NULL_SHAPE = 0
# Polygon, PolygonZ and PolygonM. All start with the same x/y layout; Z and M values are ignored.
POLYGON_SHAPES = (5, 15, 25)
DBF_BLOCK_BYTES = 32
DBF_HEADER_END = b"\r"
DBF_DELETED = b"*"

# Exceptions raised when parsing a corrupt file.
PARSE_ERRORS = (ValueError, struct.error)


class DbfField(NamedTuple):
    """A dBASE field descriptor: lowercase name, Spark type and byte range within a record."""

    name: str
    type: str
    start: int
    stop: int


def read_shape_records(stream: BinaryIO, file_size: int) -> Iterator[bytes]:
    """Yield the body of each record in a .shp file of ``file_size`` bytes."""
    magic, n_words = struct.unpack_from(">i20xi", stream.read(SHP_HEADER_BYTES))
    position, end = SHP_HEADER_BYTES, 2 * n_words
    if magic != SHP_MAGIC or not position <= end <= file_size:
        raise ValueError("not a whole .shp file")
    while position < end:
        size = 2 * struct.unpack(">4xI", stream.read(8))[0]
        position += 8 + size
        if position > end:
            raise ValueError("a record runs past the end of the file")
        yield stream.read(size)


def parse_shape_rings(record: bytes) -> tuple[list[int], np.ndarray]:
    """Parse a record into ring sizes and vertices. Both are empty for a null shape."""
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == NULL_SHAPE:
        return [], np.zeros(0, np.complex128)
    if shape_type not in POLYGON_SHAPES:
        raise ValueError(f"shape type {shape_type} is not a polygon")
    n_rings, n_points = struct.unpack_from("<II", record, 36)
    offsets = (*struct.unpack_from(f"<{n_rings}I", record, 44), n_points)
    sizes = [stop - start for start, stop in zip(offsets, offsets[1:])]
    if offsets[0] != 0 or min(sizes, default=1) < 1:
        raise ValueError("ring offsets are out of order")
    return sizes, np.frombuffer(record, "<c16", n_points, 44 + 4 * n_rings)


def read_attribute_records(
    stream: BinaryIO, file_size: int
) -> tuple[list[DbfField], Iterator[bytes]]:
    """Return the field descriptors and a raw record iterator for a .dbf file of ``file_size`` bytes."""
    header = stream.read(DBF_BLOCK_BYTES)
    n_records, header_bytes, record_bytes = struct.unpack_from("<4xIHH", header)
    header += stream.read(max(header_bytes - DBF_BLOCK_BYTES, 0))
    fields, width, position = [], 1, DBF_BLOCK_BYTES
    while position < header_bytes and header[position : position + 1] != DBF_HEADER_END:
        name, type_code, size, decimals = struct.unpack_from(
            "<11sc4xBB", header, position
        )
        spark_type = {
            b"N": "double" if decimals else "bigint",
            b"F": "double",
            b"L": "boolean",
        }.get(type_code, "string")
        fields.append(
            DbfField(
                name.split(b"\0")[0].decode("latin-1").strip().lower(),
                spark_type,
                width,
                width + size,
            )
        )
        width = width + size
        position = position + DBF_BLOCK_BYTES
    end = header_bytes + n_records * record_bytes
    if position >= header_bytes or width > record_bytes or end > file_size:
        raise ValueError("not a whole .dbf file")
    return fields, (stream.read(record_bytes) for _ in range(n_records))


def codec_name(declared: str | None) -> str | None:
    """Resolve a .cpg encoding to a Python codec. Returns UTF-8 if missing and None if unrecognized."""
    name = (declared or "").strip("\ufeff \t\r\n").removeprefix("ANSI ") or "utf-8"
    try:
        return name if b"a".decode(name) == "a" else None
    except (LookupError, ValueError):
        return None


def parse_attribute_value(
    record: bytes, field: DbfField, codec: str
) -> str | int | float | bool | None:
    """Parse one attribute, stripping padding. Blanks and numeric overflows (stored as asterisks) become null."""
    text = record[field.start : field.stop].strip(b" \0").decode(codec, "replace")
    if not text or field.type == "string":
        return text or None
    if field.type == "boolean":
        return {"T": True, "Y": True, "F": False, "N": False}.get(text.upper())
    try:
        number = int(text) if field.type == "bigint" else float(text)
    except ValueError:
        return None
    return number if math.isfinite(number) else None
