"""Shapefile writer for tests, implemented independently of the library's reader."""

import struct
from itertools import accumulate
from pathlib import Path

FIELDS = (("GEOID", "C", 12, 0), ("NAMELSAD", "C", 20, 0), ("POP", "N", 6, 0))


def shp_bytes(records: list[list | None]) -> bytes:
    """Encode records as a .shp file. Each record is a flat list of rings, or None for a null shape."""
    body = b""
    for record_number, rings in enumerate(records, 1):
        content = struct.pack("<i", 0)
        if rings:
            *ring_offsets, n_points = accumulate(map(len, rings), initial=0)
            content = struct.pack(
                f"<i32x2i{len(rings)}i", 5, len(rings), n_points, *ring_offsets
            )
            content += b"".join(
                struct.pack("<2d", *point) for ring in rings for point in ring
            )
        body += struct.pack(">2i", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + body
    )


def dbf_bytes(rows: list[tuple], fields=FIELDS, deleted=(), encoding="utf-8") -> bytes:
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(rows),
        33 + 32 * len(fields),
        1 + sum(field[2] for field in fields),
    )
    for name, field_type, width, decimals in fields:
        header += struct.pack(
            "<11sc4x2B14x", name.encode(), field_type.encode(), width, decimals
        )
    body = b""
    for row_index, row in enumerate(rows):
        body += b"*" if row_index in deleted else b" "
        for value, (_, field_type, width, _) in zip(row, fields):
            body += (bytes.ljust if field_type == "C" else bytes.rjust)(
                str(value).encode(encoding), width
            )
    return header + b"\r" + body + b"\x1a"


def xml_bytes(srid: int | None) -> bytes:
    crs_code = f"urn:ogc:def:crs:EPSG::{srid}" if srid else "local"
    tag = "gmd:referenceSystemIdentifier"
    return f"<m><a>EPSG::3857</a>\n<{tag}>\n <c>{crs_code}</c>\n</{tag}><b>EPSG::4326</b></m>".encode()


def dataset(
    name: str, shapes: list, rows: list[tuple], srid: int | None = 4269, **table
) -> dict[str, bytes]:
    contents = {
        "shp": shp_bytes(shapes),
        "dbf": dbf_bytes(rows, **table),
        "shp.iso.xml": xml_bytes(srid),
    }
    return {f"{name}.{extension}": content for extension, content in contents.items()}


def write_files(output_dir: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content)
    return str(output_dir)
