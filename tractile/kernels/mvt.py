"""Tile clipping and encoding for the Mapbox Vector Tile (MVT) format, version 2.1."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tractile.kernels import ragged
from tractile.kernels.shapes import Shapes

# Tile width and clip buffer, in tile units. The buffer keeps strokes from being cut off at tile edges.
EXTENT, BUFFER = 4096, 64

# MVT geometry types and command IDs.
POINT, POLYGON = 1, 3
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7


def _clip_east(shapes: Shapes, xmax: float) -> Shapes:
    """Clip to ``x <= xmax`` with one Sutherland-Hodgman pass. Rings must omit the closing vertex."""
    points = shapes.points
    ring_idx = ragged.owners(shapes.rings)
    next_points = points[
        np.where(
            shapes.is_ring_end(), shapes.rings[ring_idx], np.arange(len(ring_idx)) + 1
        )
    ]
    inside = points.real <= xmax
    crosses_boundary = inside != (next_points.real <= xmax)
    fraction = (xmax - points.real) / np.where(
        crosses_boundary, next_points.real - points.real, 1
    )
    candidates = shapes._replace(
        points=np.c_[points, points + fraction * (next_points - points)].ravel(),
        rings=2 * shapes.rings,
    )
    return candidates.keep(np.c_[inside, crosses_boundary].ravel())


def clip_to_tile(shapes: Shapes) -> Shapes:
    """Clip shapes to the buffered tile. Coordinates must be in tile units and rings must omit the closing vertex."""
    centre = EXTENT / 2 * (1 + 1j)
    shapes = shapes._replace(points=shapes.points - centre)
    for _ in range(4):
        shapes = _clip_east(
            shapes._replace(points=shapes.points * 1j), EXTENT / 2 + BUFFER
        )
    return shapes._replace(points=shapes.points + centre)


def encode_polygon_commands(shapes: Shapes) -> pa.Array:
    """Encode the output of :func:`clip_to_tile` as MVT geometry. Shapes with no remaining area give empty bytes."""
    points = np.round(shapes.points)
    ring_idx = ragged.owners(shapes.rings)
    next_points = np.where(
        shapes.is_ring_end(), points[shapes.rings[ring_idx]], np.roll(points, -1)
    )
    shapes = shapes._replace(points=points).keep(points != next_points)

    area = shapes.ring_areas()
    valid_rings = np.flatnonzero(
        (area != 0) & (area[shapes.polygons[ragged.owners(shapes.polygons)]] != 0)
    )
    sizes = np.diff(shapes.rings)[valid_rings]
    shape_idx = shapes.shape_of_ring()[valid_rings]
    ring_idx, position = ragged.expand_ranges(np.zeros_like(sizes), sizes)
    misoriented = ((area > 0) != shapes.is_shell())[valid_rings]
    points = shapes.points[
        shapes.rings[valid_rings][ring_idx]
        + np.where(misoriented[ring_idx], sizes[ring_idx] - 1 - position, position)
    ]
    deltas = points - np.where(
        np.diff(shape_idx[ring_idx], prepend=-1) == 0, np.roll(points, 1), 0
    )

    # Ring layout: MoveTo, first vertex, LineTo, remaining vertices, ClosePath.
    offsets = ragged.counts_to_offsets(2 * sizes + 3)
    commands = np.empty(offsets[-1], np.int64)
    commands[offsets[:-1]], commands[offsets[1:] - 1] = _encode_command(
        MOVE_TO
    ), _encode_command(CLOSE_PATH)
    commands[offsets[:-1] + 3] = _encode_command(LINE_TO, sizes - 1)
    x_idx = offsets[ring_idx] + 1 + 2 * position + (position > 0)
    commands[x_idx], commands[x_idx + 1] = (
        _encode_zigzag(axis.astype(np.int64)) for axis in (deltas.real, deltas.imag)
    )
    return _encode_varint_lists(
        commands, offsets[ragged.owners_to_offsets(shape_idx, len(shapes.null))]
    )


def _encode_varint_lists(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list delimited by ``offsets``. Vectorized equivalent of :func:`_encode_varints`."""
    sizes = np.maximum(-(-np.frexp(numbers)[1] // 7), 1)
    number_idx, byte_idx = ragged.expand_ranges(np.zeros_like(numbers), sizes)
    encoded = (
        (
            numbers[number_idx] >> 7 * byte_idx & 127
            | (byte_idx + 1 < sizes[number_idx]) * 128
        )
        .astype(np.uint8)
        .tobytes()
    )
    return pa.array(
        [
            encoded[start:stop]
            for start, stop in pairwise(ragged.counts_to_offsets(sizes)[offsets])
        ],
        pa.binary(),
    )


def point_commands(x: int, y: int) -> bytes:
    return _encode_varints(
        [_encode_command(MOVE_TO), _encode_zigzag(x), _encode_zigzag(y)]
    )


def encode_layer(
    name: str,
    geom_type: int,
    keys: list[str],
    features: Iterable[tuple[bytes, list[int | None]]],
) -> bytes:
    """Encode a single-layer tile. Each feature is an encoded geometry and one integer or None per key.

    Concatenate the results to build a multi-layer tile. Protobuf field numbers follow the MVT spec:
    a layer has name 1, features 2, keys 3, values 4, extent 5 and version 15; a feature has tags 2,
    type 3 and geometry 4; a value has sint_value 6.
    """
    value_ids = {}
    parts = [
        _encode_varint_field(15, 2),
        _encode_bytes_field(1, name.encode()),
        _encode_varint_field(5, EXTENT),
    ]
    for commands, properties in features:
        tags = (
            tag
            for i, n in enumerate(properties)
            if n is not None
            for tag in (i, value_ids.setdefault(n, len(value_ids)))
        )
        feature = (
            _encode_bytes_field(2, _encode_varints(tags))
            + _encode_varint_field(3, geom_type)
            + _encode_bytes_field(4, commands)
        )
        parts.append(_encode_bytes_field(2, feature))
    parts += [_encode_bytes_field(3, key.encode()) for key in keys]
    parts += [
        _encode_bytes_field(4, _encode_varint_field(6, _encode_zigzag(value)))
        for value in value_ids
    ]
    return _encode_bytes_field(3, b"".join(parts))


def _encode_command(command_id: int, count=1):
    return command_id | count << 3


def _encode_zigzag(number):
    return (number << 1) ^ (number >> 63)


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return _encode_varints([field_number << 3, value])


def _encode_bytes_field(field_number: int, payload: bytes) -> bytes:
    return _encode_varints([field_number << 3 | 2, len(payload)]) + payload


def _encode_varints(numbers: Iterable[int]) -> bytes:
    encoded = bytearray()
    for number in numbers:
        while number > 127:
            encoded.append(number & 127 | 128)
            number >>= 7
        encoded.append(number)
    return bytes(encoded)
