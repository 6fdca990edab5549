"""Helpers for building test geometries as nested lists of (x, y) coordinates."""

import json
import random

import pyarrow as pa

from tests import exact
from tractile.functions.geometry import SHAPE_TYPE
from tractile.kernels.shapes import Shapes

ARROW_SHAPE = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)


def ring(*coordinates: float) -> list[tuple]:
    points = [(float(x), float(y)) for x, y in zip(coordinates[::2], coordinates[1::2])]
    return points + points[:1]


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    return ring(west, south, east, south, east, north, west, north)


def scale_and_translate(shape: list, dx: float, dy: float, scale: float = 1.0) -> list:
    return [
        [
            [(x * scale + dx, y * scale + dy) for x, y in vertices]
            for vertices in polygon
        ]
        for polygon in shape
    ]


def plain(geom) -> list | None:
    """Convert a geometry from Spark rows, Arrow dicts or GeoJSON (dict or string) to nested coordinate lists."""
    if geom is None:
        return None
    if isinstance(geom, str):
        geom = json.loads(geom)
    if isinstance(geom, dict):
        assert geom["type"] == "MultiPolygon"
        geom = geom["coordinates"]
    return [
        [
            [tuple(v.values() if isinstance(v, dict) else v) for v in vertices]
            for vertices in polygon
        ]
        for polygon in geom
    ]


def batch(shapes: list) -> Shapes:
    return Shapes.from_arrow(pa.array(shapes, ARROW_SHAPE))


def layer(spark, shapes: list, id_col: str = "gid"):
    """Create a DataFrame of geometries with sequential IDs starting at 0."""
    table = pa.table(
        {
            id_col: pa.array(range(len(shapes)), pa.int64()),
            "geom": pa.array(shapes, ARROW_SHAPE),
        }
    )
    return spark.createDataFrame(table, f"{id_col} bigint, geom {SHAPE_TYPE}")


def make_random_shape(rng: random.Random, grid_size: int = 6) -> list:
    """Generate a shape from closed rings on a small grid, where edges often touch, cross or overlap."""

    def make_random_ring() -> list[tuple]:
        if rng.random() < 0.3:
            (west, east), (south, north) = (
                sorted(rng.sample(range(grid_size + 1), 2)) for _ in "xy"
            )
            return box(west, south, east, north)[:: rng.choice((1, -1))]
        return ring(
            *(
                rng.randint(0, grid_size)
                for _ in range(2 * rng.choice((3, 3, 3, 4, 5, 6)))
            )
        )

    def make_random_polygon() -> list:
        holes = [make_random_ring() for _ in range(rng.choice((0, 0, 1, 1, 2)))]
        return [
            (
                box(0, 0, grid_size, grid_size)
                if holes and rng.random() < 0.8
                else make_random_ring()
            ),
            *holes,
        ]

    return [make_random_polygon() for _ in range(rng.choice((1, 1, 2)))]


def make_random_valid_shapes(seed: int, count: int) -> list:
    rng, shapes = random.Random(seed), []
    while len(shapes) < count:
        if exact.find_topology_error(shape := make_random_shape(rng)) == "valid":
            shapes.append(shape)
    return shapes


def block_group(gid: int, geom: list | None, geoid: str | None = None) -> dict:
    geoid = geoid or f"55025{gid:04d}001"
    codes = {
        "statefp": geoid[:2],
        "countyfp": geoid[2:5],
        "tractce": geoid[5:11],
        "blkgrpce": geoid[11],
    }
    return {
        "gid": gid,
        "geoid": geoid,
        **codes,
        "namelsad": f"Block Group {geoid[11]}",
        "geom": geom,
    }
