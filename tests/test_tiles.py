import math
from collections import Counter, defaultdict

from tests import drawing, exact
from tests.compare import run_sql
from tests.drawing import batch, box, plain
from tractile.kernels import mvt
from tractile.operators import tiles
from tractile.plans.web_maps import map_vector_tiles
from tractile.statements import build_statement


def decode_varint(stream, byte: int) -> int:
    return (
        byte if byte < 128 else byte - 128 + 128 * decode_varint(stream, next(stream))
    )


def decode_varints(content: bytes) -> list[int]:
    stream = iter(content)
    return [decode_varint(stream, byte) for byte in stream]


def decode_zigzag(value: int) -> int:
    return -(value + 1) // 2 if value % 2 else value // 2


def message(content: bytes) -> dict[int, list]:
    stream, fields = iter(content), defaultdict(list)
    for byte in stream:
        tag, value = decode_varint(stream, byte), decode_varint(stream, next(stream))
        fields[tag // 8].append(
            bytes(next(stream) for _ in range(value)) if tag % 8 == 2 else value
        )
    return fields


def decode_paths(commands: bytes) -> list[list[tuple]]:
    varints = iter(decode_varints(commands))
    paths = []
    x = 0
    y = 0
    for command in varints:
        if command % 8 == mvt.MOVE_TO:
            paths.append([])
        for _ in range(0 if command % 8 == mvt.CLOSE_PATH else command // 8):
            x = x + decode_zigzag(next(varints))
            y = y + decode_zigzag(next(varints))
            paths[-1].append((x, y))
    return paths


def features(tile: bytes):
    """Yield the layer name, properties and paths of each feature in a vector tile."""
    for layer in map(message, message(tile)[3]):
        assert (layer[15], layer[5]) == ([2], [4096])
        values = [decode_zigzag(message(value)[6][0]) for value in layer[4]]
        for feature in map(message, layer[2]):
            tags = decode_varints(feature[2][0])
            properties = {
                layer[3][key].decode(): values[value]
                for key, value in zip(tags[::2], tags[1::2])
            }
            yield layer[1][0].decode(), properties, decode_paths(feature[4][0])


def signed_area(ring: list) -> float:
    return sum(exact.cross((0, 0), *edge) for edge in exact.segments(ring)) / 2


def test_polygons_are_clipped_to_buffer_and_follow_mvt_winding_order():
    corner_shape = [
        [
            box(-900, -900, 100, 100)[::-1],
            box(10, 10, 20, 20),
            box(30.1, 30.1, 30.3, 30.3),
        ]
    ]
    shapes = [[[box(5000, 0, 6000, 10)]], corner_shape, [[box(-9e4, -9e4, 9e4, 9e4)]]]
    clipped = mvt.clip_to_tile(
        batch(
            [[[ring[:-1] for ring in polygon] for polygon in shape] for shape in shapes]
        )
    )
    decoded = [
        decode_paths(commands)
        for commands in mvt.encode_polygon_commands(clipped).to_pylist()
    ]
    assert [[signed_area(ring) for ring in rings] for rings in decoded] == [
        [],
        [164**2, -100],
        [4224**2],
    ]


def test_every_zoom_level_preserves_areas_positions_and_filing_counts(
    spark, data_dir, read_rows, tmp_path
):
    map_filter = (
        "has_shape AND greatest(owner_count, renter_count) > 0 AND filing_year = 2020"
    )
    areas = run_sql(
        f"FROM ({build_statement('block_group_years')}) WHERE {map_filter}", data_dir
    ).to_pylist()
    expected = {row["gid"]: row for row in areas}
    shapes = {row["gid"]: plain(row["geom"]) for row in read_rows("block_groups")}
    seen = set()
    n_areas = Counter()
    n_filings = Counter()
    layers = set()
    for zoom, column, row, *_, tile in map_vector_tiles(
        spark, data_dir, str(tmp_path), zooms=range(4, 12)
    ).collect():
        assert (tmp_path / f"{zoom}/{column}/{row}.mvt").read_bytes() == tile
        for layer, properties, paths in features(tile):
            layers.add(layer)
            if layer == "areas":
                gid = properties["gid"]
                assert properties.get("filing_rate_2020") == expected[gid]["whole_rate"]
                in_tile_vertices = [
                    (column + x / 4096, row + y / 4096)
                    for x, y in paths[0]
                    if 0 <= min(x, y) <= max(x, y) <= 4096
                ]
                lon_lat = [
                    (x / 2**zoom * 360 - 180, mercator_y_to_latitude(y / 2**zoom))
                    for x, y in in_tile_vertices
                ]
                assert (
                    not in_tile_vertices
                    or exact.distances_to_rings(
                        lon_lat, *exact.get_rings(shapes[gid])
                    ).max()
                    < 360 / 2**zoom / 4096
                )
                if (zoom, gid) in seen:
                    continue
                seen.add((zoom, gid))
            n_areas[zoom] += properties.get("n_areas", 1)
            n_filings[zoom] += properties["n_filings_2020"]
    assert layers == {"areas", "small_areas"} and n_areas == dict.fromkeys(
        range(4, 12), len(expected)
    )
    assert set(n_filings.values()) == {
        sum(row["n_filings"] for row in expected.values())
    }


def mercator_y_to_latitude(y: float) -> float:
    return math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * y))))


def test_large_polygon_is_split_across_tiles_not_replicated(spark):
    circle = [
        (
            0.5 + math.cos(k * math.pi / 2000) / 100,
            0.5 + math.sin(k * math.pi / 2000) / 100,
        )
        for k in range(4000)
    ]
    pieces = tiles._build_tile_pieces(
        drawing.layer(spark, [[[circle + circle[:1]]]]), [9]
    ).collect()
    assert len(pieces) > 90 and sum(
        len(piece.geom[0][0]) for piece in pieces
    ) < 1.3 * len(circle)
