import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, expr, lit, struct

from tests.drawing import box, layer, scale_and_translate, plain, ring
from tractile.functions import geojson, geometry, rates, text


def evaluate(spark, column, rows, schema):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema)
        .coalesce(1)
        .select(column)
        .collect()
    ]


def evaluate_on_shapes(spark, column, *shapes):
    return [row[0] for row in layer(spark, list(shapes)).select(column).collect()]


def test_filing_rate_uses_exact_half_up_rounding(spark):
    counts = [(1, 8), (29, 200), (23, 160), (5, 0), (0, None), (5, None), (30, 7)]
    rates_col = struct(rates.filing_rate(places=0), rates.filing_rate(places=2))
    integer_rates, decimal_rates = zip(
        *evaluate(spark, rates_col, counts, "n_filings long, renter_count long")
    )
    assert integer_rates == (13, 15, 14, 0, 0, None, 429)
    assert decimal_rates == (
        12.5,
        14.5,
        Decimal("14.38"),
        0,
        0,
        None,
        Decimal("428.57"),
    )


def test_renter_rate_uses_half_even_rounding(spark):
    counts = [
        (7, 1),
        (17, 23),
        (0, 3),
        (0, 0),
        (0, None),
        (None, 0),
        (None, 5),
        (4, None),
    ]
    actual = evaluate(
        spark, rates.renter_rate(), counts, "owner_count long, renter_count long"
    )
    assert actual == [12, 57, 100, 0, 0, 0, None, None]


def test_block_group_name_and_id_differ_only_for_all_zeros(spark):
    name_and_id_col = array(text.block_group_name(), text.block_group_id())
    actual = evaluate(
        spark,
        name_and_id_col,
        [("001704", "2"), ("000000", "0"), ("000000", "3")],
        "tractce string, blkgrpce string",
    )
    assert actual == [["17042", "17042"], ["0", ""], ["3", "3"]]


def test_text_is_split_on_ascii_whitespace_only(spark):
    # These addresses are synthetic.
    addresses = [
        " 1 \tÉLM\vSt,\r\n\fx1234 ",
        "1 elm 12345",
        "elm 12345",
        "123456",
        "é1234",
        " \n",
        None,
    ]
    text_and_zip_col = array(text.normalize_text("a"), text.extract_zip_code("a"))
    assert evaluate(spark, text_and_zip_col, [(a,) for a in addresses], "a string") == [
        ["1 élm st, x1234", "X1234"],
        ["1 elm 12345", "12345"],
        ["elm 12345", None],
        ["123456", None],
        ["é1234", None],
        [None, None],
        [None, None],
    ]


def test_measures_ignore_winding_order_and_preserve_precision_far_from_origin(spark):
    shape = [[box(0, 0, 4, 4)[::-1], box(2, 2, 3, 3)[::-1]], [box(6, 0, 7, 1)]]
    scale = 2.0**-24
    measures = struct(
        geometry.area(), geometry.perimeter(), geometry.centroid(), geometry.n_holes()
    )
    original, scaled, missing = evaluate_on_shapes(
        spark, measures, shape, scale_and_translate(shape, -123, 45, scale), None
    )
    assert original == (16, 24, (2.25, 1.875), 1)
    assert scaled == (
        16 * scale**2,
        24 * scale,
        (-123 + 2.25 * scale, 45 + 1.875 * scale),
        1,
    )
    assert missing == (None,) * 4


def test_snapping_rounds_ties_up_and_drops_degenerate_rings(spark):
    shell = ring(-2.5, -1.5, 3.5, -1.5, 3.6, -1.4, 3.5, 4.5, -2.5, 4.5)
    sliver = [box(10, 0, 20, 0.4), box(11, 0.1, 12, 0.2)]
    actual = evaluate_on_shapes(
        spark,
        geometry.snapped(grid=1),
        [sliver, [shell, box(0.1, 0.1, 0.3, 0.3)]],
        [sliver],
        None,
    )
    assert [plain(shape) for shape in actual] == [[[box(-2, -1, 4, 5)]], [], None]


def test_orient_rings_reverses_only_misoriented_rings(spark):
    result_col = struct(geometry.orient_rings(), geometry.count_misoriented_rings())
    ((shape, n_reversed),) = evaluate_on_shapes(
        spark,
        result_col,
        [[box(0, 0, 9, 9)[::-1], box(1, 1, 2, 2), box(3, 3, 4, 4)[::-1]]],
    )
    assert (plain(shape), n_reversed) == (
        [[box(0, 0, 9, 9), box(1, 1, 2, 2)[::-1], box(3, 3, 4, 4)[::-1]]],
        2,
    )


@pytest.mark.parametrize("feature_id", ["7", "", 'a"}\\}'])
def test_features_escape_ids_and_keep_null_properties(spark, feature_id):
    df = spark.range(1).select(
        lit(feature_id).alias("id"), expr("int(NULL) AS `a.b`"), lit('"\n').alias("c")
    )
    df = df.withColumn("properties", geojson.record_to_json(["a.b", "c"]))
    assert json.loads(
        df.select(geojson.feature_to_geojson("id", "NULL", "properties")).first()[0]
    ) == {
        "type": "Feature",
        "id": feature_id,
        "geometry": None,
        "properties": {"a.b": None, "c": '"\n'},
    }
