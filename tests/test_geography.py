"""Tests for zip code centroids, place names and hub placement."""

from __future__ import annotations

import numpy as np
import pytest
from parcelstar.geography.zips import (
    compute_robust_centroids,
    get_most_frequent_place_names,
)
from parcelstar.operators.relational import create_small_dataframe
from tests.support import collect_sorted_rows


def test_zip_centroid_excludes_outlier_with_swapped_coordinates(spark):
    coordinates = [
        (-23.0, -46.0),
        (-23.25, -46.25),
        (-23.125, -46.125),
        (-46.0, -23.0),
        (None, 1.0),
    ]
    points_df = create_small_dataframe(
        spark,
        [(1, *lat_lng) for lat_lng in coordinates],
        "zip_code int, lat double, lng double",
    )
    assert collect_sorted_rows(compute_robust_centroids(points_df)) == [
        (1, 4, -23.1875, -46.0625, 1, -23.125, -46.125)
    ]


def test_most_frequent_place_names_normalize_spelling_and_ignore_blanks(spark):
    names = [
        ("Vitória", "rj"),
        ("VITORIA ", " RJ"),
        ("Abadia", "SP"),
        *[(" ", "SP")] * 3,
    ]
    points_df = create_small_dataframe(
        spark,
        [*((1, *name) for name in names), (2, None, "")],
        "zip_code int, city string, state string",
    )
    assert collect_sorted_rows(get_most_frequent_place_names(points_df)) == [
        (1, "vitoria", "SP", 2, 2),
        (2, None, None, 0, 0),
    ]
