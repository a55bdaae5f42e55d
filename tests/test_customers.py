"""Tests for customer scores, segments, clusters and buyer counts."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from parcelstar.customers.clusters import cluster_customers
from parcelstar.operators.relational import create_small_dataframe
from tests.support import collect_sorted_rows, source

RFM_SCHEMA = "customer_id string, recency int, frequency bigint, monetary double"


def test_cluster_count_does_not_exceed_distinct_rfm_vectors(spark):
    rfm_rows = [
        ("a", 1, 3, 0.1),
        ("b", 9, 3, 0.1),
        ("c", 9, 3, 0.1),
        ("free", 1, 1, 0.0),
    ]
    result = cluster_customers(create_small_dataframe(spark, rfm_rows, RFM_SCHEMA))
    assert collect_sorted_rows(result.assignments) == [("a", 2), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(result.means.select("cluster_number", "customers")) == [
        (1, 2),
        (2, 1),
    ]
