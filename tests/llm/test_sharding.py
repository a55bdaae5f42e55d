"""Test sharding, and its k-d tree against a reference that sorts the points at each node."""

from __future__ import annotations

import zlib
from itertools import accumulate
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from parcelstar.llm import queries
from parcelstar.llm.kd_tree import KdTree
from parcelstar.llm.sharding import assign_shards, write_shards
from parcelstar.operators.relational import create_small_dataframe
from tests.llm.corpora import (
    Doc,
    to_multiset,
    documents,
    odd_rows,
    generate_text,
    sample_rows,
    collect_retained_docs,
)


def reference_leaves(
    points: list[tuple], first_leaf: int, n_leaves: int
) -> dict[int, int]:
    """Map each point's tiebreaker to its leaf index."""
    if n_leaves == 1:
        return {tiebreaker: first_leaf for _, _, tiebreaker in points}
    widths = [
        max(values) - min(values) for values in zip(*(point[1] for point in points))
    ]
    axis = widths.index(max(widths))
    n_left_leaves = n_leaves // 2
    points = sorted(points, key=lambda point: (point[1][axis], point[2]))
    cumulative_sizes = list(accumulate(size for size, _, _ in points))
    target_size = cumulative_sizes[-1] * n_left_leaves / n_leaves
    split_index = sum(
        end - point[0] / 2 <= target_size
        for end, point in zip(cumulative_sizes, points)
    )
    right_assignments = reference_leaves(
        points[split_index:], first_leaf + n_left_leaves, n_leaves - n_left_leaves
    )
    return (
        reference_leaves(points[:split_index], first_leaf, n_left_leaves)
        | right_assignments
    )


def assert_contiguous_slots(report: pd.DataFrame) -> None:
    for _, shard in report.sort_values("slot").groupby("shard"):
        assert list(shard.slot) == list(range(len(shard)))
        assert shard.doc_id.dropna().is_monotonic_increasing


def test_splits_at_weighted_median_of_widest_axis(spark):
    rng = Random(0)
    randrange = rng.randrange
    points = [
        (
            1 + randrange(99),
            [rng.choice([7, 7, randrange(3_000)]), randrange(4_000)],
            tiebreaker,
        )
        for tiebreaker in rng.sample(range(2**40), 3_000)
    ]
    points_df = create_small_dataframe(
        spark, points, "size long, coordinates array<long>, tie long"
    )
    assigned_df = KdTree.fit(points_df, axes=2, leaves=5).place(points_df)
    assert dict(assigned_df.select("tie", "node").collect()) == reference_leaves(
        points, 0, 5
    )


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, sample):
    report = queries.document_shards(spark, sample).toPandas()
    texts = {row.doc_id: row.text.encode() for row in sample_rows(sample)}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    assert to_multiset(report.iloc[:, :4].to_numpy()) == to_multiset(expected)
    assert_contiguous_slots(report)

    sizes = report.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8))
    assert (sizes - sizes.mean()).abs().max() <= report["size"].max()
    duplicate_groups = report.groupby("text_crc32").agg(
        {"size": "sum", "shard": "nunique"}
    )
    assert (
        duplicate_groups.shard[duplicate_groups["size"] <= 0.02 * sizes.mean()] == 1
    ).all()


@pytest.mark.usefixtures("as_if_large")
def test_shards_stay_balanced_with_many_duplicate_texts_and_rows(spark):
    rows = [Doc(n, generate_text(n if n % 2 else "copy", 20)) for n in range(800)]
    rows += [Doc(None, "x" * 150)] * 400
    non_finite_col = expr(
        "CASE doc_id WHEN 1 THEN double('NaN') WHEN 3 THEN double('inf') END"
    )
    docs = documents(spark, rows).withColumn("odd", non_finite_col)
    report = assign_shards(docs, ["source", "odd", "n_chars"], shards=4).toPandas()
    assert_contiguous_slots(report)
    sizes = report.groupby("shard")["size"].sum()
    assert len(report) == 1_200 and len(sizes) == 4 and sizes.max() < 1.02 * sizes.min()


def test_writes_each_edge_case_row_once_to_shards_of_target_size(
    spark, odd_docs, tmp_path
):
    total_bytes = sum(len((row.text or "").encode()) + 1 for row in odd_rows())
    write_shards(
        odd_docs, str(tmp_path / "shards"), ["n_chars", "lang"], total_bytes // 2 + 1
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(
        collect_retained_docs(written_df.drop("xshard"), odd_docs)
    ) == to_multiset(odd_rows())
    assert len(list(tmp_path.glob("shards/xshard=*/*.parquet"))) == 2


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_rows_than_shards(spark, count):
    docs = documents(spark, [Doc(1, None, None, None)] * count)
    report = assign_shards(docs, ["lang", "n_chars"], shards=3).collect()
    assert [(row.size, row.slot, row.shard in range(3)) for row in report] == [
        (1, 0, True)
    ] * count
