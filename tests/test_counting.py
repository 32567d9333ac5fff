"""Tests for exact distinct counts and duplicate key detection."""

import pytest
from pyspark.sql import functions as F

from starloom.operators import parcels
from starloom.operators.counting import find_invalid_keys, aggregate_with_distinct_count
from tests.comparison import collect_sorted_rows
from tests.plans import get_physical_plan


def test_bitmap_count_matches_count_distinct(spark):
    ids = [*range(-130, 130), 0, 63, 64, None, -(2**63), 2**63 - 1]
    rows = [(group, id_value) for group in ("a", None) for id_value in ids] + [
        ("b", None)
    ]
    df = spark.createDataFrame(rows, "name string, id bigint")
    actual_df = aggregate_with_distinct_count(
        df, ["name"], "id", "ids", size=F.count("*")
    )
    expected_df = df.groupBy("name").agg(F.count_distinct("id"), F.count("*"))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("nullable", [False, True])
def test_finds_invalid_keys_across_partitions(spark, monkeypatch, nullable):
    monkeypatch.setattr(parcels, "ROWS_PER_TASK", 30)
    keys = [
        (None, "b"),
        *((n, "a") for n in range(100)),
        (3, "a"),
        (4, None),
        (None, "b"),
    ]
    invalid_df = find_invalid_keys(
        spark.createDataFrame(keys, "id bigint, name string"), len(keys), nullable
    )
    duplicates = {(3, "a", 2), (None, "b", 2)}
    assert set(collect_sorted_rows(invalid_df)) == (
        duplicates if nullable else duplicates | {(4, None, 1)}
    )
    assert "MapInArrow" in get_physical_plan(invalid_df)
