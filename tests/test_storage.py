"""Warehouse storage: replacement, partition merges, catalog visibility, lineage cuts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def test_write_table_replaces_and_registers(spark, warehouse):
    warehouse.write_table(spark.range(5), "ops", "numbers")
    back = warehouse.write_table(spark.range(3), "ops", "numbers")
    assert sorted(r["id"] for r in back.collect()) == [0, 1, 2]
    assert spark.table("ops.numbers").count() == 3


def test_partitioned_table_is_visible_through_the_catalog(spark, warehouse):
    df = spark.range(10).withColumn("year", (F.col("id") % 3).cast("int"))
    warehouse.write_table(df, "bronze", "partitioned_numbers", partition_by=["year"])
    assert spark.table("bronze.partitioned_numbers").count() == 10


def test_merge_partitions_only_replaces_touched_partitions(spark, warehouse):
    df = spark.range(9).withColumn("year", (F.col("id") % 3).cast("int"))
    warehouse.write_table(df, "bronze", "merged_numbers", partition_by=["year"])
    update = spark.createDataFrame([(100, 1)], "id bigint, year int")
    warehouse.merge_partitions(update, "bronze", "merged_numbers", ["year"])
    got = sorted((r["year"], r["id"]) for r in warehouse.read("bronze", "merged_numbers").collect())
    assert got == [(0, 0), (0, 3), (0, 6), (1, 100), (2, 2), (2, 5), (2, 8)]
    assert spark.table("bronze.merged_numbers").count() == 7


def test_materialize_cuts_lineage_and_allows_write_back(spark, warehouse):
    warehouse.write_table(spark.range(4), "ops", "loop")
    grown = warehouse.read("ops", "loop").unionByName(spark.range(4, 6))
    warehouse.write_table(warehouse.materialize(grown), "ops", "loop")
    assert warehouse.read("ops", "loop").count() == 6


def test_views_and_tables_swap_names(spark, warehouse):
    warehouse.write_table(spark.range(2), "silver", "swap_me")
    view = warehouse.publish_view("silver", "swap_me", "SELECT 1 AS one")
    assert view.collect()[0]["one"] == 1
    assert spark.catalog.getTable("silver.swap_me").tableType == "VIEW"
    warehouse.write_table(spark.range(2), "silver", "swap_me")
    assert spark.catalog.getTable("silver.swap_me").tableType != "VIEW"


def test_a_write_that_fails_half_way_leaves_the_old_rows(spark, warehouse):
    warehouse.write_table(spark.range(5), "ops", "kept_numbers")
    before = warehouse.location("ops", "kept_numbers")
    broken = spark.range(0, 400, 1, 8).select(F.when(F.col("id") < 399, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        warehouse.write_table(broken, "ops", "kept_numbers")
    assert warehouse.location("ops", "kept_numbers") == before
    assert warehouse.read("ops", "kept_numbers").count() == spark.table("ops.kept_numbers").count() == 5


def test_a_reader_keeps_the_version_it_began_with(spark, warehouse):
    old = warehouse.write_table(spark.range(5), "ops", "versions")
    warehouse.write_table(spark.range(7), "ops", "versions")
    assert (old.count(), warehouse.read("ops", "versions").count(), spark.table("ops.versions").count()) == (5, 7, 7)
    assert len(warehouse.superseded("ops", "versions")) == 1
