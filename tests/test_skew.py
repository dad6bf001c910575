"""Test operators that must keep partitions balanced under key skew."""

import random
from statistics import median

from roofmatch.operators.skew import skew_join, compute_exact_medians, with_group_rank
from roofmatch.session import derive_session
from tests.bruteforce.land import group_by
from tests.support import assert_same_rows, get_executed_plan

# Lower the thresholds so that a partition of a few thousand rows counts as skewed.
SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def generate_skewed_rows():
    rng = random.Random(1)
    return [(rng.choice("aaaaaabbcd"), n, rng.randrange(50) / 4) for n in range(601)]


def create_df(spark, rows):
    session = derive_session(spark, SMALL_PARTITIONS_CONF)
    return session.createDataFrame(rows, "kind string, id int, amount double")


def test_skew_join_lets_aqe_split_hot_key(spark, capsys):
    ids_df = derive_session(spark, SMALL_PARTITIONS_CONF).range(20_000)
    skewed_df = ids_df.selectExpr("id", "IF(id % 9 = 0, id, 0) AS key")
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left")
    assert "skew=true" in get_executed_plan(joined_df, capsys)


def test_group_rank_continues_across_range_partitions(spark):
    rows = generate_skewed_rows()
    expected = [
        (*row, rank, len(group))
        for group in group_by(rows, lambda row: row[0]).values()
        for rank, row in enumerate(sorted(group, key=lambda row: row[:0:-1]), 1)
    ]
    assert_same_rows(
        with_group_rank(create_df(spark, rows), ["kind"], ["amount", "id"]), expected
    )


def test_global_ranks_are_contiguous_within_each_partition(spark):
    ranked_df = with_group_rank(
        create_df(spark, generate_skewed_rows()), [], ["amount", "id"]
    )
    rows = ranked_df.selectExpr("place", "spark_partition_id() AS part").collect()
    assert [row.place for row in rows] == list(range(1, 602))
    assert len({row.part for row in rows}) > 1


def test_medians_are_exact(spark):
    rows = generate_skewed_rows()
    expected = [
        (kind, len(group), median(amount for *_, amount in group))
        for kind, group in group_by(rows, lambda row: row[0]).items()
    ]
    assert_same_rows(
        compute_exact_medians(create_df(spark, rows), ["kind"], ["amount"]), expected
    )
