import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickyield.operators import joins
from clickyield.operators.cleaning import deduplicate_by_key
from clickyield.operators.ranking import (
    assign_record_ids,
    with_running_totals,
    top_n_by_visits,
)
from tests.support import get_broadcast_join_keys, make_df, get_physical_plan, rows

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows where half are duplicates of one hot key and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'robot' WHEN id % 10 > 1 THEN concat('s', id) END AS key"
    return spark.range(9_000, numPartitions=8).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return make_df(
        spark, "key string, value int", [("robot", 1), ("s3", 2), ("absent", 3)]
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_unsalted_join(skewed, lookup, as_on_a_cluster, how):
    joined_df = joins.lookup_join(skewed, lookup, "key", how)
    assert not get_broadcast_join_keys(get_physical_plan(joined_df))
    assert rows(joined_df) == rows(skewed.join(lookup, "key", how))


def test_salting_distributes_identical_rows_across_partitions(
    skewed, lookup, as_on_a_cluster
):
    joined_df = joins.lookup_join(skewed, lookup, "key", "left")
    partition_sizes = Counter(
        pid for (pid,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 9_000 / 3


def test_salt_bucket_count_scales_with_key_frequency(skewed):
    assert rows(joins._find_hot_keys(skewed, "key")) == [(None, 2), ("robot", 8)]


def test_lookup_is_broadcast_only_within_size_limit(
    skewed, lookup, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    size_bytes = joins.estimate_size_bytes(lookup)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", size_bytes)
    assert get_broadcast_join_keys(
        get_physical_plan(joins.lookup_join(skewed, lookup, "key"))
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", size_bytes - 1)
    assert not get_broadcast_join_keys(
        get_physical_plan(joins.lookup_join(skewed, lookup, "key"))
    )


def test_deduplicate_by_key_keeps_first_row_intact(spark):
    data = [
        (3, "a", "late"),
        (1, "a", None),
        (5, None, "x"),
        (4, None, "y"),
        (2, "A", "z"),
    ]
    deduplicated_df = deduplicate_by_key(
        make_df(spark, "line int, id string, city string", data), ["id"], ["line"]
    )
    assert rows(deduplicated_df) == [(1, "a", None), (2, "A", "z"), (4, None, "y")]


def test_running_totals_span_partitions_and_reset_per_group(spark, as_on_a_cluster):
    rng = random.Random(3)
    data = [
        (rng.choice(["a", "a", "a", "b", None]), n, rng.randrange(9))
        for n in range(400)
    ]
    amounts_df = make_df(spark, "g string, n int, amount bigint", data)
    totals, prefix_sums = defaultdict(int), {}
    for group, n, amount in reversed(data):
        prefix_sums[n] = totals[group]
        totals[group] += amount
    result_df = with_running_totals(amounts_df, [F.desc("n")], ["amount"], by=["g"])
    assert rows(result_df, "n", "amount_before", "amount_total") == [
        (n, prefix_sums[n], totals[group]) for group, n, _ in data
    ]


def test_running_totals_stay_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = with_running_totals(spark.range(10_000), ["id"], ["id"])
    result_rows = totals_df.select(F.spark_partition_id(), "id_before").collect()
    assert max(Counter(pid for pid, _ in result_rows).values()) < 5_000


def test_top_n_breaks_ties_by_ascending_value(spark):
    counts_df = make_df(
        spark, "visits bigint, city string", [(1, "b"), (1, "Z"), (1, "a"), (2, "z")]
    )
    assert top_n_by_visits(counts_df, "city", 2).collect() == [("z", 1, 2), ("Z", 2, 1)]


def test_record_ids_are_assigned_by_file_then_position(spark, as_on_a_cluster):
    files = [(i % 5, f"f{i:02d}", 1 + i % 7) for i in range(40)]
    data = sorted((day, name, n + 1) for day, name, size in files for n in range(size))
    records_df = make_df(spark, "day int, name string, record_no bigint", data[::-1])
    result_df, last_id = assign_record_ids(records_df, ["day", "name"], 100)
    actual = rows(result_df, "id", "day", "name", "record_no")
    assert last_id == 100 + len(data)
    assert actual == [
        (record_id, *record) for record_id, record in enumerate(data, start=101)
    ]
