"""Test generic operators against brute-force results, using both default and skew-aware plans."""

import random
import statistics
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id
from pyspark.sql.types import StructType

from tests.comparing import collect_sorted_rows
from vialmark.operators import graphs, groups, joins, keys, merge, ordering, spread
from vialmark.scratch import create_literal_df
from vialmark.settings import BROADCAST_THRESHOLD_BYTES_KEY, SKEW_THRESHOLD_ROWS_KEY

EARLIER = datetime(2024, 1, 1)
NOW = datetime(2024, 2, 1)


@pytest.fixture
def table(spark):
    def create_df(ddl, rows):
        schema = StructType.fromDDL(ddl)
        return create_literal_df(
            spark, [dict(zip(schema.names, row)) for row in rows], schema
        )

    return create_df


def generate_skewed_prices() -> list[tuple]:
    """Generate groups of varying size, including null-key, all-duplicate and all-null groups."""
    rng = random.Random(11)
    rows = [("copies", Decimal(7))] * 40 + [("unpriced", None)] * 9
    for key, size in [
        ("hot", 301),
        (None, 50),
        *[(f"size {size}", size) for size in range(1, 9)],
    ]:
        rows += [
            (key, Decimal(rng.randrange(-20, 200)).scaleb(-4)) for _ in range(size)
        ]
    rows += [("hot", None)] * 5
    rng.shuffle(rows)
    return rows


def group_prices_by_key() -> dict:
    prices_by_key = defaultdict(list)
    for key, price in generate_skewed_prices():
        prices_by_key[key] += [] if price is None else [price]
    return prices_by_key


@pytest.mark.usefixtures("every_plan")
class TestGroups:
    @pytest.fixture
    def prices(self, table):
        return table("key string, price decimal(18,4)", generate_skewed_prices())

    def test_computes_median_per_group(self, prices):
        def compute_medians(df, grouped):
            return grouped.aggregate(df, {"median": "price"}, priced=count("price"))

        assert set(
            collect_sorted_rows(
                groups.apply_per_group(prices, ["key"], compute_medians)
            )
        ) == {
            (key, len(values), statistics.median(values) if values else None)
            for key, values in group_prices_by_key().items()
        }

    def test_assigns_row_numbers_per_group(self, prices):
        priced = prices.dropna(subset="price")
        numbered = ordering.with_group_row_number(priced, ["key"], [desc("price")])
        assert sorted(collect_sorted_rows(numbered), key=str) == sorted(
            (
                (key, price.quantize(Decimal("0.0001")), row_number, len(values))
                for key, values in group_prices_by_key().items()
                for row_number, price in enumerate(sorted(values, reverse=True), 1)
            ),
            key=str,
        )

    def test_keeps_all_rows_tied_for_minimum(self, prices):
        def get_min_rows(df, grouped):
            return grouped.attach(grouped.keep_least(df, "price"), ties=count("*"))

        result = groups.apply_per_group(
            prices.dropna(subset="price"), ["key"], get_min_rows
        )
        assert set(collect_sorted_rows(result)) == {
            (key, min(values), values.count(min(values)))
            for key, values in group_prices_by_key().items()
            if values
        }

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_lookup_join_matches_standard_join(self, prices, table, how):
        lookup_df = table(
            "key string, name string", [("hot", "h"), ("size 1", "s"), (None, "n")]
        )
        expected = prices.join(lookup_df, "key", how)
        assert collect_sorted_rows(
            joins.lookup_join(prices, lookup_df, ["key"], how)
        ) == collect_sorted_rows(expected)


def test_only_keys_above_skew_threshold_are_hot(table, configure):
    configure({SKEW_THRESHOLD_ROWS_KEY: 2})
    df = table("key string", [("at the limit",)] * 2 + [("above",), (None,)] * 3)
    assert collect_sorted_rows(groups.find_hot_keys(df, ["key"])) == [
        (None,),
        ("above",),
    ]


def test_duplicate_rows_are_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates = spark.range(0, 8000, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    partition_sizes = (
        spread.range_partition_and_sort(duplicates, ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(partition_sizes)) <= 2000


def test_broadcast_threshold_is_measured_in_bytes(table, configure):
    configure({BROADCAST_THRESHOLD_BYTES_KEY: 1000})
    assert spread.fits_broadcast(table("name string", [("short",)] * 10))
    assert not spread.fits_broadcast(table("name string", [("long" * 500,)]))


def test_as_of_join_excludes_exact_matches_and_spans_gaps(table):
    left_df = table(
        "key string, time int", [("a", 1), ("a", 3), ("a", 9), ("a", None), ("b", 5)]
    )
    right_df = table(
        "key string, time int, fact string", [("a", 1, "one"), ("a", 3, "three")]
    )

    def collect_matches(**join_options):
        joined = joins.as_of_join(left_df, right_df, "key", "time", **join_options)
        return [fact for _, _, fact in collect_sorted_rows(joined)]

    assert collect_matches() == [None, None, "one", "three", None]
    assert collect_matches(forward=True) == [None, "three", None, None, None]


class TestUpsert:
    @pytest.fixture
    def stored(self, table):
        rows = [
            ("kept", "k", EARLIER),
            ("same", None, EARLIER),
            ("cleared", "c", EARLIER),
        ]
        return table("key string, value string, updated_date timestamp_ntz", rows)

    @pytest.fixture
    def incoming(self, table):
        return table(
            "key string, value string",
            [("same", None), ("cleared", None), ("new", None)],
        )

    def test_replaces_whole_rows(self, stored, incoming):
        assert collect_sorted_rows(merge.upsert(stored, incoming, ["key"], NOW)) == [
            ("cleared", None, NOW),
            ("kept", "k", EARLIER),
            ("new", None, NOW),
            ("same", None, NOW),
        ]

    def test_changed_only_preserves_timestamps_of_unchanged_rows(
        self, stored, incoming
    ):
        merged = merge.upsert(stored, incoming, ["key"], NOW, changed_only=True)
        assert [row[2] for row in collect_sorted_rows(merged)] == [
            NOW,
            EARLIER,
            NOW,
            EARLIER,
        ]

    def test_dry_run(self, stored, incoming):
        assert dict(
            collect_sorted_rows(merge.upsert_actions(stored, incoming, ["key"]))
        ) == {
            "cleared": "changed",
            "new": "inserted",
            "same": "unchanged",
        }


def test_deduplication_keeps_one_whole_row_per_key(table):
    df = table(
        "key int, a int, b int", [(1, 9, 1), (1, None, 2), (1, 0, 2), (2, None, None)]
    )
    assert collect_sorted_rows(keys.max_row_per_key(df, ["key"], ["b"])) == [
        (1, 0, 2),
        (2, None, None),
    ]


def test_connected_components_handles_long_chain_star_and_isolated_nodes(table):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    memberships = [
        (member, index + offset)
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(member, 999) for member in range(300, 360)]
    memberships += [(400, None), (401, None), (402, 1000)]
    components = graphs.connected_components(
        table("m int, s int", memberships), "m", "s"
    )
    assert collect_sorted_rows(components) == [
        *[(member, 0) for member in range(200)],
        *[(member, 300) for member in range(300, 360)],
        *[(member, member) for member in range(400, 403)],
    ]


def test_chains_resolve_to_terminal_node(table):
    edges = [(node, node + 1) for node in range(70)] + [(100, 68), (200, 201)]
    assert collect_sorted_rows(
        graphs.resolve_chains(table("start int, end int", edges))
    ) == [
        *[(node, 70, 70 - node) for node in range(70)],
        (100, 70, 3),
        (200, 201, 1),
    ]
