"""Tests for baskets too large for pair enumeration, connected components of long chains, and purchase paths."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests import by_hand
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    session_settings,
    stored,
    collect_task_metrics,
    collect_tuples,
)
from tillstream.operators.baskets import Baskets
from tillstream.operators.graphs import (
    connected_components,
    compute_hitting_probabilities,
)
from tillstream.operators.product_graph import compute_page_rank, find_product_groups
from tillstream.plans import activity, sales_sql
from tillstream.session import BROADCAST_BYTES, MIN_SLICE_ROWS, PAIRS_PER_TASK
from tillstream.sources.parquet import read_table

LINE_SCHEMA = "invoice_no string, stock_code string, quantity int"
NO_BROADCAST_CONF = {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def expected_affinity(rows):
    baskets = defaultdict(set)
    for invoice, code, quantity in rows:
        if None not in (invoice, code, quantity) and quantity > 0:
            baskets[invoice].add(code)
    item_counts = Counter(code for codes in baskets.values() for code in codes)
    pair_counts = Counter(
        pair for codes in baskets.values() for pair in combinations(sorted(codes), 2)
    )
    return [
        (
            a,
            b,
            pair_count,
            item_counts[a],
            item_counts[b],
            pair_count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), pair_count in pair_counts.items()
        if pair_count >= 3
    ]


def total_shuffle_written(task_metrics, unit):
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in task_metrics
    )


def test_large_basket_results_match_reference_sql(spark, odd_dir):
    baskets = Baskets(read_table(spark, odd_dir, "invoice_lines"), pair_limit=2)
    assert_same_rows(
        baskets.affinity(), query_duckdb(odd_dir, sales_sql.PRODUCT_PAIR_AFFINITY)
    )
    assert_same_rows(
        baskets.neighbour_counts(),
        query_duckdb(odd_dir, sales_sql.PRODUCT_COPURCHASE_RANK).drop("score"),
    )


def test_page_rank_is_independent_of_pair_limit(spark, odd_dir):
    lines_df = read_table(spark, odd_dir, "invoice_lines")
    assert_same_rows(
        *(
            compute_page_rank(Baskets(lines_df, pair_limit), iterations=3)
            for pair_limit in (2, 512)
        )
    )


def test_full_catalogue_basket_avoids_pair_enumeration(spark):
    size = 60_000
    full_basket_df = spark.range(size).selectExpr(
        "'all' AS invoice_no", "string(id) AS stock_code", "1 AS quantity"
    )
    small_baskets_df = spark.range(size).selectExpr(
        "string(id div 3)", "string(id)", "1"
    )
    neighbours_df = Baskets(
        full_basket_df.union(small_baskets_df), pair_limit=2
    ).neighbour_counts()
    assert collect_tuples(neighbours_df.groupBy("neighbours").count()) == [
        (size - 1, size)
    ]


def test_large_basket_cost_scales_with_lines_not_pairs(spark):
    size = 200_000
    large_baskets_df = spark.range(2 * size).selectExpr(
        "string(id % 2)", "format_string('%06d', id div 2)", "1"
    )
    small_basket = [("a", "000001", 1), ("a", "000002", 1), ("a", "other", 1)]
    baskets = Baskets(
        make_df(
            spark, small_basket, "invoice_no string, stock_code string, quantity int"
        ).union(large_baskets_df)
    )
    assert collect_tuples(baskets.pairs(min_together=3)) == [
        ("000001", "000002", 3, 3, 3)
    ]
    degree_distribution_df = baskets.neighbour_counts().groupBy("neighbours").count()
    assert_same_rows(degree_distribution_df, [(size - 1, size - 2), (size, 2), (2, 1)])


def test_pair_counting_respects_pairs_per_task_limit(spark, tmp_path):
    num_groups, size, limit = 40, 100, 15_000
    codes = [f"{i:04d}" for i in range(num_groups * size)]
    rows = [
        (f"{int(code) // size}-{sale}", code, 1) for code in codes for sale in range(3)
    ]
    lines_df = make_df(
        spark, rows, "invoice_no string, stock_code string, quantity int"
    )
    actual = []
    with session_settings(spark, {PAIRS_PER_TASK: str(limit)}):
        task_metrics = collect_task_metrics(
            spark,
            tmp_path / "log",
            lambda: actual.extend(
                collect_tuples(find_product_groups(Baskets(lines_df)))
            ),
        )
    assert_same_rows(
        actual, [(code, codes[int(code) // size * size], size) for code in codes]
    )
    # Every pair is frequent here, so each reduce task writes out all the pair counts it aggregated.
    reduce_tasks = [
        task
        for task in task_metrics
        if task["Shuffle Read Metrics"]["Total Records Read"]
    ]
    records_written = [
        task["Output Metrics"]["Records Written"] for task in reduce_tasks
    ]
    assert sum(records_written) >= num_groups * size * (size - 1) // 2
    assert max(records_written) <= limit


def test_hot_product_pairs_are_split_across_tasks_and_aggregated(spark):
    num_other_products, limit = 20_000, 1_500
    sales_df = spark.range(2 * num_other_products).selectExpr(
        "string(id) AS invoice_no", f"concat('p', id % {num_other_products}) AS other"
    )
    baskets = Baskets(
        sales_df.selectExpr(
            "invoice_no", "explode(array('bag', other)) AS stock_code", "1 AS quantity"
        )
    )
    with session_settings(spark, {PAIRS_PER_TASK: str(limit), MIN_SLICE_ROWS: "10"}):
        actual = collect_tuples(
            baskets._small_basket_pairs(baskets.members).withColumn(
                "task", spark_partition_id()
            )
        )
    assert_same_rows(
        [row[:3] for row in actual],
        [("bag", f"p{i}", 2) for i in range(num_other_products)],
    )
    assert max(Counter(row[3] for row in actual).values()) <= limit


def test_shuffle_reads_stay_bounded_with_one_large_basket_and_many_infrequent_pairs(
    spark, tmp_path
):
    # Baskets are a grid's rows, columns and diagonals: each product is in three, and no pair co-occurs twice.
    grid_size, limit = 41, 10_000
    cells = [
        (row, column, f"{row:02d}{column:02d}")
        for row in range(grid_size)
        for column in range(grid_size)
    ]
    rows = [
        (basket, code, 1)
        for r, c, code in cells
        for basket in (f"r{r}", f"c{c}", f"d{(r + c) % grid_size}")
    ]
    rows += [
        ("large", code, 1)
        for code in ("0000", "0001", *(f"new{i}" for i in range(grid_size)))
    ]
    rows += [("small", "0000", 1), ("small", "0001", 1)]
    baskets = Baskets(
        make_df(spark, rows, "invoice_no string, stock_code string, quantity int"),
        grid_size,
    )
    actual = []
    with session_settings(spark, {PAIRS_PER_TASK: str(limit)}):
        task_metrics = collect_task_metrics(
            spark,
            tmp_path / "log",
            lambda: actual.extend(collect_tuples(baskets.affinity())),
        )
    assert_same_rows(actual, [("0000", "0001", 3, 5, 5, 3 * (3 * grid_size + 2) / 25)])
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics)
        <= limit
    )


def test_stock_codes_are_not_shuffled_once_per_pair(spark, tmp_path):
    rng = Random(1)
    num_invoices = 40
    size = 200
    code_bytes = 64
    codes = [rng.randbytes(code_bytes // 2).hex() for _ in range(1000)]
    rows = [
        (str(invoice), code, 1)
        for invoice in range(num_invoices)
        for code in rng.sample(codes, size)
    ]
    baskets = Baskets(make_df(spark, rows, LINE_SCHEMA))
    actual = []
    task_metrics = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: actual.extend(collect_tuples(baskets.affinity())),
    )
    assert_same_rows(actual, expected_affinity(rows))
    assert total_shuffle_written(task_metrics, "Bytes") <= 4 * len(rows) * code_bytes


def test_basket_sizes_are_aggregated_without_shuffling_every_line(spark, tmp_path):
    num_invoices, size, actual = 500, 40, []
    lines_df = spark.range(num_invoices * size).selectExpr(
        f"string(id div {size}) AS invoice_no",
        "string(id % 1000) AS stock_code",
        "1 AS quantity",
    )
    task_metrics = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: actual.extend(collect_tuples(Baskets(lines_df).sizes)),
    )
    assert_same_rows(actual, [(str(invoice), size) for invoice in range(num_invoices)])
    assert total_shuffle_written(task_metrics, "Records") <= 4 * num_invoices


def test_large_invoice_is_aggregated_across_multiple_tasks(spark, tmp_path):
    size, actual = 50_000, []
    lines_df = spark.range(2 * size).selectExpr(
        "'1' AS invoice_no", f"string(id % {size}) AS stock_code", "1 AS quantity"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        task_metrics = collect_task_metrics(
            spark,
            tmp_path / "log",
            lambda: actual.extend(collect_tuples(Baskets(lines_df).large_sizes)),
        )
    assert actual == [("1", size)]
    assert (
        max(task["Output Metrics"]["Records Written"] for task in task_metrics)
        <= size // 4
    )


@pytest.mark.parametrize(
    ("pair_limit", "settings"), [(512, {}), (4, {}), (4, NO_BROADCAST_CONF)]
)
def test_affinity_handles_null_duplicate_and_edge_case_lines(
    spark, pair_limit, settings
):
    # Synthetic codes that differ in case, padding or leading zeros. Their frequency order differs from their sort order.
    codes = ["a", "", "\U0001f600", "A", None, "007", "\uffee", "a ", "7", "é"]
    invoices = [None, "", *map(str, range(60))]
    quantities = [1, 1, 1, 5, 0, -1, None]
    rng = Random(2)
    sampled_codes = rng.choices(codes, range(len(codes), 0, -1), k=700)
    rows = [
        (rng.choice(invoices), code, rng.choice(quantities)) for code in sampled_codes
    ]
    rows += (
        rows[::3]
        + [("repeats", code, 1) for code in ("a", "7")] * 600
        + [("alone", "rare", 1)]
    )
    with session_settings(spark, settings):
        assert_same_rows(
            Baskets(make_df(spark, rows, LINE_SCHEMA), pair_limit).affinity(),
            expected_affinity(rows),
        )


@pytest.mark.parametrize(
    "sold",
    [[], [(None, "a", 1), ("1", None, 1)], [(invoice, "a", 1) for invoice in "123"]],
)
def test_affinity_is_empty_with_fewer_than_two_products(spark, sold):
    assert collect_tuples(Baskets(make_df(spark, sold, LINE_SCHEMA)).affinity()) == []


def test_connected_components_of_long_chains_with_random_ids(spark):
    nodes = Random(1).sample(range(1000), 300)
    chains = nodes[:250], nodes[250:298], nodes[298:]
    edges_df = make_df(
        spark,
        [edge for chain in chains for edge in pairwise(chain)],
        "source int, target int",
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("block_nodes", [100, 1], ids=["one round", "node by node"])
def test_hitting_probabilities_with_cycles_and_dead_ends(spark, block_nodes):
    edges = [
        ("a", "a", 1),
        ("a", "b", 49),
        ("a", None, 50),
        ("b", "goal", 3),
        ("b", "lost", 1),
    ]
    edges += [("lost", None, 99), ("lost", "lost", 1), ("goal", "lost", 5)]
    transitions_df = make_df(
        spark, edges, "source string, target string, weight bigint"
    )
    actual_df = compute_hitting_probabilities(transitions_df, "goal", block_nodes)
    assert_same_rows(
        actual_df, [("a", 0.75 * 49 / 99), ("b", 0.75), ("lost", 0.0), ("goal", 1.0)]
    )
    assert actual_df.filter(col("node") == "lost").first().probability == 0


def test_hitting_probabilities_on_large_graph_with_slow_absorption(spark):
    rng, num_nodes = Random(1), 800
    edges = [
        (node, (node + rng.randint(-20, 20)) % num_nodes, 1000)
        for node in range(num_nodes)
        for _ in range(5)
    ]
    edges += [(node, node, 50_000_000) for node in range(num_nodes)] + [
        (node, None, 1) for node in range(0, num_nodes, 4)
    ]
    coefficients = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        coefficients[source, source] += weight
        if target is not None:
            coefficients[source, target] -= weight
    coefficients[0] = rhs = np.eye(num_nodes)[0]
    edge_rows = [
        (str(source), None if target is None else str(target), weight)
        for source, target, weight in edges
    ]
    actual_df = compute_hitting_probabilities(
        make_df(spark, edge_rows, "source string, target string, weight bigint"), "0"
    )
    assert_same_rows(
        actual_df, zip(map(str, range(num_nodes)), np.linalg.solve(coefficients, rhs))
    )


def test_purchase_probabilities_match_fixed_point_iteration(
    spark, data_dir, as_if_huge
):
    rows_with_type = (
        row for row in stored(data_dir, "activity_log") if row[4] is not None
    )
    events = sorted(
        (user_id, event_ts, record_id, event_type)
        for record_id, _, _, user_id, event_type, event_ts in rows_with_type
    )
    transitions = defaultdict(Counter)
    for event, next_event in pairwise([*events, (None,) * 4]):
        is_same_session = (
            next_event[0] == event[0]
            and next_event[1] - event[1] <= 300 * by_hand.SECOND
        )
        transitions[event[3]][next_event[3] if is_same_session else None] += 1
    probabilities = defaultdict(float, purchase=1.0)
    for _ in range(2000):
        for source in transitions.keys() - {"purchase"}:
            probabilities[source] = (
                sum(
                    probabilities[target] * n
                    for target, n in transitions[source].items()
                )
                / transitions[source].total()
            )
    expected = [
        (source, targets.total(), probabilities[source])
        for source, targets in transitions.items()
    ]
    assert_same_rows(activity.purchase_path_probability(spark, data_dir), expected)
