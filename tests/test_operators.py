"""Tests for the generic operators on inline data, using a Python reference where simpler."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from chargelake.errors import SchemaError
from chargelake.operators import alignment, cleaning
from chargelake.operators.components import connected_components
from chargelake.operators.frames import fingerprint, create_literal_df
from chargelake.operators.latest import get_max_row_per_key
from chargelake.operators.medians import exact_medians
from chargelake.operators.partitioning import with_partition_date
from chargelake.operators.ranking import with_ranks
from chargelake.register.merge import merge_registers
from tests.brute_force import groups_of
from tests.compare import assert_same_rows, collect_tuples


def test_cleaning_selects_columns_by_name_and_preserves_types(spark):
    schema = (
        "DATE_x string, `a.time` timestamp_ntz, updated date, consolidated_n int,"
        " consolidated_ok boolean, created_at string"
    )
    df = create_literal_df(
        spark,
        [
            ("0001-01-01", datetime(2, 3, 4), date(9, 1, 1), 1, True, "0001-01-01"),
            ("", datetime(2020, 1, 1), date(10, 1, 1), 0, False, ""),
        ],
        schema,
    )
    cleaned_df = cleaning.nullify_placeholder_dates(df)
    assert cleaned_df.dtypes == df.dtypes
    assert_same_rows(
        cleaned_df,
        [
            (None, None, None, 1, True, "0001-01-01"),
            (None, datetime(2020, 1, 1), date(10, 1, 1), 0, False, ""),
        ],
    )
    assert_same_rows(
        cleaning.nullify_placeholder_dates(cleaned_df), collect_tuples(cleaned_df)
    )


def test_cleaning_and_audit_accept_explicit_columns(spark):
    df = create_literal_df(spark, [("0001",), ("",), (None,), ("x",)], "born string")
    assert cleaning.audit_dates(df).isEmpty()
    assert_same_rows(cleaning.audit_dates(df, ["born"]), [("born", 4, 1, 1, 1)])
    assert cleaning.nullify_placeholder_dates(df, ["born"]).dropna().count() == 1


@pytest.mark.parametrize(
    ("strict", "unpadded"), [(False, (2020, 1, 5)), (True, (None,) * 3)]
)
def test_partition_date_is_parsed_date_run_date_or_null(spark, strict, unpadded):
    df = create_literal_df(
        spark, [("2020-01-05",), ("2020-1-5",), ("bad",), (None,)], "d string"
    )
    result_df = with_partition_date(df, "d", date(2024, 2, 3), strict).select(
        "year", "month", "day"
    )
    assert collect_tuples(result_df) == [
        (2020, 1, 5),
        unpadded,
        (None, None, None),
        (2024, 2, 3),
    ]


def test_partition_date_raises_on_missing_column(spark):
    with pytest.raises(SchemaError, match="born"):
        with_partition_date(spark.range(1), "born", date(2024, 1, 1))


def test_union_keeps_left_column_order_right_types_and_all_rows(spark):
    duplicate_rows = [("x", "1", 1.9, "a")] * 2
    left_df = create_literal_df(
        spark, duplicate_rows, "n string, f string, d double, Z string"
    )
    right_df = create_literal_df(
        spark, [("b", True, 7, 2)], "z string, f boolean, n int, d bigint"
    )
    union_df = alignment.union_aligned(left_df, right_df)
    assert union_df.dtypes == [("n", "int"), ("f", "boolean"), ("d", "bigint")]
    assert_same_rows(union_df, [(None, True, 1), (None, True, 1), (7, True, 2)])


def test_merge_raises_without_common_columns(spark):
    df = create_literal_df(
        spark, [], "code_insee_commune string, consolidated_commune string"
    )
    for merge_fn in (alignment.union_aligned, merge_registers):
        with pytest.raises(SchemaError, match="share no column"):
            merge_fn(df, spark.range(1))


def test_matching_types_have_no_cast_losses(spark):
    assert alignment.summarize_cast_losses(spark.range(3), spark.range(3)).isEmpty()


def test_fingerprints_distinguish_null_positions_and_value_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_literal_df(spark, rows * 2, "x string, y string")
    assert df.select(*fingerprint(df.columns)).distinct().count() == len(rows)


def test_ranks_are_computed_per_group_with_ties(spark):
    counts = [("a", 5), ("a", 5), ("a", 2), ("a", 0), (None, 1), (None, 9)]
    ranked_df = with_ranks(
        create_literal_df(spark, counts, "g string, n bigint"), ["g"], place="n"
    )
    assert_same_rows(
        ranked_df, [(*row, rank) for row, rank in zip(counts, [1, 1, 3, 4, 2, 1])]
    )


def test_max_row_per_key_returns_whole_row_and_orders_nulls_lowest(spark):
    rows = [("k", "z", None), ("k", None, 1), ("k", "a", 1), ("only", None, None)]
    df = create_literal_df(spark, rows, "key string, value string, at int")
    max_rows_df = get_max_row_per_key(df, ["key"], ["at"], n=F.count("*"))
    assert_same_rows(max_rows_df, [("k", "a", 1, 3), ("only", None, None, 1)])


@pytest.mark.parametrize("rows_per_piece", [16, 10_000])
def test_medians_are_exact(spark, rows_per_piece):
    rng = random.Random(5)
    values = defaultdict(list, even=[1.0, 1.0, 4.0, 9.0], unknown=[None])
    for _ in range(600):
        values[rng.choice(["hot", "hot", "b", None])].append(
            rng.choice([None, *range(200)])
        )
    rows = [
        (key, v, n) for key, group in values.items() for v, n in Counter(group).items()
    ]
    counts_df = create_literal_df(spark, rows, "key string, value double, count bigint")
    non_null = {
        key: [float(v) for v in group if v is not None] for key, group in values.items()
    }
    expected = [
        (key, statistics.median(group) if group else None)
        for key, group in non_null.items()
    ]
    assert_same_rows(
        exact_medians(counts_df, ["key"], "value", rows_per_piece), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    chain_edges = [(node, node + 1) for node in range(1_000)]
    star_edges = [(2_000, node) for node in range(2_001, 3_000)]
    random_edges = [tuple(rng.sample(range(4_000, 5_000), 2)) for _ in range(600)]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    members = defaultdict(set)
    edges_df = create_literal_df(spark, edges, "a int, b int")
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert sorted(map(sorted, members.values())) == groups_of(nodes, edges)
    assert all(component in group for component, group in members.items())


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(
        create_literal_df(spark, [(1, 1)], "a int, b int")
    ).isEmpty()
