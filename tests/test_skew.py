"""Tests for data skew handling and query plan scalability."""

import random
import re
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import count_distinct, desc, expr, lit, spark_partition_id

from supplyplan.operators import (
    allocation,
    attach_rates,
    balances,
    dos,
    joins,
    overview,
    supply,
)
from supplyplan.operators.backtest import backtest_predictors
from supplyplan.operators.joins import (
    equi_join,
    left_join_skewed_right,
    many_to_many_join,
)
from supplyplan.operators.ordering import (
    get_latest_per_key,
    number_rows,
    add_window_columns,
    get_top_n_per_key,
)
from supplyplan.plans.inputs import Inputs
from supplyplan.plans.steps import join_dispo_groups
from supplyplan.session import tune_shuffle_partitions
from supplyplan.settings import DEFAULT_SETTINGS, add_months
from supplyplan.sinks.reports import write_tables
from supplyplan.storage import Folder
from tests.support.compare import assert_matches_reference_sql, rows
from tests.support.tables import (
    create_dataframe,
    build_month_cells,
    to_records,
    build_week_cells,
)


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed_spark(split_spark):
    """Return a session in which AQE treats partitions of just a few kilobytes as skewed."""
    session = split_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


def create_skewed_dataframe(session, num_rows: int = 30_000):
    return session.range(num_rows, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 997) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_key_is_split_when_joined_to_aggregate(skewed_spark, how):
    key_counts = create_skewed_dataframe(skewed_spark).groupBy("key").count()
    joined_df = equi_join(
        create_skewed_dataframe(skewed_spark), key_counts, ["key"], how
    )
    result = joined_df.select(
        "id", "key", spark_partition_id().alias("task")
    ).toPandas()
    assert len(result) == 30_000 and result[result.key == 0].task.nunique() > 3


def test_left_join_splits_skewed_right_side(skewed_spark):
    keys = skewed_spark.range(-2, 997).selectExpr("nullif(id, -2) AS key")
    joined_df = left_join_skewed_right(
        keys, create_skewed_dataframe(skewed_spark), ["key"]
    )
    result = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert (
        len(result) == 30_002
        and result.id.isna().sum() == 2
        and result[result.key == 0].task.nunique() > 3
    )


def get_max_partition_fraction(df, expected_rows: int) -> float:
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(counts) == expected_rows
    return max(counts) / expected_rows


def test_high_fanout_join_of_small_inputs_is_distributed_at_default_thresholds(
    split_spark,
):
    session = split_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def replicate_rows(
        table_name: str, records: list[dict], column: str, ids_expr: str
    ):
        return create_dataframe(session, table_name, records).withColumn(
            column, expr(f"explode({ids_expr})")
        )

    cells = build_month_cells(add_months(DEFAULT_SETTINGS.month, -6), *[0.5] * 7)
    measures = (
        ("Box", "S1", measure, cells)
        for measure in (attach_rates.OBSERVED_MEASURE, attach_rates.PLANNED_MEASURE)
    )
    export_rows = to_records("system_name soi measure_name cells", *measures)
    rates = attach_rates.select_system_rows(
        replicate_rows(
            "attach_export", export_rows, "row_id", "sequence(row_id, 6000, 2)"
        ),
        31,
    )
    assert (
        get_max_partition_fraction(
            attach_rates.check_forecast(rates, DEFAULT_SETTINGS.month), 9_000_000
        )
        < 0.15
    )

    base_rows = [{"group_id": "G1", "component": "C1"}]
    ledger = replicate_rows(
        "shipment_ledger", base_rows, "line_id", "sequence(1, 50000)"
    )
    master = replicate_rows(
        "group_master",
        base_rows,
        "codenumber",
        "CAST(sequence(1, 200) AS ARRAY<STRING>)",
    )
    assert (
        get_max_partition_fraction(
            overview.get_group_supply(ledger, master), 10_000_000
        )
        < 0.15
    )


# Joins against the group master, each with its input table name and a sample row.
EXPORT_ROW = (
    "dispo_export",
    {"codenumber": "N1", "figure": "Stock", "cells": build_week_cells(5)},
)
GRID_ROW = (
    "supplier_grid",
    {
        "component": "C1",
        "factory": "CZ",
        "row_tag": ": C",
        "cells": [("2024-10-14", 5.0)],
    },
)
MASTER_JOINS = {
    "balances": (balances.cells_with_groups, *EXPORT_ROW),
    "allocation": (allocation.component_cells, *EXPORT_ROW),
    "overview": (overview.figure_lines, *EXPORT_ROW),
    "dos": (dos.averages_by_group, "soi_forecast", {"soi": "S1"}),
    "supply": (
        lambda grid, master: supply.build_new_ledger_lines(
            grid, master, DEFAULT_SETTINGS
        ),
        *GRID_ROW,
    ),
}


@pytest.mark.parametrize("report", MASTER_JOINS)
def test_many_to_many_master_join_distributes_hot_key_across_tasks(
    spark, monkeypatch, report
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    # Row numbering would sort the output into balanced partitions, masking any skew in the join.
    monkeypatch.setattr(
        overview, "number_rows", lambda df, *_: df.withColumn("line_no", lit(1))
    )
    join_fn, table_name, row = MASTER_JOINS[report]
    input_df = create_dataframe(session, table_name, [row]).withColumn(
        "row_id", expr("explode(sequence(1, 3000))")
    )
    base_master = create_dataframe(
        session,
        "group_master",
        to_records("component codenumber soi", ("C1", "N1", "S1")),
    )
    master = base_master.withColumn(
        "group_id", expr("explode(CAST(sequence(1, 3000) AS ARRAY<STRING>))")
    )
    assert get_max_partition_fraction(join_fn(input_df, master), 9_000_000) < 0.15


def test_salted_join_preserves_rows_and_scans_export_cells_once(
    spark, awkward_dir, monkeypatch, capsys
):
    def print_plan(df):
        df.explain("formatted")
        return df

    monkeypatch.setattr("supplyplan.operators.joins.TILE_ROWS", 2)
    monkeypatch.setattr("supplyplan.operators.joins.checkpoint", print_plan)
    assert_matches_reference_sql(
        print_plan(join_dispo_groups(spark, awkward_dir)),
        "join_dispo_groups",
        awkward_dir,
    )
    plans = capsys.readouterr().out
    assert "_left_part" in plans and len(re.findall("ReadSchema: .*cells:", plans)) == 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(split_spark, monkeypatch, how):
    monkeypatch.setattr("supplyplan.operators.joins.TILE_ROWS", 4)
    left = split_spark.range(60).selectExpr(
        "nullif(id % 2 * id % 7, 3) AS key", "id % 25 AS a"
    )
    right = split_spark.range(30).selectExpr(
        "nullif(id % 2 * id % 6, 3) AS key", "id AS b"
    )
    assert rows(many_to_many_join(left, right, ["key"], how)) == rows(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize(
    ("sizes", "parts"), [((10**6, 10**6), (26, 26)), ((2**22, 1024), (640, 1))]
)
def test_salt_factors_are_bounded_by_shuffle_partition_count(
    skewed_spark, sizes, parts
):
    left, right = (skewed_spark.range(size).selectExpr("0 AS key") for size in sizes)
    assert rows(joins._compute_salt_factors(left, right, ["key"])) == [(0, *parts)]


def test_join_with_capped_salt_factors_is_balanced_and_complete(
    skewed_spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    left, right = (
        skewed_spark.range(2000).selectExpr("0 AS key", f"id AS {name}")
        for name in "ab"
    )
    assert (
        get_max_partition_fraction(
            many_to_many_join(left, right, ["key"], "left"), 4_000_000
        )
        < 0.06
    )


def test_salted_left_join_handles_empty_buckets_and_unmatched_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("supplyplan.operators.joins.TILE_ROWS", 2)
    left = spark.range(30).selectExpr("nullif(id % 3, 2) AS key", "id AS a")
    right = spark.range(9).selectExpr("0L AS key", "'the same' AS b")
    assert rows(many_to_many_join(left, right, ["key"], "left")) == rows(
        left.join(right, "key", "left")
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_number_rows_keeps_partitions_sorted_and_balanced(
    skewed_spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "supplyplan.operators.ordering.BROADCAST_BYTES", broadcast_bytes
    )
    numbered_df = number_rows(
        create_skewed_dataframe(skewed_spark), ["key"], ["id"], "place"
    )
    result = numbered_df.toPandas()
    assert (
        result.equals(result.sort_values(["key", "id"]))
        and (result.place == result.groupby("key").cumcount() + 1).all()
    )
    assert get_max_partition_fraction(numbered_df, 30_000) < 0.1


def test_row_numbering_distributes_hot_key_across_tasks(skewed_spark):
    numbered_df = add_window_columns(
        create_skewed_dataframe(skewed_spark), ["key"], ["id"], {"place": "1"}
    )
    result = numbered_df.withColumn("task", spark_partition_id()).toPandas()
    hot_key_rows = result[result.key == 0].sort_values("id")
    assert (
        list(hot_key_rows.place) == list(range(1, len(hot_key_rows) + 1))
        and hot_key_rows.task.nunique() > 3
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_sequential_reference(skewed_spark, keys):
    choose = random.Random(4).choice
    input_rows = [
        (choose(["hot", "hot", None, "a", "b"]), n, choose([-2, 5]), choose([None, n]))
        for n in range(900)
    ]
    result_df = add_window_columns(
        skewed_spark.createDataFrame(
            input_rows, "key string, id int, amount int, value int"
        ),
        keys,
        [desc("id")],
        totals={"total": "amount"},
        following={"next_value": "value"},
    )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    expected = []
    for _, group_rows in groupby(
        sorted(input_rows[::-1], key=get_group_key), get_group_key
    ):
        _, ids, amounts, values = zip(*group_rows)
        expected += zip(ids, accumulate(amounts), [*values[1:], None])
    assert rows(result_df, "id total next_value") == sorted(expected)


def test_latest_and_top_n_per_key_reduce_rows_before_shuffle(spark, capsys):
    assert "partial_max_by" in get_query_plan(
        get_latest_per_key(create_skewed_dataframe(spark), ["key"], ["id"]), capsys
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(
            get_top_n_per_key(create_skewed_dataframe(spark), ["key"], ["id"], 5, "n"),
            capsys,
        ),
    )


def test_duplicate_sales_items_do_not_cause_join_explosion(spark):
    num_copies = 20_000
    start_month = add_months(DEFAULT_SETTINGS.month, -12)
    export_rows = to_records(
        "system_name soi measure_name cells",
        (
            "Box",
            "S1",
            attach_rates.OBSERVED_MEASURE,
            build_month_cells(start_month, *[0.25] * 13),
        ),
        (
            "Box",
            "S1",
            attach_rates.PLANNED_MEASURE,
            build_month_cells(start_month, *[0.75] * 13),
        ),
    )
    row_ids = expr(f"explode(sequence(row_id, {2 * num_copies}, 2))")
    rates = attach_rates.select_system_rows(
        create_dataframe(spark, "attach_export", export_rows)
        .withColumn("row_id", row_ids)
        .repartition(8),
        31,
    )

    errors = backtest_predictors(rates, DEFAULT_SETTINGS.month).where(
        "predictor = 'override'"
    )
    assert rows(errors, "cases mean_abs_error rms_error") == [
        (6 * num_copies**2, 0.5, 0.5)
    ]
    outliers = attach_rates.find_largest_deviations(rates, DEFAULT_SETTINGS.month)
    assert rows(outliers, "row_id override_row_id") == [
        (1, 2),
        (1, 4),
        (1, 6),
        (1, 8),
        (1, 10),
    ]


def test_balance_plan_prunes_scans_and_avoids_expensive_operators(
    spark, sample_data, capsys
):
    inputs = Inputs(spark, str(sample_data / "sf0.001"))
    balances.project_balances(
        inputs.export, inputs.master, inputs.ledger, DEFAULT_SETTINGS
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(export_date,2024-10-14)" in plan
        and "GreaterThanOrEqual(etd,2024-10-14)" in plan
    )
    assert not re.search(
        "comment_text|vendor_name|Python|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "size, partitions", [(10**6, 40), (2**40, 16_384), (10**14, 200_000)]
)
def test_shuffle_partitions_scale_with_input_size(
    skewed_spark, monkeypatch, size, partitions
):
    monkeypatch.setattr(Folder, "size", lambda folder: size)
    tune_shuffle_partitions(skewed_spark, "/data")
    assert int(skewed_spark.conf.get("spark.sql.shuffle.partitions")) == partitions


def test_partitioned_write_splits_only_skewed_desk_into_multiple_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    lines = session.range(0, 200_000, 1, 8).selectExpr(
        "IF(id < 100, id, -1) AS desk_id", "id"
    )
    written_df = write_tables(Folder(session, tmp_path), {"Lines": lines}, ["desk_id"])[
        "Lines"
    ]
    file_counts = dict(
        written_df.groupBy("desk_id")
        .agg(count_distinct("_metadata.file_name"))
        .collect()
    )
    assert file_counts.pop(-1) >= 4 and set(file_counts.values()) == {1}
