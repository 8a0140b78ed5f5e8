"""Tests that trained models beat their baselines on held-out data, avoid data leakage, and handle edge cases."""

from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from supplyplan import definitions
from supplyplan.catalog import jobs
from supplyplan.models import attach_rate
from supplyplan.operators.attach_rates import OBSERVED_MEASURE
from supplyplan.settings import DEFAULT_SETTINGS, add_months
from tests.support.compare import (
    connect_duckdb,
    run_reference_sql,
    rows,
    run_concurrently,
)
from tests.support.tables import (
    build_month_cells,
    to_records,
    build_week_cells,
    write_tables,
)

MODELS = (
    "attach_rate_model",
    "transit_time_model",
    "demand_correction_model",
    "demand_shape_clusters",
)

# Used to build reordered copies of the sample tables with all held-out values changed.
PERTURBATION_QUERIES = {
    "attach_export": """SELECT * REPLACE (
        [{'heading': c.heading, 'val': IF(place > 11, 9.0, c.val)} FOR c, place IN cells] AS cells)""",
    "shipment_ledger": "SELECT * REPLACE (IF(etd >= '2024-10-14', etd + 99, eta) AS eta)",
    "dispo_export": """SELECT * REPLACE (
        IF(export_date = '2024-10-14' AND figure = 'NetForecast', 'Other', figure) AS figure)""",
}


@pytest.fixture(scope="module")
def folders(sample_data, awkward_dir, tmp_path_factory):
    sample_dir, perturbed_dir, reordered_dir = sample_data / "sf0.01", *map(
        tmp_path_factory.mktemp, ("tampered", "reordered")
    )
    connection = connect_duckdb(sample_dir)
    for table, select_clause in PERTURBATION_QUERIES.items():
        connection.execute(
            f"COPY ({select_clause} FROM {table} ORDER BY 1 DESC) TO '{perturbed_dir}/{table}.parquet'"
        )
    connection.execute(
        f"COPY (FROM dispo_export ORDER BY hash(row_id)) TO '{reordered_dir}/dispo_export.parquet'"
    )
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "tampered": perturbed_dir,
        "reordered": reordered_dir,
    }


@pytest.fixture(scope="module")
def predicted(spark, split_spark, folders):
    def run_model(case: tuple[str, str]) -> pd.DataFrame:
        model, dataset = case
        result_df = jobs()[model](
            spark if dataset == "sample" else split_spark, str(folders[dataset])
        )
        return result_df.toPandas().set_index(result_df.columns[0]).sort_index()

    cases = [(model, dataset) for model in MODELS for dataset in ("sample", "awkward")]
    results = run_concurrently(
        run_model,
        [
            *cases,
            *((model, "tampered") for model in MODELS[:3]),
            (MODELS[3], "reordered"),
        ],
    )
    return lambda model, dataset="sample": results[model, dataset].result()


def error(table: pd.DataFrame, prediction, label_col: str) -> float:
    return (table[label_col] - prediction).abs().mean()


def test_attach_rate_model_beats_six_month_mean(predicted):
    rates = predicted("attach_rate_model")
    assert error(rates, rates.test_rate, "actual_rate") < error(
        rates, rates.baseline_rate, "actual_rate"
    )


def test_transit_time_model_beats_overall_median(predicted, folders):
    lines = predicted("transit_time_model")
    history_sql = "FROM shipment_ledger WHERE kind = 'confirmed' AND etd < '2024-10-14' AND eta >= etd"
    ((median_days,),) = (
        connect_duckdb(folders["sample"])
        .sql(f"SELECT median(eta - etd) {history_sql}")
        .fetchall()
    )
    assert error(lines, lines.predicted_days, "known_days") <= 0.75 * error(
        lines, median_days, "known_days"
    )


def test_demand_correction_model_beats_planned_demand(predicted):
    demand = predicted("demand_correction_model")
    assert error(demand, demand.predicted_qty, "actual_qty") <= 0.9 * error(
        demand, demand.planned_qty, "actual_qty"
    )


def test_demand_correction_model_learns_constant_multiplier(spark, tmp_path):
    mondays = [
        DEFAULT_SETTINGS.monday - timedelta(weeks=weeks_ago) for weeks_ago in range(4)
    ]
    export_rows = [
        (
            monday,
            f"N{planned_qty}",
            "NetForecast",
            build_week_cells(3 * planned_qty, planned_qty, first=monday),
        )
        for monday in mondays
        for planned_qty in range(10, 410)
    ]
    data_dir = write_tables(
        tmp_path,
        dispo_export=to_records("export_date codenumber figure cells", *export_rows),
    )
    demand = jobs()["demand_correction_model"](spark, data_dir).toPandas()
    assert error(demand, demand.predicted_qty, "actual_qty") < 0.01 * error(
        demand, demand.planned_qty, "actual_qty"
    )


def test_attach_rate_model_trains_on_old_months_and_extreme_rates(spark, tmp_path):
    cells = build_month_cells(add_months(DEFAULT_SETTINGS.month, -30), *[1e7] * 30)
    export_rows = to_records(
        "system_name soi measure_name cells", ("Box", "S1", OBSERVED_MEASURE, cells)
    )
    with patch.object(
        attach_rate, "fit_least_absolute", wraps=attach_rate.fit_least_absolute
    ) as fit_spy:
        rates_df = jobs()["attach_rate_model"](
            spark, write_tables(tmp_path, attach_export=export_rows)
        )
    assert fit_spy.call_args.args[0].count() == 28 and rows(
        rates_df, "test_rate suggested_rate"
    ) == [(1e7, 1e7)]


@pytest.mark.parametrize(
    "model, column", list(zip(MODELS, ["test_rate", "predicted_days", "predicted_qty"]))
)
def test_predictions_are_independent_of_held_out_values_and_partitioning(
    predicted, model, column
):
    assert not predicted(model).equals(predicted(model, "tampered"))
    pd.testing.assert_series_equal(
        predicted(model)[column], predicted(model, "tampered")[column], rtol=1e-9
    )


@pytest.mark.parametrize(
    "model, columns, facts",
    [
        (
            "attach_rate_model",
            ["test_rate", "suggested_rate"],
            f"""SELECT row_id, outcome AS actual_rate, average_6_mth AS baseline_rate
                FROM ({definitions.sql("rate_statistics")}) WHERE target = 12""",
        ),
        (
            "transit_time_model",
            ["predicted_days"],
            """SELECT line_id, IF(eta >= etd, eta - etd, NULL) AS known_days
               FROM shipment_ledger WHERE kind = 'confirmed' AND etd >= '2024-10-14'""",
        ),
        (
            "demand_correction_model",
            ["predicted_qty"],
            f"""SELECT codenumber, sum(qty) FILTER (export_date = '2024-10-07') AS planned_qty,
                       sum(qty) FILTER (export_date = '2024-10-14') AS actual_qty
                FROM ({definitions.sql("exported_demand")}) WHERE week_start = '2024-10-14'
                GROUP BY ALL HAVING planned_qty IS NOT NULL""",
        ),
    ],
    ids=MODELS[:3],
)
def test_edge_case_rows_have_valid_predictions_and_correct_actuals(
    predicted, awkward_dir, model, columns, facts
):
    result = predicted(model, "awkward")
    expected = (
        connect_duckdb(awkward_dir)
        .sql(facts)
        .df()
        .set_index(result.index.name)
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        result[expected.columns].astype(float), expected.astype(float)
    )
    assert np.isfinite(result[columns]).all(axis=None) and (result[columns] >= 0).all(
        axis=None
    )


@pytest.mark.parametrize("tables, largest_share", [("sample", 0.25), ("awkward", 1)])
def test_demand_clusters_are_compact_and_assign_nearest_centroid(
    predicted, folders, tables, largest_share
):
    clusters = predicted("demand_shape_clusters", tables)
    flows = run_reference_sql("material_flows", folders[tables]).to_pandas()
    cumulative = (
        flows.pivot(index="codenumber", columns="week_no", values="demand")
        .astype(float)
        .clip(0)
        .cumsum(axis=1)
    )
    cumulative = cumulative[cumulative[26] > 0]
    profiles = cumulative.div(cumulative[26], axis=0)
    centroids = profiles.groupby(clusters.cluster_id).mean()
    assigned_dist = np.linalg.norm(
        profiles.values - centroids.loc[clusters.cluster_id].values, axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)

    assert clusters.total_demand.to_dict() == cumulative[26].to_dict() and list(
        centroids.index
    ) == [0, 1, 2, 3, 4]
    assert clusters.distance.values == pytest.approx(assigned_dist, abs=1e-9)
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.95
    assert (assigned_dist**2).sum() <= largest_share * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_demand_clusters_are_independent_of_row_order_and_partitioning(predicted):
    pd.testing.assert_frame_equal(
        predicted(MODELS[3]), predicted(MODELS[3], "reordered")
    )


def test_distinct_shapes_are_separated_when_fewer_shapes_than_clusters(spark, tmp_path):
    demands = {"small": (1, 1), "large": (50, 50), "late": (0, 9)}
    export_rows = [
        {
            "codenumber": n,
            "figure": "NetForecast",
            "cells": build_week_cells(*demands[n]),
        }
        for n in demands
    ]
    result_df = jobs()["demand_shape_clusters"](
        spark, write_tables(tmp_path, dispo_export=export_rows)
    )
    clusters = dict(rows(result_df, "codenumber cluster_id"))
    assert clusters["small"] == clusters["large"] != clusters["late"]
