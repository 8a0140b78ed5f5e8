"""Test stock transfers between desks against hand-computed results and a reference implementation."""

import random
from fractions import Fraction

from supplyplan.operators.transfers import plan_transfers
from supplyplan.plans.desks import desk_stock_transfers
from supplyplan.settings import DEFAULT_SETTINGS
from supplyplan.sinks.reports import open_report
from tests.support.compare import rows
from tests.support.tables import to_records, build_week_cells, write_tables
from tests.support.workbooks import build_inbox_workbook

WEEKS = list(DEFAULT_SETTINGS.horizon)


def reference_transfers(positions) -> set[tuple]:
    transfers = set()
    for group in {position[0] for position in positions}:
        group_positions = [
            position[1:] for position in positions if position[0] == group
        ]
        surplus = {
            desk: spare
            for desk, _, _, spare in sorted(
                group_positions, key=lambda row: (-row[3], row[0])
            )
        }
        for week, recipient, need in sorted(
            (week, desk, need) for desk, week, need, _ in group_positions if need
        ):
            for donor in surplus:
                qty = min(need, surplus[donor])
                need, surplus[donor] = need - qty, surplus[donor] - qty
                transfers.add((group, recipient, donor, week, float(qty)))
            transfers.add((group, recipient, None, week, float(need)))
        transfers |= {
            (group, None, donor, None, float(spare)) for donor, spare in surplus.items()
        }
    return {row for row in transfers if row[-1]}


def test_transfers_match_reference_with_tied_boundaries_and_groups_spanning_partitions(
    split_spark,
):
    rng = random.Random(8)
    positions = [("all short", 1, WEEKS[0], 5, 0), ("all spare", 1, None, 0, 5)]
    for desk in range(-150, 150):
        group = rng.choice(["hot", "hot", f"G{desk % 20}"])
        qty = Fraction(rng.randint(1, 4), 10)
        positions.append(
            rng.choice(
                [
                    (group, desk, rng.choice(WEEKS[:3]), qty, 0),
                    (group, desk, None, 0, qty),
                ]
            )
        )
    positions_df = split_spark.createDataFrame(
        [(*keys, float(need), float(spare)) for *keys, need, spare in positions],
        "group_id string, desk_id long, first_short_week date, need double, spare double",
    )
    actual = rows(plan_transfers(positions_df.coalesce(2)))
    expected = reference_transfers(positions)
    assert set(actual) == expected and len(actual) == len(expected)


def test_desks_transfer_only_stock_that_is_surplus_in_every_week(spark, tmp_path):
    def build_inbox_rows(
        desk_id: int, stock: int, demand: dict[int, int]
    ) -> list[dict]:
        cells = build_week_cells(*(demand.get(week, 0) for week in range(26)))
        export = to_records(
            "codenumber figure cells",
            ("N1", "Stock", build_week_cells(stock)),
            ("N1", "NetForecast", cells),
        )
        workbooks = {
            "dispo": build_inbox_workbook(
                "dispo", export, periods=[header for header, _ in cells]
            ),
            "groups": build_inbox_workbook(
                "groups", to_records("group_id codenumber", ("G1", "N1"))
            ),
            "ledger": b"" if desk_id == 6 else build_inbox_workbook("ledger", [], []),
        }
        return to_records(
            "desk_id folder file_bytes",
            *((desk_id, *item) for item in workbooks.items()),
        )

    desks = [
        (1, 10, {3: 15, 18: 45, 19: 999}),
        (2, 0, {1: 20}),
        (3, 100, {25: 85}),
        (4, 30, {}),
        (5, 9, {22: 10}),
    ]
    inbox = [row for desk in [*desks, (6, 500, {})] for row in build_inbox_rows(*desk)]

    assert rows(
        desk_stock_transfers(
            spark, write_tables(tmp_path, workbook_inbox=inbox), tmp_path
        )
    ) == [
        ("G1", 1, None, WEEKS[3], 25),
        ("G1", 1, 3, WEEKS[3], 15),
        ("G1", 1, 4, WEEKS[3], 10),
        ("G1", 2, 4, WEEKS[1], 20),
    ]
    report = open_report(spark, tmp_path / "desks/Stock_transfers_16102024_2000")
    for table in ("Faulty_files", "Missing_inputs"):
        assert rows(report.read_table(table), "desk_id folder") == [(6, "ledger")]
