"""Fisheries reports on hand-worked catches."""

from __future__ import annotations

import pytest

from catchgrid.operators import fisheries, zone_reports
from catchgrid.operators.reports import FLEET

BY_FLEET = f"eez_id int, taxon_key int, year int, {FLEET} int, tonnes double"


def test_fleet_competition(spark):
    rows = [(7, 1, 2000, 1, 10.0), (7, 1, 2000, 2, 4.0), (7, 2, 2000, 1, 2.0), (7, 2, 2000, 2, 6.0), (8, 1, 2000, 2, 10.0),
            (0, 1, 2000, 1, 50.0), (0, 1, 2000, 2, 50.0), (None, 1, 2000, 1, 9.0), (7, 1, 2001, 1, 5.0), (7, 1, 2001, 2, 0.0),
            (7, 1, 2000, 3, None), (9, 1, 2001, 2, 5.0)]
    got = [tuple(r) for r in fisheries.fleet_competition(spark.createDataFrame(rows, BY_FLEET)).collect()]
    assert got == [(2000, 1, 2, 2, 6.0, 0.5, 0.3)]


def test_catch_by_access_agreement(spark):
    taxa = spark.createDataFrame([(1, 3), (2, 4), (3, None)], "taxon_key int, functional_group_id int")
    catch = [(7, 1, 2000, 1, 10.0), (7, 2, 2000, 1, 5.0), (7, 3, 2001, 1, 2.0), (7, 99, 2001, 1, 1.0), (0, 1, 2001, 1, 18.0),
             (None, 1, 2000, 1, 4.0), (7, 1, 2002, 1, 60.0), (7, 1, 2000, 2, 8.0)]
    terms = [(1, 1, 7, 2000, 2001, None), (2, 1, 7, 2000, 2000, "3;5"), (3, 1, 7, 2000, 2001, " 3"), (4, 1, 7, 2000, None, None),
             (5, 3, 7, 2000, 2001, None), (6, 2, 8, 2000, 2001, None)]
    agreements = spark.createDataFrame(
        terms, "id int, fishing_entity_id int, eez_id int, start_year int, end_year int, functional_group_id string")
    found = fisheries.catch_by_access_agreement(spark.createDataFrame(catch, BY_FLEET), taxa, agreements)
    assert {r.id: tuple(r)[1:] for r in found.collect()} == {
        1: (1, 7, 2, 18.0, 8.0, 0.45), 2: (1, 7, 1, 10.0, 0.0, pytest.approx(10 / 19)), 3: (1, 7, 0, 0.0, 0.0, 0.0),
        4: (1, 7, 0, 0.0, 0.0, None), 5: (3, 7, 0, 0.0, 0.0, None), 6: (2, 8, 0, 0.0, 0.0, 0.0)}


def test_fishing_ground_expansion(spark):
    cells = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0), (4, 40.0)], "cell_id int, water_area double")
    catch = [(1, 2000, 50.0), (2, 2000, 40.0), (3, 2000, 10.0), (3, 2001, 5.0), (2, 2001, 5.0), (4, 2001, 0.0), (9, 2003, 1.0),
             (1, 2002, None)]
    by_cell = spark.createDataFrame(catch, "cell_id int, year int, total_catch double")
    got = sorted(tuple(r) for r in fisheries.fishing_ground_expansion(by_cell, cells).collect())
    assert got == [(2000, 2, 30.0, 30.0, 30.0, 0.3), (2001, 2, 50.0, 30.0, 60.0, 0.6), (2003, 1, 0.0, 0.0, 60.0, 0.6)]
    assert fisheries.fishing_ground_expansion(by_cell.limit(0), cells).count() == 0


def plainly(catches: list[float]) -> list[tuple]:
    """Viable (r, k, last biomass), tried one by one."""
    peak, out = max(catches), []
    for r in (0.05 * i for i in range(1, 31)):
        for k in (peak * 2 ** (j / 4) for j in range(1, 27)):
            b, alive = 0.7 if catches[0] / peak < 0.5 else 0.45, True
            for c in catches:
                b = b + r * b * (1 - b) - c / k
                alive = alive and b >= 0.01
                if not alive:
                    break
            if alive and ((0.3 <= b <= 0.7) if catches[-1] / peak > 0.5 else (0.01 <= b <= 0.4)):
                out.append((r, k, b))
    return out


def test_sustainable_yield(spark):
    histories = {1: [3.0, 8.0, 20.0, 45.0, 80.0, 100.0, 90.0, 60.0, 35.0, 22.0, 15.0], 2: [60.0, 80.0, 100.0] * 4, 3: [5.0] * 9}
    rows = [(7, taxon, 2000 + i, c) for taxon, catches in histories.items() for i, c in enumerate(catches)]

    def estimates(factor: float) -> dict:
        by_zone = spark.createDataFrame([(*r[:3], r[3] * factor) for r in rows], "eez_id int, taxon_key int, year int, tonnes double")
        status = zone_reports.stock_status_by_year(by_zone)
        return {r.taxon_key: r for r in fisheries.stock_sustainable_yield(status).collect()}

    got, scaled = estimates(1), estimates(10)
    assert set(got) == {1, 2}
    for taxon, row in got.items():
        pairs = plainly(histories[taxon])
        assert row.n_viable == len(pairs) > 0
        assert row.biomass_share == pytest.approx(sum(b for _, _, b in pairs) / len(pairs))
        assert row.msy == pytest.approx(row.r * row.k / 4) and row.catch_to_msy == pytest.approx(histories[taxon][-1] / row.msy)
        assert min(r for r, _, _ in pairs) <= row.r <= max(r for r, _, _ in pairs)
        assert (scaled[taxon].k, scaled[taxon].msy) == pytest.approx((10 * row.k, 10 * row.msy))
        assert (scaled[taxon].n_viable, scaled[taxon].r, scaled[taxon].biomass_share) == pytest.approx((row.n_viable, row.r, row.biomass_share))
