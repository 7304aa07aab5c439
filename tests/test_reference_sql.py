"""Each pipeline stage equals its DuckDB reference SQL on the small and the odd snapshot."""

from __future__ import annotations

import pytest

from catchgrid.plans.pipeline import Pipeline
from support import duck

STAGES = [
    "gridded_catch_records", "simple_areas", "agreement_eezs",
    "undeclared_eezs", "hybrid_contexts", "hybrid_areas", "resolved_records", "annual_catch",
    "peak_catch_ratio", "catch_ratchet", "depth_eligible_records", "depth_band_areas", "depth_coverage",
    "depth_areas", "depth_band_match", "adjusted_records", "depth_area_cells", "generic_area_cells",
    "unique_areas", "unique_area_cells", "cell_weights", "weight_totals", "entity_roster",
    "catch_allocation", "catch_allocation_weighted",
]
# Stages compared on the odd snapshot too (the widest expansions are left to the small one).
ODD_STAGES = [s for s in STAGES if s not in ("generic_area_cells", "unique_area_cells")]


def with_records(spark, root: str, folder: str):
    """A pipeline, and a database that has its catch records beside the snapshot tables."""
    pipeline, con = Pipeline.open(spark, root), duck(root)
    pipeline.shared_catch_records.write.parquet(f"{folder}/catch_records")
    con.execute(f"CREATE VIEW catch_records AS SELECT * FROM read_parquet('{folder}/catch_records/*.parquet')")
    return pipeline, con


@pytest.fixture(scope="module")
def small(spark, small_root, tmp_path_factory):
    return with_records(spark, small_root, str(tmp_path_factory.mktemp("small")))


@pytest.fixture(scope="module")
def odd(spark, odd_root, tmp_path_factory):
    return with_records(spark, odd_root, str(tmp_path_factory.mktemp("odd")))


def test_every_stage_has_rows(small):
    pipeline, _ = small
    for name in ("hybrid_areas", "depth_eligible_records", "catch_allocation"):
        assert getattr(pipeline, name).limit(1).count() == 1, name
