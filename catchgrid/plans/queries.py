"""Every job of the library as a function of (spark, snapshot root) returning a DataFrame.

These are the entry points a data team runs: each opens the snapshot at ``root``
(the folder holding one ``<table>.parquet`` per input table), builds what it needs
and returns the result lazily or, for the write jobs, what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchgrid.operators import allocate, fisheries, quality, reports, reviews, zone_reports
from catchgrid.plans import clean_release, jobs
from catchgrid.plans.pipeline import Pipeline
from catchgrid.rules import Repairs
from catchgrid.session import run_folder
from catchgrid.sources.snapshot import Snapshot, input_health_check as health_check, scan_snapshot


def _pipeline(spark: SparkSession, root: str, repairs: Repairs = Repairs()) -> Pipeline:
    return Pipeline.open(spark, root, repairs)


# ----- catch records ------------------------------------------------------------------
def main_catch_records(spark: SparkSession, root: str) -> DataFrame:
    """Normalised main catch feed: allocation years, known sector and input, classified areas."""
    return _pipeline(spark, root).main_catch_records


def gridded_catch_records(spark: SparkSession, root: str) -> DataFrame:
    """Gridded big-cell catch as layer-3 records of unknown location."""
    return _pipeline(spark, root).gridded_catch_records


def catch_records(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds as one record table with a universal record id."""
    return _pipeline(spark, root).catch_records


# ----- areas --------------------------------------------------------------------------
def simple_areas(spark: SparkSession, root: str) -> DataFrame:
    """Numbered candidate allocation areas, inactive ones kept."""
    return _pipeline(spark, root).simple_areas


def simple_area_cells(spark: SparkSession, root: str) -> DataFrame:
    """Grid cells and water area of every active simple area."""
    return _pipeline(spark, root).simple_area_cells


def agreement_eezs(spark: SparkSession, root: str) -> DataFrame:
    """Zones a fleet had agreements for, per unknown-location context."""
    return _pipeline(spark, root).agreement_eezs


def undeclared_eezs(spark: SparkSession, root: str) -> DataFrame:
    """Foreign zones not yet declared, per unknown-location context."""
    return _pipeline(spark, root).undeclared_eezs


def hybrid_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unknown-location contexts with both zone lists."""
    return _pipeline(spark, root).hybrid_contexts


def hybrid_areas(spark: SparkSession, root: str) -> DataFrame:
    """Hybrid allocation areas, as the standard method builds them."""
    return _pipeline(spark, root).hybrid_areas


def hybrid_areas_exclusive_big_cell(spark: SparkSession, root: str) -> DataFrame:
    """Hybrid areas where a big-cell context gets one area, never two."""
    return _pipeline(spark, root, Repairs(exclusive_big_cell=True)).hybrid_areas


def hybrid_areas_null_lists_as_empty(spark: SparkSession, root: str) -> DataFrame:
    """Hybrid areas where a missing zone list counts as empty."""
    return _pipeline(spark, root, Repairs(null_lists_as_empty=True)).hybrid_areas


def hybrid_area_members(spark: SparkSession, root: str) -> DataFrame:
    """Simple areas each hybrid area is made of."""
    return _pipeline(spark, root).hybrid_area_members


def hybrid_area_members_by_combo(spark: SparkSession, root: str) -> DataFrame:
    """Hybrid members with zone ids translated to sub-area combo ids."""
    return _pipeline(spark, root, Repairs(match_combo_ids=True)).hybrid_area_members


def hybrid_area_members_by_fao(spark: SparkSession, root: str) -> DataFrame:
    """Hybrid members restricted to the hybrid area's own ocean area."""
    return _pipeline(spark, root, Repairs(match_fao=True)).hybrid_area_members


def hybrid_area_members_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Hybrid members without repeated (hybrid, simple) pairs."""
    return _pipeline(spark, root, Repairs(distinct_members=True)).hybrid_area_members


def resolved_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its allocation area."""
    return _pipeline(spark, root).resolved_records


# ----- depth adjustment ---------------------------------------------------------------
def annual_catch(spark: SparkSession, root: str) -> DataFrame:
    """Yearly catch of depth-adjustable fisheries per simple area and taxon."""
    return _pipeline(spark, root).annual_catch


def peak_catch_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Yearly catch as a share of the all-time peak of its area and taxon."""
    return _pipeline(spark, root).peak_catch_ratio


def catch_ratchet(spark: SparkSession, root: str) -> DataFrame:
    """Running maximum of the peak share per taxon across areas."""
    return _pipeline(spark, root).catch_ratchet


def depth_eligible_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose fishery has not yet peaked."""
    return _pipeline(spark, root).depth_eligible_records


def depth_eligible_records_per_area(spark: SparkSession, root: str) -> DataFrame:
    """Depth eligibility with the ratchet kept per simple area."""
    return _pipeline(spark, root, Repairs(ratchet_per_area=True)).depth_eligible_records


def depth_band_areas(spark: SparkSession, root: str) -> DataFrame:
    """Water area per depth band of each active simple area and taxon."""
    return _pipeline(spark, root).depth_band_areas


def depth_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of habitat reached by each depth band."""
    return _pipeline(spark, root).depth_coverage


def depth_areas(spark: SparkSession, root: str) -> DataFrame:
    """Numbered depth-adjusted areas."""
    return _pipeline(spark, root).depth_areas


def depth_band_match(spark: SparkSession, root: str) -> DataFrame:
    """Chosen depth area per eligible fishery and year."""
    return _pipeline(spark, root).depth_band_match


def adjusted_records(spark: SparkSession, root: str) -> DataFrame:
    """The final catch fact table with unique area ids."""
    return _pipeline(spark, root).adjusted_records


# ----- cells and allocation -------------------------------------------------------------
def depth_area_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of each depth-adjusted area."""
    return _pipeline(spark, root).depth_area_cells


def generic_area_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every simple, hybrid and depth area per data layer."""
    return _pipeline(spark, root).generic_area_cells


def unique_areas(spark: SparkSession, root: str) -> DataFrame:
    """Distinct areas used by records."""
    return _pipeline(spark, root).unique_areas


def unique_area_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of each used area."""
    return _pipeline(spark, root).unique_area_cells


def cell_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weight of each cell of a used area for a taxon."""
    return _pipeline(spark, root).cell_weights


def weight_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total weight behind each record."""
    return _pipeline(spark, root).weight_totals


def entity_roster(spark: SparkSession, root: str) -> DataFrame:
    """Fleets to allocate with their record counts, smallest first."""
    return _pipeline(spark, root).entity_roster


def catch_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Allocation as the standard method computes it (same share for every cell)."""
    return _pipeline(spark, root).catch_allocation


def catch_allocation_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Allocation in proportion to cell weights, adding up to each record's catch."""
    return _pipeline(spark, root).catch_allocation_weighted


def busiest_fleet(pipeline: Pipeline) -> int:
    """The original fleet with the most fact rows (ties: smallest id); one scalar."""
    row = (pipeline.adjusted_records.groupBy("original_fishing_entity_id").count()
           .filter(F.col("original_fishing_entity_id").isNotNull())
           .orderBy(F.desc("count"), "original_fishing_entity_id").limit(1).collect())
    return int(row[0][0]) if row else -1


def catch_allocation_one_entity(spark: SparkSession, root: str, entity_id: int | None = None) -> DataFrame:
    """Allocation of one original fleet, listed or not (default: the busiest fleet).

    The depth ratchet and hybrid areas still come from all fleets' records; only the
    final allocation is restricted, so the rows equal that fleet's rows of the full run.
    """
    p = _pipeline(spark, root)
    fleet = busiest_fleet(p) if entity_id is None else entity_id
    rows = p.adjusted_records.filter(F.col("original_fishing_entity_id") == fleet)
    weights = p.weights_of(rows)
    pooled = allocate.pooled_rows(rows, allocate.area_taxon_totals(weights.by_area()), None)
    out = allocate.cell_shares(weights.expand(pooled), p.repairs.weighted)
    return out.select("universal_data_id", "allocation_simple_id", "cell_id", "allocated_catch")


def repaired_catch_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Full allocation with every repair switched on."""
    return _pipeline(spark, root, Repairs.all()).catch_allocation


# ----- reports ------------------------------------------------------------------------
def _report_rows(p: Pipeline) -> DataFrame:
    pooled = allocate.pooled_rows(p.adjusted_records, p.area_taxon_totals, p.roster_fleets, ("year",))
    return reports.record_rows(pooled)


def allocated_catch_by_cell_year(spark: SparkSession, root: str) -> DataFrame:
    """Weighted allocated catch per grid cell and year."""
    p = _pipeline(spark, root)
    return reports.allocated_catch_by_cell_year(_report_rows(p), p.cell_weights)


def allocated_catch_by_cell_taxon_year(spark: SparkSession, root: str) -> DataFrame:
    """Weighted allocated catch per grid cell, taxon and year: the species-level catch map."""
    p = _pipeline(spark, root)
    return reports.allocated_catch_by_cell_taxon_year(_report_rows(p), p.cell_weights)


def allocated_catch_by_eez_year(spark: SparkSession, root: str) -> DataFrame:
    """Weighted allocated catch per zone of the receiving simple area and year."""
    p = _pipeline(spark, root)
    return reports.allocated_catch_by_eez_year(_report_rows(p), p.area_weights, p.simple_areas)


def allocated_catch_by_entity_year(spark: SparkSession, root: str) -> DataFrame:
    """Weighted allocated catch and cells reached per original fleet and year."""
    p = _pipeline(spark, root)
    return reports.allocated_catch_by_entity_year(_report_rows(p), p.weights)


def allocated_catch_by_taxon_year(spark: SparkSession, root: str) -> DataFrame:
    """Weighted allocated catch, cells and records per taxon and year."""
    p = _pipeline(spark, root)
    return reports.allocated_catch_by_taxon_year(_report_rows(p), p.weights, p.area_weights)


def foreign_zone_catch_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each fleet's allocated catch taken outside its home zones."""
    p = _pipeline(spark, root)
    return reports.foreign_zone_catch_share(_report_rows(p), p.area_weights, p.simple_areas,
                                            p.snapshot.eez_zone)


def top_cells_by_catch(spark: SparkSession, root: str) -> DataFrame:
    """The ten cells with most allocated catch in each year."""
    return reports.top_cells_by_catch(allocated_catch_by_cell_year(spark, root))


def cell_catch_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of per-cell allocated catch per year."""
    return reports.cell_catch_percentiles(allocated_catch_by_cell_year(spark, root))


def distinct_cells_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct cells each fleet's catch reaches."""
    p = _pipeline(spark, root)
    return reports.distinct_cells_approx(_report_rows(p), p.weights)


def allocation_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Reported against allocated catch per fleet and year."""
    p = _pipeline(spark, root)
    by_fleet = reports.allocated_catch_by_entity_year(_report_rows(p), p.weights)
    return reports.allocation_conservation_check(p.shared_catch_records, by_fleet)


def unallocated_catch_causes(spark: SparkSession, root: str) -> DataFrame:
    """Every source row without allocation, by first cause."""
    p = _pipeline(spark, root)
    s = p.snapshot
    return reports.unallocated_catch_causes(s.reconstructed_catch, s.gridded_catch, s.code_list,
                                            p.shared_resolved_records, p.weight_totals, p.roster_fleets)


def catch_summary_by_area_type(spark: SparkSession, root: str) -> DataFrame:
    """Records and catch per area type and year."""
    return reports.catch_summary_by_area_type(_pipeline(spark, root).catch_records)


def hybrid_share_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Share of each fleet's catch with an unknown location."""
    return reports.hybrid_share_by_entity(_pipeline(spark, root).catch_records)


def access_zone_count_by_entity_year(spark: SparkSession, root: str) -> DataFrame:
    """Foreign zones each fleet could access per allocation year."""
    s = _pipeline(spark, root).snapshot
    return reports.access_zone_count_by_entity_year(s.access_agreement, s.code_list)


def depth_adjusted_share_by_taxon(spark: SparkSession, root: str) -> DataFrame:
    """Records narrowed to depth areas per taxon."""
    return reports.depth_adjusted_share_by_taxon(_pipeline(spark, root).adjusted_records)


def eez_catch_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of reported catch per known zone."""
    return reports.eez_catch_trend(_pipeline(spark, root).main_catch_records)


def _catch_by_zone(p: Pipeline, keys: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    rows = allocate.pooled_rows(p.adjusted_records, p.area_taxon_totals, p.roster_fleets, ("year", *extra))
    return zone_reports.catch_by_zone(rows, p.area_weights, p.simple_areas, (*keys, *extra))


def zone_ecosystem_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Mean trophic level, primary production required and fishing-in-balance index per zone and year."""
    p = _pipeline(spark, root)
    return zone_reports.zone_ecosystem_indicators(_catch_by_zone(p, ("taxon_key", "year")), p.snapshot.taxon)


def stock_status_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stock is developing, exploited, overexploited, collapsed or rebuilding, by year."""
    return zone_reports.stock_status_by_year(_catch_by_zone(_pipeline(spark, root), ("taxon_key", "year")))


def _catch_by_fleet(p: Pipeline) -> DataFrame:
    return _catch_by_zone(p, ("taxon_key", "year", reports.FLEET))


def fleet_competition(spark: SparkSession, root: str) -> DataFrame:
    """Which fleets compete for the same stocks in the same year, and how much of their catch is contested."""
    return fisheries.fleet_competition(_catch_by_fleet(_pipeline(spark, root)))


def catch_by_access_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How much catch each access agreement supports and how far the fleet depends on it."""
    p = _pipeline(spark, root)
    return fisheries.catch_by_access_agreement(_catch_by_fleet(p), p.snapshot.taxon, p.snapshot.access_agreement)


def fishing_ground_expansion(spark: SparkSession, root: str, catch_share: float = 0.9) -> DataFrame:
    """How the main fishing grounds spread over the ocean from year to year."""
    p = _pipeline(spark, root)
    by_cell = reports.allocated_catch_by_cell_year(_report_rows(p), p.cell_weights)
    return fisheries.fishing_ground_expansion(by_cell, p.snapshot.ocean_cell, catch_share)


def stock_sustainable_yield(spark: SparkSession, root: str, min_years: int = 10) -> DataFrame:
    """Each stock's maximum sustainable yield and remaining biomass, from its catch history alone."""
    return fisheries.stock_sustainable_yield(stock_status_by_year(spark, root), min_years)


def hybrid_area_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Cells, water area and catch behind each hybrid area and data layer."""
    p = _pipeline(spark, root)
    return reviews.hybrid_area_footprint(p.hybrid_areas, p.hybrid_area_members, p.area_cells, p.simple_areas,
                                         p.snapshot.code_list, p.shared_resolved_records)


def depth_band_choice_by_taxon(spark: SparkSession, root: str) -> DataFrame:
    """Which depth bands depth-adjusted catch was placed in, per taxon and year."""
    p = _pipeline(spark, root)
    return reviews.depth_band_choice_by_taxon(p.adjusted_records, p.depth_areas)


def catch_without_access(spark: SparkSession, root: str) -> DataFrame:
    """Catch in foreign zones without an access agreement that covers it."""
    p = _pipeline(spark, root)
    s = p.snapshot
    return reviews.catch_without_access(p.main_catch_records, s.taxon, s.eez_zone, s.access_agreement)


def catch_release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Records of the main catch feed that changed since the previous data release."""
    return reviews.catch_release_changes(Snapshot.previous_release(spark, root).reconstructed_catch,
                                         Snapshot.read(spark, root).reconstructed_catch)


def allocation_change_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Change of each fleet's allocated catch per year since the previous data release."""
    releases = [Pipeline(Snapshot.previous_release(spark, root)), _pipeline(spark, root)]
    return reviews.allocation_change(*(reports.allocated_catch_by_entity_year(_report_rows(p), p.weights)
                                       for p in releases))


def catch_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Record ids delivered more than once, and whether the copies are identical."""
    return quality.catch_duplicate_report(Snapshot.read(spark, root).reconstructed_catch)


def taxon_distribution_validation(spark: SparkSession, root: str) -> DataFrame:
    """Species range rows that are out of range, unknown or repeated."""
    s = Snapshot.read(spark, root)
    return quality.taxon_distribution_validation(s.taxon_distribution, s.taxon, s.ocean_cell)


def area_cell_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Cell assignments pointing to unknown cells or areas."""
    s = Snapshot.read(spark, root)
    return quality.area_cell_orphans(s.area_cell_assignment, s.ocean_cell, s.simple_area_source)


def lookup_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys listed more than once."""
    s = Snapshot.read(spark, root)
    return quality.lookup_key_check(s.code_list, s.zone_combo, s.simple_area_source)


def taxon_substitute_closure(spark: SparkSession, root: str) -> DataFrame:
    """Final stand-in taxon of each substitute chain."""
    return quality.taxon_substitute_closure(Snapshot.read(spark, root).code_list)


# ----- inputs, jobs and exports ----------------------------------------------------------
def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read and register every input table; row counts per table."""
    return scan_snapshot(spark, root)


def input_health_check(spark: SparkSession, root: str) -> DataFrame:
    """Readable, empty or broken status of every input table."""
    return health_check(spark, root)


def setup_derived_tables(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Build and store all derived tables (in a new run folder unless one is given)."""
    return jobs.setup_derived_tables(spark, root, output_root or run_folder(spark, "setup"))


def bucketed_derived_tables(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Store seven derived tables in buckets by join key; rows, largest key and fullest bucket of each."""
    return jobs.bucketed_derived_tables(_pipeline(spark, root), output_root or run_folder(spark, "bucketed"))


def export_support_tables(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """CSV exports of the allocation support tables."""
    return jobs.export_support_tables(_pipeline(spark, root), output_root or run_folder(spark, "support"))


def export_entity_allocations(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """One CSV folder per fleet of the allocation result."""
    p = _pipeline(spark, root)
    return jobs.export_entity_allocations(p.catch_allocation, output_root or run_folder(spark, "allocations"))


def allocate_all_entities(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """The allocate job; returns the stored allocation rows."""
    return jobs.allocate_all_entities(spark, root, output_root or run_folder(spark, "allocate"))


def versioned_release_run(spark: SparkSession, root: str, output_root: str | None = None,
                          version: str = "release") -> DataFrame:
    """A whole release under one version: area view, derived tables, exports and all allocations; rows per fleet."""
    return jobs.versioned_release_run(spark, root, output_root or run_folder(spark, "releases"), version)


def clean_release_run(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Both feeds cleaned and allocated; delivered, rejected, repeated and clean rows and catch per fleet."""
    return clean_release.clean_release_run(spark, root, output_root or run_folder(spark, "clean-release"))


# ----- streaming ------------------------------------------------------------------------
def catch_feed_stream_ingest(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Stream the main feed's files through normalisation into a partitioned table."""
    from catchgrid.streaming import ingest

    out = output_root or run_folder(spark, "catch-stream")
    return ingest.catch_feed_stream_ingest(spark, f"{root}/reconstructed_catch.parquet*", root, f"{out}/records",
                                           f"{out}/_checkpoint")


def gridded_feed_stream_ingest(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Stream the gridded feed's files through normalisation."""
    from catchgrid.streaming import ingest

    out = output_root or run_folder(spark, "gridded-stream")
    return ingest.gridded_feed_stream_ingest(spark, f"{root}/gridded_catch.parquet*", root, f"{out}/records",
                                             f"{out}/_checkpoint")


def allocation_stream_refresh(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Refresh the weighted allocation from both feeds' arriving files."""
    from catchgrid.streaming import ingest

    out = output_root or run_folder(spark, "allocation-stream")
    return ingest.allocation_stream_refresh(spark, f"{root}/reconstructed_catch.parquet*",
                                            f"{root}/gridded_catch.parquet*", root, out)
