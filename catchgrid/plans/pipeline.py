"""The allocation pipeline: every derived table as a lazily built, cached stage.

Stages that several later stages read (catch records, resolved records, the
final fact table and the weights of simple areas) are written to Parquet in the
shared checkpoint folder: each is computed once per pipeline, later stages read only
the columns they need, and a lost executor never forces the upstream stages to run again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from catchgrid.functions.ids import stored
from catchgrid.operators import allocate, area_weights, areas, cells, depth, hybrid, records, resolve
from catchgrid.operators.area_weights import AreaWeights
from catchgrid.rules import Repairs
from catchgrid.session import ensure_checkpoint_dir
from catchgrid.sources.snapshot import Snapshot


class Pipeline:
    """Derived tables of one snapshot under one set of repairs."""

    def __init__(self, snapshot: Snapshot, repairs: Repairs = Repairs(), materialise: bool = True):
        self.snapshot = snapshot
        self.repairs = repairs
        self.materialise = materialise
        ensure_checkpoint_dir(snapshot.spark)

    @classmethod
    def open(cls, spark: SparkSession, root: str, repairs: Repairs = Repairs(),
             materialise: bool = True) -> "Pipeline":
        return cls(Snapshot.read(spark, root), repairs, materialise)

    @property
    def spark(self) -> SparkSession:
        return self.snapshot.spark

    def _shared(self, df: DataFrame) -> DataFrame:
        return self.stored(df) if self.materialise else df

    def stored(self, df: DataFrame) -> DataFrame:
        """``df`` written once to the shared folder and read back."""
        return stored(df)

    # ----- catch records -------------------------------------------------------------
    @cached_property
    def main_rows(self) -> DataFrame:
        s = self.snapshot
        return records.normalise_main_feed(s.reconstructed_catch, s.code_list, s.zone_combo)

    @cached_property
    def gridded_rows(self) -> DataFrame:
        s = self.snapshot
        return records.normalise_gridded_feed(s.gridded_catch, s.code_list)

    @cached_property
    def main_catch_records(self) -> DataFrame:
        return records.public_records(self.main_rows)

    @cached_property
    def gridded_catch_records(self) -> DataFrame:
        return records.public_records(self.gridded_rows)

    @cached_property
    def catch_records(self) -> DataFrame:
        s = self.snapshot
        return records.catch_records(self.main_rows, self.gridded_rows,
                                     s.reconstructed_catch.select("id"), s.gridded_catch.select("row_id"))

    @cached_property
    def shared_catch_records(self) -> DataFrame:
        return self.catch_records  # reads stored rows already

    # ----- simple areas --------------------------------------------------------------
    @cached_property
    def simple_areas(self) -> DataFrame:
        return areas.simple_areas(self.snapshot.simple_area_source)

    @cached_property
    def area_cells(self) -> DataFrame:
        return areas.area_cells(self.simple_areas, self.snapshot.area_cell_assignment)

    @cached_property
    def simple_area_cells(self) -> DataFrame:
        return areas.simple_area_cells(self.simple_areas, self.snapshot.area_cell_assignment)

    # ----- hybrid areas --------------------------------------------------------------
    @cached_property
    def hybrid_keys(self) -> DataFrame:
        return self._shared(hybrid.hybrid_keys(self.shared_catch_records))

    @cached_property
    def agreement_eezs(self) -> DataFrame:
        s = self.snapshot
        return hybrid.agreement_eezs(self.hybrid_keys, s.taxon, s.zone_combo, s.access_agreement)

    @cached_property
    def undeclared_eezs(self) -> DataFrame:
        s = self.snapshot
        return hybrid.undeclared_eezs(self.hybrid_keys, s.zone_combo, s.eez_zone)

    @cached_property
    def hybrid_contexts(self) -> DataFrame:
        return hybrid.hybrid_contexts(self.hybrid_keys, self.agreement_eezs, self.undeclared_eezs)

    @cached_property
    def shared_hybrid_contexts(self) -> DataFrame:
        return self._shared(self.hybrid_contexts)

    @cached_property
    def hybrid_areas(self) -> DataFrame:
        return hybrid.hybrid_areas(self.shared_hybrid_contexts, self.snapshot.zone_combo, self.repairs)

    @cached_property
    def hybrid_area_members(self) -> DataFrame:
        return hybrid.hybrid_area_members(self.hybrid_areas, self.simple_areas,
                                          self.snapshot.zone_combo, self.repairs)

    @cached_property
    def shared_hybrid_area_members(self) -> DataFrame:
        return self._shared(self.hybrid_area_members)

    # ----- resolution and depth ------------------------------------------------------
    @cached_property
    def resolved_records(self) -> DataFrame:
        return resolve.resolved_records(self.shared_catch_records, self.snapshot.code_list,
                                        self.hybrid_areas, self.simple_areas)

    @cached_property
    def shared_resolved_records(self) -> DataFrame:
        return self._shared(self.resolved_records)

    @cached_property
    def depth_taxa(self) -> DataFrame:
        return depth.depth_taxa(self.snapshot.taxon, self.snapshot.code_list)

    @cached_property
    def qualifying_records(self) -> DataFrame:
        return depth.qualifying_records(self.shared_resolved_records, self.depth_taxa)

    @cached_property
    def annual_catch(self) -> DataFrame:
        return depth.annual_catch(self.qualifying_records)

    @cached_property
    def peak_catch_ratio(self) -> DataFrame:
        return depth.peak_catch_ratio(self.annual_catch)

    @cached_property
    def catch_ratchet(self) -> DataFrame:
        return depth.catch_ratchet(self.peak_catch_ratio)

    @cached_property
    def catch_ratchet_per_area(self) -> DataFrame:
        return depth.catch_ratchet_per_area(self.peak_catch_ratio)

    @cached_property
    def eligible_groups(self) -> DataFrame:
        ratchets = self.catch_ratchet_per_area if self.repairs.ratchet_per_area else self.catch_ratchet
        return self._shared(depth.eligible_groups(ratchets))

    @cached_property
    def depth_eligible_records(self) -> DataFrame:
        return depth.depth_eligible_records(self.qualifying_records, self.eligible_groups)

    @cached_property
    def depth_band_areas(self) -> DataFrame:
        s = self.snapshot
        return depth.depth_band_areas(self.area_cells, self.simple_areas, s.depth_row_cell,
                                      s.taxon_distribution)

    @cached_property
    def depth_coverage(self) -> DataFrame:
        return depth.depth_coverage(self.depth_band_areas)

    # Groups and matches hang on sums of doubles at a limit, which a second run may add up in
    # another order. They are stored, so that every later stage sees the same ones.
    # Every eligible (area, year, taxon) group holds at least one qualifying record (the
    # groups are that catch aggregated), so the groups stand in for the distinct keys
    # of the eligible records: depth areas and band matches never join the records.
    @cached_property
    def depth_areas(self) -> DataFrame:
        return depth.depth_areas(self.depth_coverage, self.eligible_groups)

    @cached_property
    def depth_band_match(self) -> DataFrame:
        return self._shared(depth.depth_band_match(self.eligible_groups, self.depth_areas))

    @cached_property
    def adjusted_records(self) -> DataFrame:
        return self._shared(depth.adjusted_records(self.shared_resolved_records, self.depth_taxa,
                                                   self.depth_band_match))

    # ----- cells ---------------------------------------------------------------------
    @cached_property
    def depth_area_cells(self) -> DataFrame:
        return cells.depth_area_cells(self.depth_areas, self.area_cells, self.simple_areas,
                                      self.snapshot.depth_row_cell)

    @cached_property
    def piece_cells(self) -> DataFrame:
        return self._shared(cells.piece_cells(self.area_cells, self.depth_area_cells, self.simple_areas,
                                              self.snapshot.code_list))

    @cached_property
    def generic_area_cells(self) -> DataFrame:
        return cells.generic_area_cells(self.shared_hybrid_area_members, self.piece_cells)

    @cached_property
    def unique_areas(self) -> DataFrame:
        return cells.unique_areas(self.adjusted_records)

    @cached_property
    def unique_area_cells(self) -> DataFrame:
        parts = self._shared(cells.used_parts(self.unique_areas, self.hybrid_area_members))
        return cells.unique_area_cells(parts, self.piece_cells)

    # ----- allocation ----------------------------------------------------------------
    def weights_of(self, rows: DataFrame) -> AreaWeights:
        """The weights behind some of the adjusted records."""
        s = self.snapshot
        pairs = self._shared(rows.select(*area_weights.PAIR).distinct())
        used = cells.unique_areas(rows)
        parts = self._shared(area_weights.area_parts(used, self.hybrid_area_members, self.depth_areas))
        open_cells = area_weights.open_cells(self.area_cells, self.simple_areas, s.code_list)
        return AreaWeights(pairs, parts, self._shared(area_weights.part_cells(
            pairs, parts, open_cells, s.taxon_distribution, s.depth_row_cell)))

    @cached_property
    def weights(self) -> AreaWeights:
        return self.weights_of(self.adjusted_records)

    @cached_property
    def cell_weights(self) -> DataFrame:
        """For the reports that count cells, which read it more than once."""
        return self._shared(self.weights.by_cell())

    @cached_property
    def area_weights(self) -> DataFrame:
        """Weights of whole simple areas, which do for catch per zone."""
        return self._shared(self.weights.by_area())

    @cached_property
    def area_taxon_totals(self) -> DataFrame:
        return allocate.area_taxon_totals(self.area_weights)

    @cached_property
    def weight_totals(self) -> DataFrame:
        return allocate.weight_totals(self.adjusted_records, self.area_taxon_totals)

    @cached_property
    def roster_fleets(self) -> DataFrame:
        return allocate.roster_fleets(self.snapshot.code_list)

    @cached_property
    def entity_roster(self) -> DataFrame:
        return allocate.entity_roster(self.adjusted_records, self.snapshot.code_list)

    def allocation(self, weighted: bool | None = None, fleets: DataFrame | None = None,
                   extra: tuple[str, ...] = ()) -> DataFrame:
        weighted = self.repairs.weighted if weighted is None else weighted
        fleets = self.roster_fleets if fleets is None else fleets
        rows = allocate.pooled_rows(self.adjusted_records, self.area_taxon_totals, fleets, extra)
        return allocate.cell_shares(self.weights.expand(rows), weighted, extra)

    @cached_property
    def catch_allocation(self) -> DataFrame:
        return allocate.allocation_result(self.allocation())

    @cached_property
    def catch_allocation_weighted(self) -> DataFrame:
        return allocate.allocation_result(self.allocation(weighted=True))
