"""Domain constants and the opt-in repairs of the allocation method.

The constants are the fixed codes of the catch data model. The repairs switch
off behaviours of the standard method that lose or double catch; by default
every operator reproduces the standard method exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

# Special zone ids: the location is unknown, or the catch was taken on the high seas.
UNKNOWN_EEZ = 999
HIGH_SEAS_EEZ = 0

# Statistical ocean areas with a sub-division scheme, and the one without high seas.
FAO_NAFO = 21
FAO_ICES = 27
FAO_CCAMLR = (48, 58, 88)
FAO_WITHOUT_HIGH_SEAS = 37
FAO_GRIDDED = 0

# Marine layers of the simple allocation areas.
LAYER_NONE = 0
LAYER_HIGH_SEAS = 2
LAYER_EEZ = 12
LAYER_IFA = 14
LAYER_ICES = 15
LAYER_BIG_CELL = 16
LAYER_CCAMLR = 17
LAYER_NAFO = 18

# Area type names given to catch records, and the marine layer each resolves in.
AREA_HYBRID = "Hybrid"
AREA_NAFO = "NAFO"
AREA_CCAMLR = "CCAMLR"
AREA_ICES = "ICES"
AREA_HIGH_SEAS = "High Seas"
AREA_IFA = "IFA"
AREA_EEZ = "EEZ"
AREA_TYPE_LAYER = {
    AREA_EEZ: LAYER_EEZ,
    AREA_IFA: LAYER_IFA,
    AREA_HIGH_SEAS: LAYER_HIGH_SEAS,
    AREA_ICES: LAYER_ICES,
    AREA_CCAMLR: LAYER_CCAMLR,
    AREA_NAFO: LAYER_NAFO,
}
# Sub-area combo kind used to resolve each sub-divided area type.
AREA_TYPE_COMBO_KIND = {AREA_NAFO: "nafo", AREA_CCAMLR: "ccamlr", AREA_ICES: "ices"}

# Allocation area types: a simple area, a hybrid area, a depth-adjusted area.
AREA_SIMPLE = 1
AREA_HYBRID_TYPE = 2
AREA_DEPTH = 3

# Data layers: 1 depth-adjustable, 2 kept out of protected coastal cells, 3 gridded.
DATA_LAYERS = (1, 2, 3)
COASTAL_RESTRICTED_LAYER = 2
GRIDDED_LAYER = 3

INDUSTRIAL_SECTOR_ID = 1
INDUSTRIAL_SECTOR = "Industrial"
UNKNOWN_FLEET = 213
NEVER_DEPTH_ADJUSTED_TAXON = 100339
RATCHET_LIMIT = 0.99
GRIDDED_ID_OFFSET = 300_000_000

# Gridded catch types map to a reporting status and an input type name.
GRIDDED_CATCH_TYPE_STATUS = {1: 1, 2: 2}
GRIDDED_CATCH_TYPE_INPUT = {1: "FAO", 2: "Reconstructed"}


@dataclass(frozen=True)
class Repairs:
    """Opt-in fixes of the original allocation method (all off by default).

    weighted: allocated catch = catch * weight / total weight, so it sums to the catch.
    ratchet_per_area: the peak-catch ratchet is kept per simple area, not shared by the taxon.
    exclusive_big_cell: a big-cell context gets either the fleet's own area or the
        unknown-fleet area, never both.
    null_lists_as_empty: a missing agreement or undeclared zone list counts as empty.
    match_combo_ids: hybrid zone ids are translated to the sub-area combo ids of their layer.
    match_fao: hybrid members must lie in the hybrid area's own ocean area.
    distinct_members: a simple area is a member of a hybrid area at most once.
    """

    weighted: bool = False
    ratchet_per_area: bool = False
    exclusive_big_cell: bool = False
    null_lists_as_empty: bool = False
    match_combo_ids: bool = False
    match_fao: bool = False
    distinct_members: bool = False

    @classmethod
    def all(cls) -> "Repairs":
        return cls(True, True, True, True, True, True, True)
