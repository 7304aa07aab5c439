"""Hybrid areas: where a fleet could have fished when its catch location is unknown.

Unknown-location records are first collapsed to distinct contexts (a map-side
combined aggregation, so a fleet holding many records costs one partial row per
task). All zone lookups then run on the small context table, never per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.functions.columns import empty_int_array, id_tokens, join_ids, tokens_hold_group
from catchgrid.functions.ids import sequential_ids
from catchgrid.rules import Repairs
from catchgrid.schemas import CONTEXT_CODES, CONTEXT_KEY, HYBRID_AREA_COLUMNS

ACCESS_KEY = ("fishing_entity_id", "fao_area_id", "year", "taxon_key")
UNDECLARED_KEY = ("fishing_entity_id", "fao_area_id", "year")
SUB_AREA_BRANCHES = (
    # (marine layer, combo kind, context code column, ocean areas)
    (rules.LAYER_ICES, "ices", "ices_area", (rules.FAO_ICES,)),
    (rules.LAYER_CCAMLR, "ccamlr", "ccamlr_area", rules.FAO_CCAMLR),
    (rules.LAYER_NAFO, "nafo", "nafo_division", (rules.FAO_NAFO,)),
)


def hybrid_keys(records: DataFrame) -> DataFrame:
    """Distinct contexts of the unknown-location records, without their zone lists."""
    return records.filter(F.col("area_type") == rules.AREA_HYBRID).select(*CONTEXT_KEY).distinct()


def _spread(keys: DataFrame) -> DataFrame:
    """Distinct rows dealt out evenly, as each is repeated for many zones. The zones, a table bounded by geography,
    are sent to every task."""
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartition(tasks, *keys.columns).distinct()


def _fao_zones(zone_combo: DataFrame) -> DataFrame:
    return zone_combo.filter(F.col("combo_kind") == "fao").select(
        F.col("eez_id").alias("_zone"), F.col("fao_area_id").alias("_zone_fao")).distinct()


def agreement_eezs(hybrid: DataFrame, taxon: DataFrame, zone_combo: DataFrame,
                   access_agreement: DataFrame) -> DataFrame:
    """Zones of the context's ocean area where its fleet had an agreement covering the year
    and the taxon's functional group."""
    contexts = _spread(hybrid.select(*ACCESS_KEY)).join(
        taxon.select("taxon_key", F.col("functional_group_id").alias("_group")), "taxon_key")
    agreements = access_agreement.select(
        F.col("fishing_entity_id").alias("_fleet"), F.col("eez_id").alias("_zone"),
        "start_year", "end_year", F.split("functional_group_id", ";").alias("_groups"),
    ).join(_fao_zones(zone_combo), "_zone")
    matched = contexts.join(
        F.broadcast(agreements),
        (contexts["fishing_entity_id"] == agreements["_fleet"])
        & (contexts["fao_area_id"] == agreements["_zone_fao"])
        & (agreements["start_year"] <= contexts["year"])
        & (contexts["year"] <= agreements["end_year"]),
    ).filter(tokens_hold_group(F.col("_groups"), F.col("_group")))
    return matched.groupBy(*ACCESS_KEY).agg(F.array_sort(F.collect_set("_zone")).alias("eezs"))


def undeclared_eezs(hybrid: DataFrame, zone_combo: DataFrame, eez_zone: DataFrame) -> DataFrame:
    """Foreign zones of the context's ocean area not yet declared in its year."""
    contexts = _spread(hybrid.select(*UNDECLARED_KEY))
    zones = eez_zone.filter(
        (F.col("is_currently_used_for_reconstruction") == F.lit(True))
        & F.col("declaration_year").isNotNull()
        & F.col("is_home_eez_of_fishing_entity_id").isNotNull()
    ).select(F.col("eez_id").alias("_zone"), "declaration_year",
             F.col("is_home_eez_of_fishing_entity_id").alias("_home")).join(
        _fao_zones(zone_combo), "_zone")
    matched = contexts.join(
        F.broadcast(zones),
        (contexts["fao_area_id"] == zones["_zone_fao"])
        & (zones["declaration_year"] > contexts["year"])
        & (zones["_home"] != contexts["fishing_entity_id"]),
    )
    return matched.groupBy(*UNDECLARED_KEY).agg(F.array_sort(F.collect_set("_zone")).alias("eezs"))


def hybrid_contexts(keys: DataFrame, agreements: DataFrame, undeclared: DataFrame) -> DataFrame:
    """Distinct contexts of unknown-location records with both zone lists (null when absent)."""
    return keys.join(
        agreements.withColumnRenamed("eezs", "agreement_eezs"), list(ACCESS_KEY), "left"
    ).join(
        undeclared.withColumnRenamed("eezs", "undeclared_eezs"), list(UNDECLARED_KEY), "left"
    ).select(*CONTEXT_KEY, "agreement_eezs", "undeclared_eezs")


def _candidates_by_code(zone_combo: DataFrame) -> DataFrame:
    """Zones of the offshore pieces of each sub-area code, repeats kept (fixed geography)."""
    return zone_combo.filter(
        (F.col("is_ifa") == F.lit(False)) & F.col("sub_area").isNotNull()
    ).groupBy("combo_kind", "sub_area").agg(F.collect_list("eez_id").alias("_candidates"))


def _candidates_by_big_cell(zone_combo: DataFrame) -> DataFrame:
    return zone_combo.filter(
        (F.col("combo_kind") == "big_cell") & (F.col("is_ifa") == F.lit(False))
        & F.col("big_cell_id").isNotNull()
    ).groupBy("big_cell_id").agg(F.collect_list("eez_id").alias("_candidates"))


def _is_empty(ids: F.Column) -> F.Column:
    return ids.isNull() | (F.size(ids) == 0)


def hybrid_areas(contexts: DataFrame, zone_combo: DataFrame, repairs: Repairs = Repairs()) -> DataFrame:
    """One hybrid area per context and branch, numbered in context order.

    Branches: ICES, CCAMLR and NAFO sub-areas, big cells (twice, for the fleet and for
    the unknown fleet) and the default zone list for contexts without any code.
    """
    agreed, undeclared = F.col("agreement_eezs"), F.col("undeclared_eezs")
    if repairs.null_lists_as_empty:
        agreed, undeclared = F.coalesce(agreed, empty_int_array()), F.coalesce(undeclared, empty_int_array())
    both = F.concat(agreed, undeclared)
    base_cols = [*CONTEXT_KEY, "agreement_eezs", "undeclared_eezs"]
    by_code = _candidates_by_code(zone_combo)

    branches = []
    for layer, kind, code, faos in SUB_AREA_BRANCHES:
        cands = by_code.filter(F.col("combo_kind") == kind).select(
            F.col("sub_area").alias(code), "_candidates")
        rows = contexts.filter(F.col("fao_area_id").isin(*faos) & F.col(code).isNotNull()).join(
            cands, code)
        branches.append(rows.select(*base_cols, F.lit(layer).alias("marine_layer_id_1"),
                                    "_candidates", F.lit(False).alias("reassign_to_unknown_fishing_entity")))

    big = contexts.filter(F.col("big_cell_id").isNotNull()).join(
        _candidates_by_big_cell(zone_combo), "big_cell_id")
    if repairs.exclusive_big_cell:
        big = big.select(*base_cols, "_candidates",
                         (_is_empty(agreed) & _is_empty(undeclared)).alias("reassign_to_unknown_fishing_entity"))
    else:
        big = big.filter(both.isNotNull() & (F.size(both) > 0)).select(
            *base_cols, "_candidates",
            F.explode(F.array(F.lit(False), F.lit(True))).alias("reassign_to_unknown_fishing_entity"))
    branches.append(big.select(*base_cols, F.lit(rules.LAYER_BIG_CELL).alias("marine_layer_id_1"),
                               "_candidates", "reassign_to_unknown_fishing_entity"))

    no_codes = None
    for code in CONTEXT_CODES:
        cond = F.col(code).isNull()
        no_codes = cond if no_codes is None else no_codes & cond
    branches.append(contexts.filter(no_codes).select(
        *base_cols, F.lit(rules.LAYER_EEZ).alias("marine_layer_id_1"),
        F.lit(None).cast("array<int>").alias("_candidates"),
        F.lit(False).alias("reassign_to_unknown_fishing_entity")))

    rows = branches[0]
    for branch in branches[1:]:
        rows = rows.unionByName(branch)
    # Numbering reads its rows twice, so the zone lists are put together afterwards.
    numbered = sequential_ids(
        rows, [*CONTEXT_KEY, "marine_layer_id_1", "reassign_to_unknown_fishing_entity"],
        "allocation_hybrid_area_id")

    zero = F.array(F.lit(0))
    cands = F.col("_candidates")
    is_default = F.col("marine_layer_id_1") == rules.LAYER_EEZ
    zones_1 = (
        F.when(F.col("reassign_to_unknown_fishing_entity"), F.array_sort(F.concat(zero, cands)))
        .when(is_default, F.array_sort(both))
        .otherwise(F.array_sort(F.array_intersect(F.concat(both, zero), cands)))
    )
    no_high_seas = is_default & (F.col("fao_area_id") == rules.FAO_WITHOUT_HIGH_SEAS)
    return numbered.select(
        F.col("allocation_hybrid_area_id").cast("int"),
        *CONTEXT_KEY,
        "marine_layer_id_1",
        join_ids(zones_1).alias("area_ids_1"),
        F.when(no_high_seas, F.lit(rules.LAYER_NONE)).otherwise(F.lit(rules.LAYER_HIGH_SEAS))
        .alias("marine_layer_id_2"),
        F.when(no_high_seas, F.lit("")).otherwise(F.col("fao_area_id").cast("string")).alias("area_ids_2"),
        "reassign_to_unknown_fishing_entity",
        join_ids(F.col("agreement_eezs")).alias("internal_audit_has_agreement_eezs"),
        join_ids(F.col("undeclared_eezs")).alias("internal_audit_undeclared_eezs"),
    ).select(*HYBRID_AREA_COLUMNS)


def _tokens(hybrid: DataFrame, layer_col: str, ids_col: str, which: int) -> DataFrame:
    return hybrid.select(
        F.col("allocation_hybrid_area_id").alias("hybrid_area_id"),
        F.col("fao_area_id").alias("_hybrid_fao"),
        F.col(layer_col).alias("marine_layer_id"),
        F.lit(which).alias("_list"),
        *CONTEXT_CODES,
        F.explode(id_tokens(F.col(ids_col))).alias("_token"),
    ).withColumn("area_id", F.col("_token").cast("int"))


def _zone_ids_to_combo_ids(tokens: DataFrame, zone_combo: DataFrame) -> DataFrame:
    """Translate list-1 zone ids of sub-area and big-cell layers into their pieces' combo ids."""
    pieces = zone_combo.filter(F.col("is_ifa") == F.lit(False)).select(
        F.col("combo_kind").alias("_kind"), F.col("eez_id").alias("_zone"),
        F.col("sub_area").alias("_sub_area"), F.col("big_cell_id").alias("_big_cell"),
        F.col("combo_id").alias("_combo_id"))
    kind = F.when(F.col("marine_layer_id") == rules.LAYER_BIG_CELL, F.lit("big_cell"))
    code = F.lit(None).cast("string")
    for layer, combo_kind, code_col, _ in SUB_AREA_BRANCHES:
        kind = kind.when(F.col("marine_layer_id") == layer, F.lit(combo_kind))
        code = F.when(F.col("marine_layer_id") == layer, F.col(code_col)).otherwise(code)
    translate = (F.col("_list") == 1) & F.col("marine_layer_id").isin(
        rules.LAYER_BIG_CELL, *[b[0] for b in SUB_AREA_BRANCHES])
    tagged = tokens.withColumn("_kind_wanted", F.when(translate, kind)).withColumn("_code_wanted", code)
    plain = tagged.filter(F.col("_kind_wanted").isNull())
    mapped = tagged.filter(F.col("_kind_wanted").isNotNull()).join(
        pieces,
        (F.col("_kind_wanted") == F.col("_kind")) & (F.col("area_id") == F.col("_zone"))
        & (((F.col("_kind") == "big_cell") & (F.col("big_cell_id") == F.col("_big_cell")))
           | ((F.col("_kind") != "big_cell") & (F.col("_code_wanted") == F.col("_sub_area")))),
    ).withColumn("area_id", F.col("_combo_id"))
    cols = ["hybrid_area_id", "_hybrid_fao", "marine_layer_id", "area_id"]
    return plain.select(*cols).unionByName(mapped.select(*cols))


def hybrid_area_members(hybrid: DataFrame, simple: DataFrame, zone_combo: DataFrame | None = None,
                        repairs: Repairs = Repairs()) -> DataFrame:
    """Simple areas each hybrid area is made of, from both of its id lists.

    Matching is on (marine layer, area id) only, whatever the simple area's ocean area
    or active flag, unless a repair narrows it.
    """
    tokens = _tokens(hybrid, "marine_layer_id_1", "area_ids_1", 1).unionByName(
        _tokens(hybrid, "marine_layer_id_2", "area_ids_2", 2))
    if repairs.match_combo_ids:
        tokens = _zone_ids_to_combo_ids(tokens, zone_combo)
    areas = simple.select("allocation_simple_area_id", "marine_layer_id", "area_id",
                          F.col("fao_area_id").alias("_simple_fao"))
    cond = [tokens["marine_layer_id"] == areas["marine_layer_id"], tokens["area_id"] == areas["area_id"]]
    if repairs.match_fao:
        cond.append((tokens["_hybrid_fao"] == 0) | (tokens["_hybrid_fao"] == areas["_simple_fao"]))
    members = tokens.join(areas, cond).select(
        "hybrid_area_id", F.col("allocation_simple_area_id").alias("contains_simple_area_id"))
    if repairs.distinct_members:
        members = members.distinct()
    return members.select(F.monotonically_increasing_id().alias("row_id"), "hybrid_area_id",
                          "contains_simple_area_id")
