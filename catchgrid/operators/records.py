"""Normalisation of the two catch feeds into one catch record table.

All lookups are small code tables joined to the feed, so the feed itself is never
shuffled here; Spark broadcasts a lookup only after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.functions.columns import classify_area_type
from catchgrid.functions.ids import record_ids, repeated_ids
from catchgrid.functions.lookups import allocation_years, code_lookup, unique_lookup
from catchgrid.schemas import CATCH_RECORD_COLUMNS

MAIN_FEED = 0
GRIDDED_FEED = 1
# The feed's own row id, carried along so records can be given ids.
SOURCE_ID = "_source_id"


def sub_area_combos(zone_combo: DataFrame) -> DataFrame:
    """Combo ids of the ICES, NAFO and CCAMLR pieces keyed by (area type, zone, code, inshore)."""
    kinds = {kind: area for area, kind in rules.AREA_TYPE_COMBO_KIND.items()}
    area_type = None
    for kind, area in kinds.items():
        area_type = (F.when(F.col("combo_kind") == kind, F.lit(area)) if area_type is None
                     else area_type.when(F.col("combo_kind") == kind, F.lit(area)))
    # A piece with a null key part can never match a record, so it is left out.
    pieces = zone_combo.filter(
        F.col("combo_kind").isin(*kinds) & F.col("eez_id").isNotNull()
        & F.col("sub_area").isNotNull() & F.col("is_ifa").isNotNull()
    ).select(
        area_type.alias("_combo_area_type"),
        F.col("eez_id").alias("_combo_eez"),
        F.col("sub_area").alias("_combo_code"),
        F.col("is_ifa").alias("_combo_ifa"),
        F.col("combo_id").alias("_combo_id"),
    )
    return unique_lookup(pieces, ["_combo_area_type", "_combo_eez", "_combo_code", "_combo_ifa"],
                         ["_combo_id"], "zone_combo")


def normalise_main_feed(catch: DataFrame, code_list: DataFrame, zone_combo: DataFrame) -> DataFrame:
    """Main feed rows of allocation years with known sector and input, classified and resolved.

    Repeated rows are kept. The taxon is swapped once for its stand-in, code ids are
    replaced by their names, and sub-divided areas take the combo id of their piece.
    """
    sectors = code_lookup(code_list, "sector_type").select(
        F.col("code_id").alias("sector_type_id"), F.col("name").alias("sector"))
    inputs = code_lookup(code_list, "input_type").select(
        F.col("code_id").alias("input_type_id"), F.col("name").alias("input"))
    substitutes = code_lookup(code_list, "taxon_substitute", values=("ref_id",)).select(
        F.col("code_id").alias("taxon_key"), F.col("ref_id").alias("_substitute"))
    ices = code_lookup(code_list, "ices_area").select(
        F.col("code_id").alias("ices_area_id"), F.col("name").alias("ices_area"))
    nafo = code_lookup(code_list, "nafo_division").select(
        F.col("code_id").alias("nafo_division_id"), F.col("name").alias("nafo_division"))

    rows = (
        catch.join(allocation_years(code_list), "year", "left_semi")
        .join(sectors, "sector_type_id")
        .join(inputs, "input_type_id")
        .join(substitutes, "taxon_key", "left")
        .withColumn("taxon_key", F.coalesce(F.col("_substitute"), F.col("taxon_key")))
        .join(ices, "ices_area_id", "left")
        .join(nafo, "nafo_division_id", "left")
    )
    area_type = classify_area_type(F.col("eez_id"), F.col("fao_area_id"), F.col("sector_type_id"),
                                   F.col("nafo_division"), F.col("ccamlr_area"))
    rows = rows.withColumn("area_type", area_type).withColumn(
        "_code",
        F.when(F.col("area_type") == rules.AREA_NAFO, F.col("nafo_division"))
        .when(F.col("area_type") == rules.AREA_CCAMLR, F.col("ccamlr_area"))
        .when(F.col("area_type") == rules.AREA_ICES, F.col("ices_area")),
    ).withColumn("_inshore", F.col("sector_type_id") != rules.INDUSTRIAL_SECTOR_ID)

    combos = sub_area_combos(zone_combo)
    rows = rows.join(
        combos,
        (rows["area_type"] == combos["_combo_area_type"])
        & (rows["eez_id"] == combos["_combo_eez"])
        & (rows["_code"] == combos["_combo_code"])
        & (rows["_inshore"] == combos["_combo_ifa"]),
        "left",
    )
    area_id = (
        F.when(F.col("area_type").isin(*rules.AREA_TYPE_COMBO_KIND), F.col("_combo_id"))
        .when(F.col("area_type") == rules.AREA_HIGH_SEAS, F.col("fao_area_id"))
        .when(F.col("area_type").isin(rules.AREA_IFA, rules.AREA_EEZ), F.col("eez_id"))
    )
    return rows.select(
        F.col("raw_catch_id").cast("long"),
        "layer", "fishing_entity_id", "eez_id", "fao_area_id", "year", "taxon_key", "amount",
        "sector", "catch_type_id", "reporting_status_id", "input", "gear_type_id", "ices_area",
        F.lit(None).cast("int").alias("big_cell_id"), "ccamlr_area", "nafo_division",
        area_id.cast("int").alias("area_id"), "area_type", F.col("id").alias(SOURCE_ID),
    )


def normalise_gridded_feed(gridded: DataFrame, code_list: DataFrame) -> DataFrame:
    """Gridded big-cell catch as layer-3 records of unknown location.

    Keeps allocation years and listed big cells that are not land-locked.
    """
    open_cells = code_lookup(code_list, "big_cell", values=("flag",)).filter(
        F.col("flag") == F.lit(False)).select(F.col("code_id").alias("big_cell_id"))
    rows = gridded.join(allocation_years(code_list), "year", "left_semi").join(
        open_cells, "big_cell_id", "left_semi")
    catch_type = F.col("catch_type_id")
    status = None
    input_name = None
    for ctype, value in rules.GRIDDED_CATCH_TYPE_STATUS.items():
        status = (F.when(catch_type == ctype, F.lit(value)) if status is None
                  else status.when(catch_type == ctype, F.lit(value)))
    for ctype, value in rules.GRIDDED_CATCH_TYPE_INPUT.items():
        input_name = (F.when(catch_type == ctype, F.lit(value)) if input_name is None
                      else input_name.when(catch_type == ctype, F.lit(value)))
    null_str = F.lit(None).cast("string")
    return rows.select(
        (F.col("row_id") + F.lit(rules.GRIDDED_ID_OFFSET)).cast("long").alias("raw_catch_id"),
        F.lit(rules.GRIDDED_LAYER).alias("layer"),
        "fishing_entity_id",
        F.lit(rules.UNKNOWN_EEZ).alias("eez_id"),
        F.lit(rules.FAO_GRIDDED).alias("fao_area_id"),
        "year", "taxon_key",
        F.col("catch").alias("amount"),
        F.lit(rules.INDUSTRIAL_SECTOR).alias("sector"),
        "catch_type_id",
        status.cast("int").alias("reporting_status_id"),
        input_name.alias("input"),
        F.col("layer3_gear_id").alias("gear_type_id"),
        null_str.alias("ices_area"),
        "big_cell_id",
        null_str.alias("ccamlr_area"),
        null_str.alias("nafo_division"),
        F.lit(None).cast("int").alias("area_id"),
        F.lit(rules.AREA_HYBRID).alias("area_type"),
        F.col("row_id").alias(SOURCE_ID),
    )


def public_records(df: DataFrame) -> DataFrame:
    return df.select(*CATCH_RECORD_COLUMNS)


def catch_records(main_rows: DataFrame, gridded_rows: DataFrame, main_ids: DataFrame | None = None,
                  gridded_ids: DataFrame | None = None) -> DataFrame:
    """Bag union of both normalised feeds with a universal record id.

    The id depends only on the record's content and its feed's row id, so it is
    distinct for every row (copies included) and the same on every run. ``main_ids``
    and ``gridded_ids`` are the raw feeds' id columns, used to find repeated ids
    without normalising the feeds twice.
    """
    main = record_ids(main_rows, SOURCE_ID, MAIN_FEED, CATCH_RECORD_COLUMNS, "universal_data_id",
                      None if main_ids is None else repeated_ids(main_ids))
    grid = record_ids(gridded_rows, SOURCE_ID, GRIDDED_FEED, CATCH_RECORD_COLUMNS, "universal_data_id",
                      None if gridded_ids is None else repeated_ids(gridded_ids))
    cols = ["universal_data_id", *CATCH_RECORD_COLUMNS]
    return main.select(*cols).unionByName(grid.select(*cols))
