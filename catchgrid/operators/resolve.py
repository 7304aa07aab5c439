"""Give every catch record its allocation area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.functions.columns import area_type_layer
from catchgrid.functions.lookups import code_entries, unique_lookup
from catchgrid.schemas import CONTEXT_CODES, RESOLVED_COLUMNS

HYBRID_MATCH_KEY = ("layer", "fishing_entity_id", "fao_area_id", "year", "taxon_key")


def _ids_by_name(code_list: DataFrame, list_name: str, id_col: str, name_col: str) -> DataFrame:
    entries = code_entries(code_list, list_name).filter(F.col("name").isNotNull()).select(
        F.col("name").alias(name_col), F.col("code_id").alias(id_col))
    return unique_lookup(entries, [name_col], [id_col], f"code_list/{list_name} by name")


def simple_area_keys(simple: DataFrame) -> DataFrame:
    """Simple areas keyed by (marine layer, area, ocean area); a repeated key fails the job."""
    keyed = simple.filter(
        F.col("marine_layer_id").isNotNull() & F.col("area_id").isNotNull()
        & F.col("fao_area_id").isNotNull()
    ).select(F.col("marine_layer_id").alias("_ml"), F.col("area_id").alias("_area"),
             F.col("fao_area_id").alias("_fao"), "allocation_simple_area_id")
    return unique_lookup(keyed, ["_ml", "_area", "_fao"], ["allocation_simple_area_id"], "simple areas")


def resolved_records(records: DataFrame, code_list: DataFrame, hybrid: DataFrame,
                     simple: DataFrame) -> DataFrame:
    """Records with their generic allocation area id and area type.

    Unknown locations join their context's hybrid areas (two areas give two rows, none
    a null area; a flagged area moves the record to the unknown fleet). Known ones
    look up their simple area. Records with unknown sector or input names drop out.
    """
    rows = records.join(
        _ids_by_name(code_list, "sector_type", "sector_type_id", "sector"), "sector"
    ).join(_ids_by_name(code_list, "input_type", "input_type_id", "input"), "input")
    rows = rows.withColumn("original_fishing_entity_id", F.col("fishing_entity_id"))

    unknown = rows.filter(F.col("eez_id") == rules.UNKNOWN_EEZ)
    areas = hybrid.select(
        *[F.col(c).alias(f"_h_{c}") for c in (*HYBRID_MATCH_KEY, *CONTEXT_CODES)],
        "allocation_hybrid_area_id", "reassign_to_unknown_fishing_entity")
    cond = [unknown[c] == areas[f"_h_{c}"] for c in HYBRID_MATCH_KEY]
    cond += [unknown[c].eqNullSafe(areas[f"_h_{c}"]) for c in CONTEXT_CODES]
    unknown = unknown.join(areas, cond, "left").select(
        *[unknown[c] for c in unknown.columns if c != "fishing_entity_id"],
        F.when(F.col("reassign_to_unknown_fishing_entity"), F.lit(rules.UNKNOWN_FLEET))
        .otherwise(unknown["fishing_entity_id"]).alias("fishing_entity_id"),
        F.col("allocation_hybrid_area_id").alias("generic_allocation_area_id"),
        F.lit(rules.AREA_HYBRID_TYPE).alias("allocation_area_type_id"),
    )

    known = rows.filter(F.col("eez_id").isNull() | (F.col("eez_id") != rules.UNKNOWN_EEZ))
    known = known.withColumn("_ml", area_type_layer(F.col("area_type")))
    keys = simple_area_keys(simple)
    known = known.join(
        keys,
        (known["_ml"] == keys["_ml"]) & (known["area_id"] == keys["_area"])
        & (known["fao_area_id"] == keys["_fao"]),
        "left",
    ).select(
        *[known[c] for c in known.columns if c != "_ml"],
        F.col("allocation_simple_area_id").alias("generic_allocation_area_id"),
        F.lit(rules.AREA_SIMPLE).alias("allocation_area_type_id"),
    )

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            "universal_data_id", "area_type",
            F.col("generic_allocation_area_id").cast("int"),
            F.col("original_fishing_entity_id").cast("int"),
            F.col("fishing_entity_id").cast("int"),
            F.col("amount").alias("catch_amount"),
            "catch_type_id", "reporting_status_id", "gear_type_id", "input_type_id",
            "sector_type_id", "taxon_key", "year",
            F.col("allocation_area_type_id").cast("int"),
            F.col("layer").alias("data_layer_id"),
        )

    return shape(unknown).unionByName(shape(known)).select(*RESOLVED_COLUMNS)
