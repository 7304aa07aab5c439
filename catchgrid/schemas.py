"""Declared schemas of the snapshot tables and column orders of derived tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

_TYPES: dict[str, DataType] = {
    "INT": IntegerType(), "BIGINT": LongType(), "STRING": StringType(), "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
}


def _schema(ddl: str) -> StructType:
    """A schema from 'name TYPE, ...' text; every column nullable."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


INPUT_SCHEMAS: dict[str, StructType] = {
    "reconstructed_catch": _schema(
        "id BIGINT, fishing_entity_id INT, eez_sub_area STRING, subregional_area STRING, "
        "province_state STRING, ccamlr_area STRING, layer INT, original_sector STRING, year INT, "
        "amount DOUBLE, adjustment_factor DOUBLE, gear_type_id INT, input_type_id INT, "
        "forward_carry_rule_id INT, disaggregation_rule_id INT, layer_rule_id INT, notes STRING, "
        "catch_type_id INT, reporting_status_id INT, eez_id INT, fao_area_id INT, ices_area_id INT, "
        "nafo_division_id INT, original_country_fishing_id INT, original_fao_name_id INT, "
        "original_taxon_name_id INT, raw_catch_id BIGINT, reference_id INT, sector_type_id INT, "
        "taxon_key INT"
    ),
    "gridded_catch": _schema(
        "row_id BIGINT, rfmo_id INT, year INT, fishing_entity_id INT, layer3_gear_id INT, "
        "taxon_key INT, big_cell_id INT, catch DOUBLE, catch_type_id INT"
    ),
    "taxon_distribution": _schema(
        "taxon_distribution_id INT, taxon_key INT, cell_id INT, relative_abundance DOUBLE"
    ),
    "taxon": _schema(
        "taxon_key INT, scientific_name STRING, common_name STRING, commercial_group_id INT, "
        "functional_group_id INT, sl_max DOUBLE, tl DOUBLE, taxon_level_id INT, taxon_group_id INT, "
        "isscaap_id INT, lat_north INT, lat_south INT, min_depth INT, max_depth INT, "
        "has_habitat_index BOOLEAN, has_map BOOLEAN, is_baltic_only BOOLEAN"
    ),
    "ocean_cell": _schema("cell_id INT, total_area DOUBLE, water_area DOUBLE"),
    "depth_row_cell": _schema("local_depth_adjustment_row_id INT, eez_id INT, cell_id INT"),
    "eez_zone": _schema(
        "eez_id INT, name STRING, alternate_name STRING, geo_entity_id INT, area_status_id INT, "
        "iso_3 STRING, declaration_year INT, earliest_access_agreement_date INT, "
        "is_home_eez_of_fishing_entity_id INT, is_currently_used_for_reconstruction BOOLEAN, "
        "allows_coastal_fishing_for_layer2_data BOOLEAN, is_retired BOOLEAN, "
        "can_be_displayed_on_web BOOLEAN"
    ),
    "zone_combo": _schema(
        "combo_id INT, combo_kind STRING, eez_id INT, fao_area_id INT, sub_area STRING, "
        "big_cell_id INT, is_ifa BOOLEAN, socio_economic_area_id INT"
    ),
    "simple_area_source": _schema(
        "marine_layer_id INT, area_id INT, fao_area_id DOUBLE, is_active INT, "
        "inherited_att_belongs_to_reconstruction_eez_id INT, inherited_att_is_ifa INT, "
        "inherited_att_allows_coastal_fishing_for_layer2_data INT"
    ),
    "area_cell_assignment": _schema(
        "id INT, marine_layer_id INT, area_id INT, fao_area_id INT, cell_id INT, water_area DOUBLE"
    ),
    "access_agreement": _schema(
        "id INT, fishing_entity_id INT, eez_id INT, title_of_agreement STRING, "
        "access_category STRING, access_type_id INT, agreement_type_id INT, start_year INT, "
        "end_year INT, functional_group_id STRING"
    ),
    "code_list": _schema("list_name STRING, code_id INT, name STRING, flag BOOLEAN, ref_id INT"),
}

INPUT_TABLES = tuple(INPUT_SCHEMAS)
CATCH_FEEDS = ("reconstructed_catch", "gridded_catch")

# Normalised catch record columns shared by both feeds.
CATCH_RECORD_COLUMNS = (
    "raw_catch_id", "layer", "fishing_entity_id", "eez_id", "fao_area_id", "year", "taxon_key",
    "amount", "sector", "catch_type_id", "reporting_status_id", "input", "gear_type_id",
    "ices_area", "big_cell_id", "ccamlr_area", "nafo_division", "area_id", "area_type",
)

CATCH_RECORD_SCHEMA = _schema(
    "raw_catch_id BIGINT, layer INT, fishing_entity_id INT, eez_id INT, fao_area_id INT, year INT, "
    "taxon_key INT, amount DOUBLE, sector STRING, catch_type_id INT, reporting_status_id INT, "
    "input STRING, gear_type_id INT, ices_area STRING, big_cell_id INT, ccamlr_area STRING, "
    "nafo_division STRING, area_id INT, area_type STRING"
)

SIMPLE_AREA_COLUMNS = (
    "allocation_simple_area_id", "marine_layer_id", "area_id", "fao_area_id", "active",
    "inherited_att_belongs_to_reconstruction_eez_id", "inherited_att_is_ifa",
    "inherited_att_allows_coastal_fishing_for_layer2_data",
)

# Key of a hybrid (unknown-location) catch context.
CONTEXT_KEY = (
    "layer", "fishing_entity_id", "fao_area_id", "year", "taxon_key",
    "ices_area", "big_cell_id", "ccamlr_area", "nafo_division",
)
CONTEXT_CODES = ("ices_area", "big_cell_id", "ccamlr_area", "nafo_division")

HYBRID_AREA_COLUMNS = (
    "allocation_hybrid_area_id", "fao_area_id", "marine_layer_id_1", "area_ids_1",
    "marine_layer_id_2", "area_ids_2", "reassign_to_unknown_fishing_entity",
    "internal_audit_has_agreement_eezs", "internal_audit_undeclared_eezs", "layer",
    "fishing_entity_id", "year", "taxon_key", "ices_area", "big_cell_id", "ccamlr_area",
    "nafo_division",
)

RESOLVED_COLUMNS = (
    "universal_data_id", "area_type", "generic_allocation_area_id", "original_fishing_entity_id",
    "fishing_entity_id", "catch_amount", "catch_type_id", "reporting_status_id", "gear_type_id",
    "input_type_id", "sector_type_id", "taxon_key", "year", "allocation_area_type_id",
    "data_layer_id",
)

ADJUSTED_COLUMNS = (
    "unique_area_id", "universal_data_id", "area_type", "generic_allocation_area_id",
    "original_fishing_entity_id", "fishing_entity_id", "catch_amount", "catch_type_id",
    "reporting_status_id", "gear_type_id", "input_type_id", "sector_type_id", "taxon_key", "year",
    "internal_audit_depth_function_override", "allocation_area_type_id", "data_layer_id",
)

ALLOCATION_COLUMNS = (
    "universal_data_id", "allocation_simple_id", "cell_id", "allocated_catch",
    "original_fishing_entity_id",
)
