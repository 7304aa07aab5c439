"""Column expressions of the allocation method, all built from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchgrid import rules


def classify_area_type(eez: Column, fao: Column, sector_type_id: Column, nafo_division: Column,
                       ccamlr_area: Column) -> Column:
    """Area type of a catch record; the first matching rule wins, else null."""
    known_fao = fao > 0
    return (
        F.when(eez == rules.UNKNOWN_EEZ, F.lit(rules.AREA_HYBRID))
        .when((fao == rules.FAO_NAFO) & nafo_division.isNotNull(), F.lit(rules.AREA_NAFO))
        .when(fao.isin(*rules.FAO_CCAMLR) & ccamlr_area.isNotNull(), F.lit(rules.AREA_CCAMLR))
        .when(fao == rules.FAO_ICES, F.lit(rules.AREA_ICES))
        .when((eez == rules.HIGH_SEAS_EEZ) & known_fao, F.lit(rules.AREA_HIGH_SEAS))
        .when((eez > 0) & known_fao & (sector_type_id != rules.INDUSTRIAL_SECTOR_ID),
              F.lit(rules.AREA_IFA))
        .when((eez > 0) & known_fao, F.lit(rules.AREA_EEZ))
    )


def area_type_layer(area_type: Column) -> Column:
    """Marine layer of the simple area a record of this area type resolves in."""
    expr = None
    for name, layer in rules.AREA_TYPE_LAYER.items():
        expr = (F.when(area_type == name, F.lit(layer)) if expr is None
                else expr.when(area_type == name, F.lit(layer)))
    return expr


def list_holds_group(group_list: Column, group_id: Column) -> Column:
    """True when a ';'-joined group list is null (all groups) or holds the group as a token.

    Tokens are compared as typed, without trimming: '1; 2' holds 1 but not 2.
    """
    return tokens_hold_group(F.split(group_list, ";"), group_id)


def tokens_hold_group(tokens: Column, group_id: Column) -> Column:
    """``list_holds_group`` for a list that is split already."""
    return tokens.isNull() | F.coalesce(F.array_contains(tokens, group_id.cast("string")), F.lit(False))


def join_ids(ids: Column) -> Column:
    """Comma-join an id array; null stays null and an empty array gives ''."""
    return F.array_join(ids.cast("array<string>"), ",")


def id_tokens(text: Column) -> Column:
    """Integer tokens of a comma-joined id list as an array; null or '' gives none."""
    return F.split(F.nullif(text, F.lit("")), ",")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator / denominator)


def empty_int_array() -> Column:
    return F.array().cast("array<int>")
