"""Lookups into the small code tables, with a guard against repeated keys.

A lookup key held by two rows would multiply catch in a join or make a
single-value lookup ambiguous, so every lookup built here fails the job when it
meets such a key. The guard runs inside the lookup's own (small) plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(cols: Sequence[str | Column]) -> Column:
    """Key values joined with '|', a null written as empty text."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws("|", *parts)


def unique_lookup(df: DataFrame, keys: Sequence[str], values: Sequence[str], label: str) -> DataFrame:
    """One row per key of ``df`` with its values; the job fails if a key is held twice.

    The first key column carries the guard, so any join on the lookup evaluates it.
    """
    counted = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_lookup_rows"), *[F.first(v).alias(v) for v in values]
    )
    message = F.concat(F.lit(f"lookup {label} holds a key more than once: "), key_text(keys))
    guarded_key = F.when(F.col("_lookup_rows") > 1, F.raise_error(message)).otherwise(F.col(keys[0]))
    return counted.select(guarded_key.alias(keys[0]), *keys[1:], *values)


def code_entries(code_list: DataFrame, list_name: str) -> DataFrame:
    return code_list.filter(F.col("list_name") == F.lit(list_name))


def code_lookup(code_list: DataFrame, list_name: str, key: str = "code_id",
                values: Sequence[str] = ("name",)) -> DataFrame:
    """Entries of one code list keyed by ``key``, guarded against repeated keys."""
    entries = code_entries(code_list, list_name).filter(F.col(key).isNotNull())
    return unique_lookup(entries.select(key, *values), [key], list(values), f"code_list/{list_name}")


def flagged_codes(code_list: DataFrame, list_name: str, alias: str) -> DataFrame:
    """Code ids of a list whose flag is true, guarded against repeated ids."""
    lookup = code_lookup(code_list, list_name, values=("flag",))
    return lookup.filter(F.col("flag")).select(F.col("code_id").alias(alias))


def allocation_years(code_list: DataFrame) -> DataFrame:
    """Years flagged as used for allocation."""
    return flagged_codes(code_list, "year", "year")
