"""Records of known places get their area ids in place, however many hybrid areas there are."""

from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.operators.depth import AREA, adjusted_records
from catchgrid.schemas import RESOLVED_COLUMNS


def test_only_unknown_places_are_shuffled_for_area_ids(spark):
    unknown = F.col("universal_data_id") % 2 == 0
    values = {AREA: F.when(unknown, F.hash("universal_data_id")).otherwise(F.col("universal_data_id") % 7),
              "allocation_area_type_id": F.when(unknown, rules.AREA_HYBRID_TYPE).otherwise(rules.AREA_SIMPLE)}
    resolved = spark.range(60_000).toDF("universal_data_id").withColumns(
        {c: values.get(c, F.lit(1)).cast("int") for c in RESOLVED_COLUMNS[1:]})
    taxa = spark.createDataFrame([], "taxon_key INT")
    matches = spark.createDataFrame([], f"{AREA} INT, taxon_key INT, year INT, depth_adjustment_function_area_id INT")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60k")
    try:
        rows = adjusted_records(resolved, taxa, matches)
        found = rows.select("unique_area_id", "allocation_area_type_id", AREA).distinct().orderBy("unique_area_id").collect()
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [r[0] for r in found] == list(range(1, len(found) + 1))
    assert [r[1:] for r in found] == sorted(r[1:] for r in found)
    assert any("BroadcastHashJoin" in line and "allocation_area_type_id" in line for line in plan.splitlines())
