"""The trip rules as functions that SQL can call by name.

Each function is made from the column expression that the cleaning jobs use, so a
rule has one definition and gives the same value from SQL and from Python.

    register_rules(spark)
    spark.sql("SELECT repair_pickup(started, ended, miles) FROM other_trips")
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import measures, names, repairs
from cabflow.operators import cleaning, quality
from cabflow.session import configure

TIMES = "pickup timestamp_ntz, dropoff timestamp_ntz"
POINT = "longitude decimal(18,15), latitude decimal(18,15)"
POINTS = ", ".join(f"{end}_{axis} decimal(18,15)" for end in ("pickup", "dropoff") for axis in ("longitude", "latitude"))


@dataclass(frozen=True)
class Rule:
    """A rule's typed parameters and its value in terms of columns of these names."""

    parameters: str
    value: Column


def repair_rules() -> dict[str, Rule]:
    ends = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    return {
        "default_vendor": Rule("vendor_id int", repairs.default_vendor("vendor_id")),
        "repair_pickup": Rule(f"{TIMES}, distance decimal(10,2)", repairs.repair_pickup("pickup", "dropoff", "distance")),
        "repair_dropoff": Rule(f"{TIMES}, distance decimal(10,2)", repairs.repair_dropoff("pickup", "dropoff", "distance")),
        "repair_distance": Rule(f"distance decimal(10,2), {POINTS}", repairs.repair_distance("distance", *ends)),
        "impute_passengers": Rule("passengers int, mean decimal(11,1)", cleaning.impute_passengers("passengers", F.col("mean"))),
        "missing_point": Rule(POINT, cleaning.missing_point("longitude", "latitude")),
        "trip_minutes": Rule(TIMES, measures.trip_duration_minutes("pickup", "dropoff")),
        "trip_speed": Rule("distance decimal(14,6), minutes bigint", measures.trip_speed("distance", "minutes")),
        "vendor_name": Rule("vendor_id int", names.vendor_name("vendor_id")),
        "payment_type_name": Rule("payment_type int", names.payment_type_name("payment_type")),
    }


def check_rules() -> dict[str, Rule]:
    """Row checks, true where a trip breaks them; NULL breaks only ``is_missing``."""
    return {
        "is_missing": Rule("value string", F.col("value").isNull()),
        "is_zero": Rule("coordinate decimal(18,15)", quality.non_zero_violation("coordinate")),
        "is_unknown_vendor": Rule("vendor_id int", quality.accepted_vendor_violation("vendor_id")),
        "is_odd_passenger_count": Rule("passengers decimal(11,1)", quality.passenger_range_violation("passengers")),
        "ends_before_start": Rule(TIMES, quality.expression_violation("dropoff >= pickup")),
        "ends_by_start": Rule(TIMES, quality.pickup_before_dropoff_violation("pickup", "dropoff")),
    }


def sql_text(spark: SparkSession, rule: Rule) -> str:
    """The SQL expression of a rule, as Spark resolves it for its parameters' types."""
    resolved = spark.createDataFrame([], rule.parameters).select(rule.value.alias("value"))
    return resolved._jdf.queryExecution().analyzed().expressions().head().child().sql()


def register_rules(spark: SparkSession) -> list[str]:
    """Make every repair and check rule callable in this session's SQL; returns their names."""
    configure(spark)
    rules = repair_rules() | check_rules()
    for name, rule in rules.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({rule.parameters}) RETURN {sql_text(spark, rule)}")
    return list(rules)
