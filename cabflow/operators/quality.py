"""Declarative data-quality checks.

Each check returns its violations (rows that break it); a check passes when
it returns none. NULLs pass every check except ``not_null``. The suite runner
evaluates many checks with few scans: all row-level checks of one table run
as a single aggregate of conditional counts; uniqueness checks group by
their key; relationship checks first reduce the child to its distinct keys
with their row counts and then anti-join the parent's keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S

# ---------------------------------------------------------------- violations


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations held by more than one row; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)


def accepted_values_violation(column: str, values: Sequence) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(values))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.filter(accepted_values_violation(column, values))


def between_violation(column: str, low, high) -> Column:
    c = F.col(column)
    return c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))


def check_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Values outside [low, high]; bounds are inclusive."""
    return df.filter(between_violation(column, low, high))


def non_zero_violation(column: str) -> Column:
    return F.coalesce(F.col(column) == F.lit(0), F.lit(False))


def check_non_zero(df: DataFrame, column: str) -> DataFrame:
    return df.filter(non_zero_violation(column))


def accepted_vendor_violation(column: str = "vendor_id") -> Column:
    return accepted_values_violation(column, S.ACCEPTED_VENDORS)


def passenger_range_violation(column: str = "passenger_count") -> Column:
    return between_violation(column, *S.PASSENGER_RANGE)


def expression_violation(expression: str) -> Column:
    """The expression is false (NULL passes)."""
    return ~F.coalesce(F.expr(expression), F.lit(True))


def check_expression(df: DataFrame, expression: str) -> DataFrame:
    return df.filter(expression_violation(expression))


def pickup_before_dropoff_violation(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> Column:
    """Dropoff not strictly after pickup: equal times fail."""
    return F.coalesce(F.col(dropoff) <= F.col(pickup), F.lit(False))


def check_pickup_before_dropoff(df: DataFrame, pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    return df.filter(pickup_before_dropoff_violation(pickup, dropoff))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, with the child rows holding each.

    The child is first reduced to (value, rows) by a partial aggregate, so the
    anti join moves one row per distinct key instead of one per child row.
    """
    keys = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("__key"))
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("__key")).filter(F.col("__key").isNotNull()).distinct()
    return keys.join(parents, "__key", "left_anti")


def check_relationship(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL value has no parent row."""
    orphans = orphan_keys(child, column, parent, parent_column).select(F.col("__key").alias(column))
    return child.join(orphans, column, "left_semi")


def row_checks() -> dict[str, Column]:
    """What core asks of a single trip: the name of each check and when a trip breaks it."""
    checks = {f"not_null_{c}": F.col(c).isNull() for c in S.TRIP_COLUMNS if c != "passenger_count"}
    checks |= {f"non_zero_{c}": non_zero_violation(c) for c in S.COORDINATES}
    return checks | {
        "accepted_vendor_id": accepted_vendor_violation(),
        "between_passenger_count": passenger_range_violation(),
        "pickup_before_dropoff": expression_violation("tpep_dropoff_datetime >= tpep_pickup_datetime"),
    }


def failed_row_checks() -> Column:
    """Names of the row checks that a trip fails, in alphabetical order and joined by commas; empty if none."""
    return F.concat_ws(",", *[F.when(broken, name) for name, broken in sorted(row_checks().items())])


# --------------------------------------------------------------------- suite


@dataclass(frozen=True)
class Check:
    """One declared check on one table."""

    table: str
    kind: str
    columns: tuple[str, ...]
    values: tuple = field(default=())
    expression: str | None = None
    parent: str | None = None
    parent_column: str | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    def row_violation(self) -> Column | None:
        """Violation predicate for checks that are judged row by row."""
        c = self.columns[0]
        if self.kind == "not_null":
            return F.col(c).isNull()
        if self.kind == "between":
            return between_violation(c, *self.values)
        if self.kind == "non_zero":
            return non_zero_violation(c)
        if self.kind == "expression":
            return expression_violation(self.expression)
        return None


def _staging_checks(table: str) -> list[Check]:
    checks = [
        Check(
            table,
            "expression",
            ("tpep_dropoff_datetime", "tpep_pickup_datetime"),
            expression="tpep_dropoff_datetime >= tpep_pickup_datetime",
        ),
        Check(table, "unique_combination", tuple(S.NATURAL_KEY)),
        Check(table, "accepted_values", ("vendor_id",), values=tuple(S.ACCEPTED_VENDORS)),
        Check(table, "between", ("passenger_count",), values=S.PASSENGER_RANGE),
    ]
    checks += [Check(table, "non_zero", (c,)) for c in S.COORDINATES]
    checks += [Check(table, "not_null", (c,)) for c in S.TRIP_COLUMNS if c != "passenger_count"]
    return checks


def declared_checks() -> list[Check]:
    """The 87 checks declared on the pipeline's tables."""
    checks = _staging_checks(S.STAGING_TABLE) + _staging_checks(S.CORE_TABLE)
    checks.append(Check(S.DIM_DATE, "unique", ("date_id",)))
    checks += [Check(S.DIM_DATE, "not_null", (c,)) for c in ("date_id", "date", "year", "month", "week", "day", "updated_ts")]
    checks.append(Check(S.DIM_LOCATION, "unique", ("location_id",)))
    checks += [Check(S.DIM_LOCATION, "not_null", (c,)) for c in (*S.COORDINATES, "updated_ts")]
    for table, key, name in (
        (S.DIM_PAYMENT_TYPE, "payment_type_id", "payment_type_name"),
        (S.DIM_VENDOR, "vendor_id", "vendor_name"),
    ):
        checks.append(Check(table, "unique", (key,)))
        checks += [Check(table, "not_null", (c,)) for c in (key, name, "updated_ts")]
    checks += [
        Check(S.FACT_TRIPS, "relationships", ("vendor_id",), parent=S.DIM_VENDOR, parent_column="vendor_id"),
        Check(S.FACT_TRIPS, "relationships", ("payment_type_id",), parent=S.DIM_PAYMENT_TYPE, parent_column="payment_type_id"),
        Check(S.FACT_TRIPS, "relationships", ("location_id",), parent=S.DIM_LOCATION, parent_column="location_id"),
        Check(S.FACT_TRIPS, "relationships", ("date_id",), parent=S.DIM_DATE, parent_column="date_id"),
    ]
    checks += [
        Check(S.GROWTH_VIEW, "not_null", (c,))
        for c in ("year_num", "month_num", "week_num", "week_start_date", "week_end_date", "total_trips")
    ]
    checks.append(
        Check(S.GROWTH_VIEW, "relationships", ("week_start_date",), parent=S.DIM_DATE, parent_column="week_start_date")
    )
    return checks


RESULT_SCHEMA = "table_name string, check_name string, column_name string, failures bigint"


def _long_form(counts: DataFrame, checks: list[Check], aliases: list[str]) -> DataFrame:
    """Turn one row of counts into one row per check."""
    entries = ", ".join(
        f"'{chk.table}', '{chk.kind}', '{chk.column_name}', CAST(`{a}` AS BIGINT)" for chk, a in zip(checks, aliases)
    )
    return counts.selectExpr(f"stack({len(checks)}, {entries}) AS (table_name, check_name, column_name, failures)")


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check] | None = None) -> DataFrame:
    """Evaluate ``checks`` over ``tables`` (name -> DataFrame); one row per check
    with the failure count and whether it passed."""
    checks = list(checks) if checks is not None else declared_checks()
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for chk in checks:
        by_table.setdefault(chk.table, []).append(chk)

    # A DataFrame registered under several names with the same checks (a
    # table and its unchanged copy) is evaluated once; the other names reuse
    # its result rows.
    evaluated: dict[tuple, list[DataFrame]] = {}
    for table, table_checks in by_table.items():
        df = tables[table]
        signature = (id(df), tuple((c.kind, c.columns, c.values, c.expression, c.parent, c.parent_column) for c in table_checks))
        if signature in evaluated:
            parts += [p.withColumn("table_name", F.lit(table)) for p in evaluated[signature]]
            continue
        table_parts: list[DataFrame] = []
        fused, aliases, exprs = [], [], []
        for i, chk in enumerate(table_checks):
            alias = f"c{i}"
            pred = chk.row_violation()
            if pred is not None:
                exprs.append(F.count_if(pred).alias(alias))
            elif chk.kind == "accepted_values":
                exprs.append(F.count_distinct(F.when(accepted_values_violation(chk.columns[0], chk.values), F.col(chk.columns[0]))).alias(alias))
            else:
                continue
            fused.append(chk)
            aliases.append(alias)
        if fused:
            table_parts.append(_long_form(df.agg(*exprs), fused, aliases))
        for chk in table_checks:
            if chk.kind == "unique":
                n = check_unique(df, chk.columns[0]).agg(F.count(F.lit(1)).alias("n"))
            elif chk.kind == "unique_combination":
                n = check_unique_combination(df, chk.columns).agg(F.count(F.lit(1)).alias("n"))
            elif chk.kind == "relationships":
                orphans = orphan_keys(df, chk.columns[0], tables[chk.parent], chk.parent_column)
                n = orphans.agg(F.coalesce(F.sum("orphan_rows"), F.lit(0)).alias("n"))
            else:
                continue
            table_parts.append(_long_form(n, [chk], ["n"]))
        evaluated[signature] = table_parts
        parts += table_parts

    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select(
        "table_name", "check_name", "column_name", F.col("failures").cast(T.LongType()), (F.col("failures") == 0).alias("passed")
    )
