"""Column and key constraints for the fact table. Parquet does not enforce them, so jobs validate them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.clocks import is_valid_clock
from offblock.functions.columns import as_flag, concat_true_condition_names
from offblock.functions.dates import DEFAULT_CALENDAR, Calendar
from offblock.operators.dimensions import as_origin_dimension
from offblock.operators.joins import join_lookup
from offblock.operators.reshape import stack_records
from offblock.schemas import TIME_COLUMNS, MAX_LENGTHS, NATURAL_KEY, REQUIRED_COLUMNS
from offblock.scratch import materialize_split

# Maps each foreign key to its fact column. Destinations are unconstrained: the airport dimension only has origins.
FOREIGN_KEYS = {
    "fk_flights_carrier": "carrier_code",
    "fk_flights_origin": "origin_airport",
    "fk_flights_date": "flight_date",
}


def column_violation_conditions() -> dict[tuple[str, str], Column]:
    """Return the violation condition for each `(column, rule)`. Nulls only violate `not_null`."""
    return {
        **{(column, "not_null"): F.isnull(column) for column in REQUIRED_COLUMNS},
        **{
            (column, "max_length"): F.length(column) > max_length
            for column, max_length in MAX_LENGTHS.items()
        },
        **{(column, "valid_clock"): ~is_valid_clock(column) for column in TIME_COLUMNS},
        ("is_cancelled", "zero_or_one"): ~F.col("is_cancelled").isin(0, 1),
    }


def check_columns(staged: DataFrame) -> DataFrame:
    """Add a `reasons` column of comma-separated `column:rule` violations, empty for valid rows."""
    violations = {
        f"{column}:{rule}": condition
        for (column, rule), condition in column_violation_conditions().items()
    }
    return staged.withColumn("reasons", concat_true_condition_names(violations))


def check_star(
    staged: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Add a `reasons` column listing column rule violations, then foreign key violations."""
    return check_foreign_keys(check_columns(staged), carriers, airports, calendar)


def check_foreign_keys(
    checked: DataFrame, carriers: DataFrame, airports: DataFrame, calendar: Calendar
) -> DataFrame:
    """Append foreign key violations to `reasons`. Null keys are not violations."""
    violations = {}
    for name, dimension in ("fk_flights_carrier", carriers), (
        "fk_flights_origin",
        as_origin_dimension(airports),
    ):
        column = FOREIGN_KEYS[name]
        dimension_keys = dimension.select(column, F.lit(True).alias(name))
        checked = join_lookup(
            checked, dimension_keys, [column], "left", spread_by=NATURAL_KEY
        )
        violations[name] = F.isnotnull(column) & F.isnull(name)
    violations["fk_flights_date"] = ~calendar.contains()
    reasons = F.btrim(
        F.concat_ws(",", "reasons", concat_true_condition_names(violations)), F.lit(",")
    )
    return checked.withColumn("reasons", reasons).drop(*FOREIGN_KEYS)


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reasons` column."""
    return checked.filter(F.col("reasons") == "").drop("reasons")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their `reasons`."""
    return checked.filter(F.col("reasons") != "")


def split_accepted_rejected(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `accepted` and `rejected` rows, validated once and materialized separately."""
    valid, invalid = materialize_split(checked, F.col("reasons") == "")
    return valid.drop("reasons"), invalid


def rejection_summary(checked: DataFrame) -> DataFrame:
    """Count the rows rejected for each reason, and those rejected for that reason alone."""
    combinations = checked.groupBy(F.split("reasons", ",").alias("reasons")).count()
    sole_reason_count = F.when(F.array_size("reasons") == 1, F.col("count")).otherwise(
        0
    )
    reasons = combinations.withColumn("reason", F.explode("reasons")).filter(
        F.col("reason") != ""
    )
    return reasons.groupBy("reason").agg(
        F.sum("count").alias("rejected_rows"),
        F.sum(sole_reason_count).alias("sole_reason_rows"),
    )


def count_rule_violations(staged: DataFrame) -> DataFrame:
    """Count the rows that violate each column rule in a single pass."""
    rules = column_violation_conditions()
    counts = staged.agg(
        *(
            F.count_if(condition).alias(f"{column}_{rule}")
            for (column, rule), condition in rules.items()
        )
    )
    return counts.select(
        stack_records(
            {
                "column_name": column,
                "rule": rule,
                "violations": F.col(f"{column}_{rule}"),
            }
            for column, rule in rules
        )
    )


def audit_primary_key(
    df: DataFrame, table_name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return a one-row report on whether the key is unique and non-null, with violation counts."""
    row_count = F.col("count")
    has_null = F.expr(" OR ".join(f"{column} IS NULL" for column in key_cols))
    non_null_count = F.when(~has_null, row_count)
    audit = (
        df.groupBy(*key_cols)
        .count()
        .agg(
            F.lit(table_name).alias("table_name"),
            F.zeroifnull(F.sum(row_count)).alias("total_rows"),
            F.zeroifnull(F.sum(F.when(has_null, row_count))).alias("null_key_rows"),
            F.count(non_null_count).alias("distinct_keys"),
            F.count_if(non_null_count > 1).alias("repeated_keys"),
            F.zeroifnull(F.sum(non_null_count - 1)).alias("surplus_rows"),
        )
    )
    return audit.withColumn(
        "is_valid", as_flag(F.col("total_rows") == F.col("distinct_keys"))
    )


def foreign_key_orphans(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return each foreign key value missing from its dimension, with its row count and first flight ID.

    A single pass aggregates flights to distinct carriers, origins and out-of-calendar dates, so
    only those values are joined to the dimensions.
    """
    columns = list(FOREIGN_KEYS.values())
    key_counts = (
        flights.withColumn(
            "flight_date", F.when(~calendar.contains(), F.col("flight_date"))
        )
        .groupingSets([[column] for column in columns], *columns)
        .agg(
            F.count("*").alias("orphan_rows"),
            F.min("flight_id").alias("first_flight_id"),
        )
    )
    orphans = (
        key_counts.dropna(how="all", subset=columns)
        .join(carriers, "carrier_code", "left_anti")
        .join(as_origin_dimension(airports), "origin_airport", "left_anti")
    )
    constraint = concat_true_condition_names(
        {name: F.isnotnull(column) for name, column in FOREIGN_KEYS.items()}
    )
    return orphans.select(
        constraint.alias("constraint_name"),
        F.coalesce(*(F.col(column).cast("string") for column in columns)).alias(
            "missing_value"
        ),
        "orphan_rows",
        "first_flight_id",
    )


def foreign_key_verdicts(orphans: DataFrame) -> DataFrame:
    """Return `pass` or `fail` for each foreign key, with the number of flights that violate it."""
    counts = orphans.agg(
        *(
            F.sum(F.when(F.col("constraint_name") == name, F.col("orphan_rows"))).alias(
                name
            )
            for name in FOREIGN_KEYS
        )
    )
    results = counts.select(
        stack_records(
            {"constraint_name": name, "orphan_rows": F.zeroifnull(name)}
            for name in FOREIGN_KEYS
        )
    )
    return results.withColumn(
        "verdict", F.when(F.col("orphan_rows") == 0, "pass").otherwise("fail")
    )
