"""Root cause attribution for late-aircraft delay.

Late-aircraft delay only indicates that the previous leg was late, not why. A leg's cause breakdown
is its direct minutes for each root cause plus its inherited minutes, and its late-aircraft minutes
are allocated in proportion to the previous leg's breakdown. They are attributed to `unknown` when
there is no connecting previous leg with delay minutes.

Each leg scales upstream contributions by the fraction of its minutes that are inherited. The
`fading` column tracks this decay as the cumulative negative log of those fractions. Inherited
minutes are then a weighted running sum over preceding legs, so a chain of any length takes a few
window functions and linear time.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.operators.totals import sums
from offblock.rotations.legs import AIRCRAFT_DAY, aircraft_day_window
from offblock.schemas import CAUSE_COLUMNS

OWN_CAUSES = ("carrier", "weather", "nas", "security")
ROOT_CAUSES = (*OWN_CAUSES, "unknown")

# Width of a log-decay bucket (the `era` column). Running sums reset in each bucket to avoid overflow.
# Contributions from two or more buckets back are below floating-point precision and are ignored.
_ERA = 300


def late_aircraft_root_causes(legs: DataFrame) -> DataFrame:
    """Return inherited delay minutes by carrier and root cause."""
    minutes = {
        cause: F.greatest(column, F.lit(0.0)) for cause, column in CAUSE_COLUMNS.items()
    }
    total = sum(minutes.values())
    late = minutes["late_aircraft"]
    window = aircraft_day_window()
    is_connected = F.lag("destination_airport").over(window) == F.col("origin_airport")
    inherits = F.col("inherits")
    # A leg with no traceable inherited delay starts a new chain. Each chain is attributed independently.
    chained_legs = (
        legs.withColumn(
            "inherits",
            ((late > 0) & (F.lag(total).over(window) > 0) & is_connected).eqNullSafe(
                True
            ),
        )
        .filter(total > 0)
        .withColumn("chain", F.count_if(~inherits).over(window))
    )
    chain_window = Window.partitionBy(*AIRCRAFT_DAY, "chain")
    order_col = "scheduled_departure_time"
    log_decay = F.sum(F.when(inherits, F.log(total / late)).otherwise(0.0)).over(
        chain_window.orderBy(order_col)
    )
    bucketed_legs = chained_legs.withColumn("fading", log_decay).withColumn(
        "era", F.floor(F.col("fading") / _ERA)
    )

    weight = F.exp(F.col("fading") - F.col("era") * _ERA) / total
    bucket_window = Window.partitionBy(*AIRCRAFT_DAY, "chain", "era")
    current_bucket = bucket_window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_bucket = chain_window.orderBy("era").rangeBetween(-1, -1)

    def propagate_delay(delay: Column) -> Column:
        current_sum, prior_sum = (
            F.zeroifnull(F.sum(delay * weight).over(w))
            for w in (current_bucket, prior_bucket)
        )
        return (current_sum + prior_sum * math.exp(-_ERA)) / weight

    unknown_minutes = F.when(inherits, 0.0).otherwise(late)
    inherited_minutes = {cause: propagate_delay(minutes[cause]) for cause in OWN_CAUSES}
    return (
        bucketed_legs.withColumns(
            {
                **inherited_minutes,
                "unknown": unknown_minutes + propagate_delay(unknown_minutes),
            }
        )
        .groupBy("carrier_code")
        .agg(*sums(*ROOT_CAUSES))
        .unpivot("carrier_code", None, "root_cause", "inherited_minutes")
        .filter(F.col("inherited_minutes") > 0)
    )
