"""Customer features as they were known at an earlier moment.

Both operators run totals over states (count, sum, latest time) in order of time, so
no transaction is compared with every later moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import MICROS_PER_DAY, elapsed_whole_days, nan_to_null, utc_clock
from riskspark.operators.customer import AMOUNT, CUSTOMER, TIME
from riskspark.operators.scoring import RegistryLogisticModel, with_flags
from riskspark.sources.tables import check_transactions, require_columns

# Length of the slices into which one customer's time is cut.
SLICE_MICROS = 3_600_000_000
# Transactions and requests that one task should hold at most.
ROWS_PER_TASK = 250_000

_STATE = ("_n", "_sum", "_last")


def _rolled(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The state of each group of transactions: rows, summed amounts, latest time."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.sum(_amount()).alias("_sum"), F.max(TIME).alias("_last"))


def _amount() -> Column:
    return nan_to_null(F.col(AMOUNT).cast("double"))


def _running(over: Window) -> list:
    """The states of all rows of a window frame as one."""
    return [F.sum("_n").over(over).alias("_n"), F.sum("_sum").over(over).alias("_sum"),
            F.max("_last").over(over).alias("_last")]


def features_on_arrival(requests: DataFrame, tx: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Recency, frequency and monetary total of each request's customer, from the
    transactions that had been loaded when the request arrived.

    ``requests`` has request_id, customer_id and received_at.  A customer without
    such transactions has frequency 0, monetary total 0 and no recency.

    A customer's time is cut into slices of an hour.  Totals run inside a slice, and
    each slice starts from the total of the slices before it, so the rows of one very
    busy customer spread over as many tasks as there are slices.  There are as many
    tasks as the rows need, so none holds more of a larger history.
    """
    check_transactions(tx, (CUSTOMER, TIME, AMOUNT, "loaded_at"))
    require_columns(requests, ("request_id", CUSTOMER, "received_at"), "requests")
    loads = tx.where(F.col(CUSTOMER).isNotNull()).select(
        CUSTOMER, F.col("loaded_at").alias("_at"), F.lit(1).cast("bigint").alias("_n"), _amount().alias("_sum"), F.col(TIME).alias("_last"))
    asked = requests.select(CUSTOMER, F.col("received_at").alias("_at"), "request_id")
    events = loads.withColumn("_asks", F.lit(0)).unionByName(
        asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    tasks = max((tx.count() + requests.count()) // rows_per_task + 1, tx.sparkSession.sparkContext.defaultParallelism)
    events = events.withColumn("_slice", F.floor(F.unix_micros("_at") / SLICE_MICROS)).repartition(tasks, CUSTOMER, "_slice")

    # Loads sort before requests of the same instant: they were known by then.
    inside = Window.partitionBy(CUSTOMER, "_slice").orderBy("_at", "_asks").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    here = events.select(CUSTOMER, "_slice", "_at", "_asks", "request_id", *_running(inside)).where("_asks = 1")
    slices = events.groupBy(CUSTOMER, "_slice").agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.max("_last").alias("_last")).repartition(tasks, CUSTOMER)
    earlier = Window.partitionBy(CUSTOMER).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(CUSTOMER, "_slice", F.struct(*_running(earlier)).alias("_before"))

    known = here.join(carried, [CUSTOMER, "_slice"])
    total = lambda name, zero: F.coalesce(name, zero) + F.coalesce(f"_before.{name}", zero)
    return known.select(
        "request_id", CUSTOMER,
        elapsed_whole_days(F.col("_at"), F.greatest("_last", "_before._last")).alias("recency"),
        total("_n", F.lit(0)).cast("bigint").alias("frequency"),
        F.abs(total("_sum", F.lit(0.0))).alias("monetary_total"))


def level_changes(tx: DataFrame, model: RegistryLogisticModel) -> DataFrame:
    """How many customers moved between risk levels from month to month.

    At the end of every calendar month (UTC) that holds a transaction, each customer
    seen by then is scored on the history up to that moment.  Columns ``month``,
    ``previous_level`` ('new' at the first scoring), ``level`` and ``customers``.
    Rows without customer or time are left out.

    The history is reduced to one state per customer and active month in a single
    pass; a quiet month repeats the last state with a longer recency.
    """
    check_transactions(tx)
    rows = tx.where(F.col(CUSTOMER).isNotNull() & F.col(TIME).isNotNull())
    rows = rows.withColumn("month", F.trunc(utc_clock(tx, TIME).cast("date"), "month"))
    by_month = Window.partitionBy(CUSTOMER).orderBy("month")
    states = _rolled(rows, [CUSTOMER, "month"]).select(
        CUSTOMER, "month", F.lead("month").over(by_month).alias("_next"),
        *_running(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # One entry per calendar month, whatever the number of rows.
    months = rows.select(F.collect_set("month")).scalar()
    lasting = F.filter("_months", lambda m: (m >= F.col("month")) & (F.col("_next").isNull() | (m < F.col("_next"))))
    monthly = states.withColumn("_months", months).select(
        CUSTOMER, F.explode(lasting).alias("month"), *_STATE)
    month_end = F.unix_date(F.add_months("month", 1)).cast("bigint") * MICROS_PER_DAY
    features = monthly.select(
        CUSTOMER, "month", F.floor((month_end - F.unix_micros("_last")) / MICROS_PER_DAY).cast("bigint").alias("recency"),
        F.col("_n").alias("frequency"), F.abs(F.coalesce("_sum", F.lit(0.0))).alias("monetary_total"))
    levels = with_flags(model.transform(features)).select(
        CUSTOMER, "month", F.col("risk_level").alias("level"))
    moved = levels.withColumn("previous_level", F.coalesce(F.lag("level").over(by_month), F.lit("new")))
    return moved.groupBy("month", "previous_level", "level").agg(F.count("*").alias("customers"))
