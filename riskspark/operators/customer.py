"""Per-customer roll-ups of the transaction table.

Every customer-level table here comes from ONE ``groupBy(customer_id)`` whose
aggregates are all map-side combinable, so a customer holding a third of all
rows costs one partial-aggregate record per input partition, not one task
holding its rows.  The snapshot (latest transaction time over all rows, null
customers included) is attached as a scalar subquery: a one-column scan with
a map-side maximum, instead of a join.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import checkpointed
from riskspark.functions.columns import calendar_columns, elapsed_whole_days, nan_to_null, utc_clock
from riskspark.functions.stats import exact_quantiles
from riskspark.sources.tables import REQUIRED_TRANSACTION_COLUMNS, check_transactions

CUSTOMER = "customer_id"
TIME = "transaction_start_time"
AMOUNT = "amount"

CUSTOMER_FEATURE_COLUMNS = ["customer_id", "total_amount", "avg_amount", "std_amount",
                            "transaction_count", "frequency", "recency"]
RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary_total"]

# Weights of the behaviour risk score: 10 * fraud rate + 1 / distinct products
# + |mean hour - 12| / 12, and the quantile at which customers are flagged.
FRAUD_WEIGHT = 10.0
HOUR_CENTRE = 12.0
LABEL_QUANTILE = 0.7
# Decimals to which a score and its threshold are compared where results must repeat exactly.
SCORE_DECIMALS = 9


def parse_instant(value: str | datetime) -> datetime:
    """An ISO instant (``2026-04-01T00:00:00Z``) as an aware UTC datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = value.strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _amount() -> Column:
    return nan_to_null(F.col(AMOUNT).cast("double"))


def customer_rollup(tx: DataFrame, amount_stats: bool = False, behaviour: bool = False,
                    channels: bool = False) -> DataFrame:
    """One aggregate per customer (the null customer included as a group).

    Always: ``_last`` (latest time), ``frequency`` (rows) and ``_sum``
    (sum of non-null amounts).  ``amount_stats`` adds mean, sample deviation
    and non-null count; ``behaviour`` adds fraud and product statistics and the
    mean hour; ``channels`` adds the distinct channel count.  Distinct counts
    expand each row once per distinct aggregate, so only ask for what is used.
    """
    amt = _amount()
    aggs = [F.max(TIME).alias("_last"), F.count(F.lit(1)).alias("frequency"),
            F.sum(amt).alias("_sum")]
    if amount_stats:
        aggs += [F.avg(amt).alias("avg_amount"), F.stddev_samp(amt).alias("_std"),
                 F.count(amt).alias("transaction_count")]
    if behaviour:
        aggs += [F.sum(F.col("fraud_result").cast("bigint")).alias("fraud_count"),
                 F.count_distinct(F.col("product_id")).alias("unique_products"),
                 F.avg(F.hour(utc_clock(tx, TIME)).cast("double")).alias("avg_transaction_hour")]
    if channels:
        aggs.append(F.count_distinct(F.col("channel_id")).alias("unique_channels"))
    return tx.groupBy(CUSTOMER).agg(*aggs)


def snapshot_of(tx: DataFrame, snapshot: str | datetime | None = None) -> Column:
    """The snapshot instant as a column: an explicit instant, or the latest
    transaction time over all rows as a scalar subquery (one pruned column,
    map-side max, no shuffle)."""
    if snapshot is None:
        return tx.select(F.max(TIME)).scalar()
    return F.lit(parse_instant(snapshot))


def with_recency(rollup: DataFrame, tx: DataFrame,
                 snapshot: str | datetime | None = None) -> DataFrame:
    """Attach ``recency`` and drop the null-customer group.

    Without an explicit snapshot it is the latest time over all rows, null
    customers included.  An explicit one does not filter rows, so recency can
    be negative.
    """
    snap = snapshot_of(tx, snapshot)
    return (rollup.where(F.col(CUSTOMER).isNotNull())
            .withColumn("recency", elapsed_whole_days(snap, F.col("_last"))))


def customer_features(tx: DataFrame, snapshot: str | datetime | None = None) -> DataFrame:
    """Amount statistics, counts and recency per customer.

    total_amount is 0 and std_amount 0 where undefined (no amounts, or
    fewer than two); avg_amount stays null without amounts.
    """
    check_transactions(tx)
    base = with_recency(customer_rollup(tx, amount_stats=True), tx, snapshot)
    return base.select(
        CUSTOMER,
        F.coalesce(F.col("_sum"), F.lit(0.0)).alias("total_amount"),
        F.col("avg_amount").cast("double"),
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("std_amount"),
        F.col("transaction_count").cast("bigint"),
        F.col("frequency").cast("bigint"),
        F.col("recency").cast("bigint"),
    )


def rfm_features(tx: DataFrame, snapshot: str | datetime | None = None) -> DataFrame:
    """Recency, frequency and monetary total per customer.  monetary_total is
    the absolute value of the summed amounts, not a sum of absolute values."""
    check_transactions(tx)
    base = with_recency(customer_rollup(tx), tx, snapshot)
    return base.select(CUSTOMER, "recency", F.col("frequency").cast("bigint"),
                       F.abs(F.coalesce(F.col("_sum"), F.lit(0.0))).alias("monetary_total"))


def time_features(tx: DataFrame) -> DataFrame:
    """Calendar features of every transaction (UTC)."""
    require = ("transaction_start_time",)
    check_transactions(tx, require)
    cols = calendar_columns(utc_clock(tx, TIME))
    return tx.select("transaction_id", CUSTOMER, *[c.alias(n) for n, c in cols.items()])


def _score(fraud_rate: Column, unique_products: Column, avg_hour: Column) -> Column:
    defined = (unique_products > 0) & avg_hour.isNotNull()
    score = (F.lit(FRAUD_WEIGHT) * fraud_rate
             + F.lit(1.0) / unique_products.cast("double")
             + F.abs(avg_hour - F.lit(HOUR_CENTRE)) / F.lit(HOUR_CENTRE))
    return F.when(defined, score)


def _behaviour_columns(rollup: DataFrame) -> DataFrame:
    fraud_rate = F.col("fraud_count").cast("double") / F.col("frequency").cast("double")
    return (rollup.withColumn("total_transactions", F.col("frequency").cast("bigint"))
            .withColumn("fraud_count", F.coalesce(F.col("fraud_count"), F.lit(0)).cast("bigint"))
            .withColumn("fraud_rate", fraud_rate)
            .withColumn("risk_score", _score(F.col("fraud_rate"), F.col("unique_products"),
                                             F.col("avg_transaction_hour")))
            .withColumn("no_products", F.col("unique_products") == 0))


_BEHAVIOUR_REQUIRED = ("customer_id", "transaction_start_time", "fraud_result", "product_id")


def behaviour_features(tx: DataFrame) -> DataFrame:
    """Fraud statistics, distinct products and channels and mean hour."""
    check_transactions(tx, _BEHAVIOUR_REQUIRED + ("channel_id",))
    rolled = customer_rollup(tx, behaviour=True, channels=True)
    rolled = _behaviour_columns(rolled.where(F.col(CUSTOMER).isNotNull()))
    return rolled.select(CUSTOMER, "fraud_count", "total_transactions", "fraud_rate",
                         F.col("unique_products").cast("bigint"),
                         F.col("unique_channels").cast("bigint"),
                         F.col("avg_transaction_hour").cast("double"))


def behaviour_score(tx: DataFrame) -> DataFrame:
    """The heuristic behaviour risk score; null where undefined and flagged
    by ``no_products`` when the customer has no product ids."""
    check_transactions(tx, _BEHAVIOUR_REQUIRED)
    rolled = customer_rollup(tx, behaviour=True)
    rolled = _behaviour_columns(rolled.where(F.col(CUSTOMER).isNotNull()))
    return rolled.select(CUSTOMER, "fraud_rate", F.col("unique_products").cast("bigint"),
                         F.col("avg_transaction_hour").cast("double"), "risk_score", "no_products")


def label_from_scores(scored: DataFrame, quantile: float = LABEL_QUANTILE,
                      threshold: float | Column | None = None, decimals: int | None = None) -> DataFrame:
    """Flag customers at or above the exact ``quantile`` of the defined
    scores, and every customer without product ids.  Adds ``threshold``.
    With ``decimals`` both sides are rounded before they are compared, so that the
    order in which a score was summed cannot decide.

    ``scored`` should be materialised (checkpointed) because it is read twice:
    once for the threshold and once for the flags.
    """
    if threshold is None:
        q = exact_quantiles(scored.select("risk_score"), "risk_score", [quantile])
        thr = q.select(F.max("quantile")).scalar()
    else:
        thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    compared = (lambda c: F.col(c)) if decimals is None else (lambda c: F.round(c, decimals))
    flagged = (F.col("no_products")
               | F.coalesce(compared("risk_score") >= compared("threshold"), F.lit(False)))
    return (scored.withColumn("threshold", thr)
            .withColumn("is_high_risk", flagged.cast("int")))


def behaviour_label(tx: DataFrame) -> DataFrame:
    """Proxy high-risk label: score at or above its 0.7 quantile."""
    scored = checkpointed(behaviour_score(tx))
    return label_from_scores(scored).select(CUSTOMER, "risk_score", "is_high_risk")


def label_outcomes(tx: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Test the proxy label on what came after it.

    Customers are labelled on their rows before ``cutoff``; their rows from then on
    only say what happened next: ``later_fraud_customers`` had a fraud, and
    ``lapsed_customers`` never came back.  One row per label, each count also as a
    share of ``customers``.  Rows without customer or time are left out, and so are
    customers first seen after the cutoff.  History and outcome are rolled up in the
    same aggregate, so the transactions are read once.
    """
    check_transactions(tx, _BEHAVIOUR_REQUIRED)
    early = F.col(TIME) < F.lit(parse_instant(cutoff))
    before = lambda value: F.when(early, value)
    rolled = tx.where(F.col(CUSTOMER).isNotNull() & F.col(TIME).isNotNull()).groupBy(CUSTOMER).agg(
        F.count_if(early).alias("frequency"),
        F.sum(before(F.col("fraud_result").cast("bigint"))).alias("fraud_count"),
        F.count_distinct(before(F.col("product_id"))).alias("unique_products"),
        F.avg(before(F.hour(utc_clock(tx, TIME)).cast("double"))).alias("avg_transaction_hour"),
        F.count_if(~early).alias("_later"),
        F.count_if(~early & (F.col("fraud_result") == 1)).alias("_later_frauds"))
    scored = checkpointed(_behaviour_columns(rolled.where("frequency > 0")).select(
        "risk_score", "no_products", "_later", "_later_frauds"))
    counts = label_from_scores(scored, decimals=SCORE_DECIMALS).groupBy("is_high_risk").agg(
        F.count("*").alias("customers"), F.count_if(F.col("_later_frauds") > 0).alias("later_fraud_customers"),
        F.count_if(F.col("_later") == 0).alias("lapsed_customers"))
    return counts.select("is_high_risk", "customers",
                         "later_fraud_customers", (F.col("later_fraud_customers") / F.col("customers")).alias("later_fraud_rate"),
                         "lapsed_customers", (F.col("lapsed_customers") / F.col("customers")).alias("lapsed_rate"))


def label_distribution(labels: DataFrame) -> DataFrame:
    """Count and share (half-to-even, 3 decimals) of customers per label."""
    counts = labels.groupBy("is_high_risk").agg(F.count(F.lit(1)).alias("customers"))
    # At most one row per label value: an unpartitioned window is tiny here.
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(F.col("is_high_risk").cast("int"), F.col("customers").cast("bigint"),
                         F.bround(F.col("customers") / total, 3).alias("share"))


def labelled_dataset(tx: DataFrame, snapshot: str | datetime | None = None,
                     decimals: int | None = None) -> DataFrame:
    """RFM features with the behaviour proxy label, from one aggregation.

    The returned table is checkpointed (it is read for the threshold and for
    the flags), so callers can reuse it without re-reading transactions.
    """
    check_transactions(tx, _BEHAVIOUR_REQUIRED + ("amount",))
    rolled = with_recency(customer_rollup(tx, behaviour=True), tx, snapshot)
    rolled = _behaviour_columns(rolled).select(
        CUSTOMER, "recency", F.col("frequency").cast("bigint"),
        F.abs(F.coalesce(F.col("_sum"), F.lit(0.0))).alias("monetary_total"),
        "risk_score", "no_products")
    rolled = checkpointed(rolled)
    labelled = label_from_scores(rolled, decimals=decimals)
    return labelled.select(CUSTOMER, "recency", "frequency", "monetary_total", "is_high_risk")


# Rows of one customer that one join task should take at most; customers
# with more are split over several tasks (salted) when rows are joined back.
ROWS_PER_SALT = 1_000_000


def transaction_feature_rows(tx: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Each transaction with its calendar fields and its customer's features.

    The customer table is joined back on (customer_id, salt).  A customer
    with more than ``rows_per_salt`` rows (one customer may hold a third of
    all rows) gets ceil(rows / rows_per_salt) salts: its transactions are
    spread over them by a deterministic row hash and its feature row is
    repeated once per salt, so no join task receives more than about
    ``rows_per_salt`` of one customer's rows.  The hot-customer table is
    broadcast; it has at most total rows / ``rows_per_salt`` entries.
    """
    check_transactions(tx, REQUIRED_TRANSACTION_COLUMNS + ("product_category", "channel_id",
                                                          "provider_id"))
    # Read twice (hot customers and join-back): checkpoint once.
    feats = checkpointed(customer_features(tx))
    salts = F.ceil(F.col("frequency") / F.lit(rows_per_salt)).cast("int")
    hot = F.broadcast(feats.where(F.col("frequency") > rows_per_salt)
                      .select(CUSTOMER, salts.alias("_salts")))
    cal = calendar_columns(utc_clock(tx, TIME))
    rows = tx.where(F.col(CUSTOMER).isNotNull()).select(
        "transaction_id", CUSTOMER, cal["transaction_hour"].alias("transaction_hour"),
        cal["transaction_day"].alias("transaction_day"),
        "product_category", "channel_id", "provider_id",
        F.xxhash64("transaction_id", TIME, AMOUNT, "loaded_at" if "loaded_at" in tx.columns
                   else TIME).alias("_h"))
    rows = rows.join(hot, CUSTOMER, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0))
        .otherwise(F.pmod(F.col("_h"), F.col("_salts")).cast("int")))
    replicated = feats.join(hot, CUSTOMER, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
    joined = rows.join(replicated.drop("_salts"), [CUSTOMER, "_salt"], "inner")
    return joined.select("transaction_id", CUSTOMER, "recency", "frequency", "total_amount",
                         "avg_amount", "std_amount", "transaction_count", "transaction_hour",
                         "transaction_day", "product_category", "channel_id", "provider_id")


# Relative standard deviation of the HyperLogLog distinct counts.
APPROX_RSD = 0.01
# Sketch accuracy of the approximate threshold: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def approx_behaviour_features(tx: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """behaviour_features with HyperLogLog distinct counts of products and
    channels: mergeable sketches instead of the row expansion that exact
    distinct aggregates need.  A sketch takes only as much memory as its
    customer's values need, so many customers fit one task."""
    check_transactions(tx, _BEHAVIOUR_REQUIRED + ("channel_id",))
    bits = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    # Sketches pass over empty text, which counts as a value here.
    distinct = lambda name: F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(name)), bits))
    rolled = tx.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.col("fraud_result").cast("bigint")).alias("fraud_count"),
        distinct("product_id").alias("unique_products"),
        distinct("channel_id").alias("unique_channels"),
        F.avg(F.hour(utc_clock(tx, TIME)).cast("double")).alias("avg_transaction_hour"))
    rolled = _behaviour_columns(rolled)
    return rolled.select(CUSTOMER, "fraud_count", "total_transactions", "fraud_rate",
                         F.col("unique_products").cast("bigint"),
                         F.col("unique_channels").cast("bigint"),
                         F.col("avg_transaction_hour").cast("double"))


def approx_behaviour_label(tx: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """behaviour_label with a one-pass sketch for the 0.7 quantile; the
    threshold actually used is reported in every row."""
    scored = checkpointed(behaviour_score(tx))
    thr = scored.select(F.percentile_approx("risk_score", LABEL_QUANTILE, accuracy)).scalar()
    labelled = label_from_scores(scored, threshold=thr)
    return labelled.select(CUSTOMER, "risk_score", "threshold", "is_high_risk")
