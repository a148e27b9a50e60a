"""Risk scores learned from billing history with Spark ML.

Features are built with joins and aggregates per customer (combined map-side,
so the reseller account costs one row per input split), assembled into vectors
and fed to a logistic regression trained with Spark's distributed optimiser.
Scoring is a plain transform, so both training and scoring scale with the
cluster. Models are refit on every run from the current tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import bill_is_open, bill_is_paid, literal, to_datetime


def _num(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _pipeline(features: list[str], label: str) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol=label, maxIter=25, regParam=0.01),
    ])


def _score(train: DataFrame, rows: DataFrame, features: list[str], name: str) -> DataFrame:
    """Adds `name`, the probability of label 1 learned from `train`; its plain share where there is one class or none."""
    share = train.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return rows.withColumn(name, F.lit(0.5 if share is None else share))
    scored = _pipeline(features, "label").fit(train).transform(rows)
    return scored.withColumn(name, vector_to_array("probability")[1])


# ---------------------------------------------------------------- late payment

HOT_CUSTOMERS = 1000  # a customer with more than this fraction of all bills has them dealt over several parts
HOT_SHARES = 64
MIN_HOT_BILLS = 1000

LATE_FEATURES = [
    "amount", "due_lag", "reminders", "due_month",
    "cust_paid", "cust_late_rate", "cust_avg_delay", "cust_open", "active",
]


def with_posted_dates(bills: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bills with the day of their first ledger entry as payment date where they have none of their own."""
    posted = ledger.where("bill_id is not null").groupBy(F.col("bill_id").alias("id")).agg(
        F.min(F.coalesce("payment_date", "date")).alias("_posted")
    )
    return bills.join(posted, "id", "left").withColumn("payment_date", F.coalesce("payment_date", "_posted")).drop("_posted")


def bill_features(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Per bill: its own figures plus its customer's payment history (leave-one-out for the bill itself).

    The bills of a customer who has very many meet copies of the history in
    HOT_SHARES parts, and bills without a customer are spread the same way.
    """
    paid = bill_is_paid("status") & F.col("payment_date").isNotNull() & F.col("due_date").isNotNull()
    delay = F.datediff(F.to_date("payment_date"), F.col("due_date"))
    late = F.when(paid, (delay > 0).cast("int"))
    b = bills.select(
        F.col("id").alias("bill_id"), "customer_id", "status", "amount", "due_date", "created_at",
        "reminder_count", late.alias("late"), F.when(paid, delay).alias("delay"),
    )
    active = customers.groupBy(F.col("id").alias("customer_id")).agg(F.max(F.col("status") == "ACTIVE").alias("_active"))
    history = b.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_bills"),
        F.count("late").alias("_n"),
        F.sum("late").alias("_late"),
        F.sum("delay").alias("_delay"),
        F.count_if(bill_is_open("status")).alias("cust_open"),
    ).join(active, "customer_id", "left").checkpoint()
    # Fewer than HOT_CUSTOMERS customers can hold more than that share of all bills, so the list is safe to broadcast.
    least = F.greatest(history.agg(F.sum("_bills")).scalar() / HOT_CUSTOMERS, F.lit(MIN_HOT_BILLS))
    hot = F.broadcast(history.where(F.col("_bills") > least).select("customer_id", F.lit(True).alias("_hot")))
    shares = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(HOT_SHARES - 1))).otherwise(F.array(F.lit(0)))
    per_share = history.join(hot, "customer_id", "left").withColumn("_share", F.explode(shares)).drop("_hot", "_bills")
    spread = F.col("_hot") | F.col("customer_id").isNull()
    share = F.when(spread, F.pmod(F.hash("bill_id"), F.lit(HOT_SHARES))).otherwise(0)
    j = b.join(hot, "customer_id", "left").withColumn("_share", share).join(per_share, ["customer_id", "_share"], "left")
    own = F.col("late").isNotNull().cast("int")
    n_other = F.col("_n") - own
    return j.select(
        "bill_id", "customer_id", "status", "due_date", "late",
        _num("amount").alias("amount"),
        _num(F.datediff("due_date", F.to_date("created_at"))).alias("due_lag"),
        _num("reminder_count").alias("reminders"),
        _num(F.month("due_date")).alias("due_month"),
        _num(n_other).alias("cust_paid"),
        _num(F.try_divide(F.col("_late") - F.coalesce("late", F.lit(0)), n_other)).alias("cust_late_rate"),
        _num(F.try_divide(F.col("_delay") - F.coalesce("delay", F.lit(0)), n_other)).alias("cust_avg_delay"),
        _num("cust_open").alias("cust_open"),
        _num(F.coalesce("_active", F.lit(False)).cast("int")).alias("active"),
    )


def late_payment_model(features: DataFrame):
    """Fits the late-payment model on paid bills (label: paid after the due date)."""
    train = features.where(F.col("late").isNotNull()).withColumn("label", F.col("late").cast("double"))
    return _pipeline(LATE_FEATURES, "label").fit(train)


def late_payment_risk(bills: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """For each open bill: the probability that it is paid after its due date.

    Open bills past their due date are late for certain, and the model learns from
    them too. A bill without a due date is scored from its other figures.
    """
    # Checkpointed: training and scoring both read the features, and lineage stays short.
    features = bill_features(bills, customers).checkpoint()
    today = literal(to_datetime(as_of).date())
    overdue = bill_is_open("status") & F.coalesce(F.col("due_date") < today, F.lit(False))
    train = features.withColumn("label", F.when(overdue, 1.0).otherwise(F.col("late").cast("double"))).where("label is not null")
    scored = _score(train, features.where(bill_is_open("status")), LATE_FEATURES, "_p")
    return scored.select(
        "bill_id", "customer_id", "due_date",
        F.datediff(today, "due_date").alias("days_past_due"),
        F.when(overdue, 1.0).otherwise(F.col("_p")).alias("p_late"),
    )


# ---------------------------------------------------------------- churn

CHURN_FEATURES = [
    "monthly_amount", "open_share", "late_rate", "avg_delay", "postings_per_bill",
]


def customer_features(customers: DataFrame, bills: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Per customer: amount and payment behaviour over the bills due before as_of.

    Only rates: customers are no longer billed once they leave, so counts and the
    time since the last bill would tell the status itself.
    """
    bills = bills.where(F.col("due_date") < literal(to_datetime(as_of).date()))
    paid = bill_is_paid("status")
    late = paid & (F.to_date("payment_date") > F.col("due_date"))
    per_customer = bills.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.count_if(~paid).alias("open_bills"),
        F.avg(F.when(paid, F.datediff(F.to_date("payment_date"), F.col("due_date")))).alias("avg_delay"),
        F.try_divide(F.count_if(late), F.count_if(paid)).alias("late_rate"),
    )
    bill_owner = bills.select(F.col("id").alias("bill_id"), "customer_id")
    postings = (
        ledger.where(F.col("bill_id").isNotNull())
        .select("id", "bill_id")
        .dropDuplicates(["id"])
        .groupBy("bill_id").agg(F.count(F.lit(1)).alias("_p"))
        .join(bill_owner, "bill_id")
        .groupBy("customer_id").agg(F.sum("_p").alias("ledger_payments"))
    )
    c = customers.select(F.col("id").alias("customer_id"), "status", "monthly_amount")
    j = c.join(per_customer, "customer_id", "left").join(postings, "customer_id", "left")
    return j.select(
        "customer_id", "status",
        _num("monthly_amount").alias("monthly_amount"),
        _num(F.try_divide("open_bills", "bills")).alias("open_share"),
        _num("late_rate").alias("late_rate"),
        _num("avg_delay").alias("avg_delay"),
        _num(F.try_divide("ledger_payments", "bills")).alias("postings_per_bill"),
    )


def churn_risk(customers: DataFrame, bills: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """For each customer whose status is exactly ACTIVE: the probability of becoming inactive or suspended.

    Trained on every customer whose status, ignoring case and spaces, is
    ACTIVE (label 0), INACTIVE or SUSPENDED (label 1).
    """
    features = customer_features(customers, bills, ledger, as_of).checkpoint()
    norm = F.upper(F.trim("status"))
    train = features.where(norm.isin("ACTIVE", "INACTIVE", "SUSPENDED")).withColumn(
        "label", (norm != "ACTIVE").cast("double")
    )
    return _score(train, features.where(F.col("status") == "ACTIVE"), CHURN_FEATURES, "p_churn").select(
        "customer_id", "p_churn"
    )
