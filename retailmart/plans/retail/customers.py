"""Customer analytics: RFM scores, cohorts, account clustering and repeat purchase prediction."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions.money import sum_amount_or_zero
from retailmart.functions.times import calendar_months_between
from retailmart.operators.classification import fit_logistic_regression
from retailmart.operators.graph import group_linked_members
from retailmart.operators.joins import filter_not_null, lookup, union_all
from retailmart.operators.ranking import exact_quantiles
from retailmart.workspace import materialize


def compute_rfm_scores(facts: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Compute each customer's lifetime orders, revenue, and recency, frequency and spend scores.

    If b of n customers have a strictly lower value, the score is 1 + floor(num_buckets * b / n).
    This equals 1 plus the number of exact quantiles the value exceeds, which avoids a global
    ranking of customers.
    """
    customers = materialize(
        filter_not_null(facts, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("orders"),
            sum_amount_or_zero("order_amount").alias("revenue"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_order"),
        "frequency_score": F.col("orders"),
        "spend_score": F.col("revenue"),
    }
    values = customers.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    quantiles = {
        f"step_{bucket}": Fraction(bucket, num_buckets)
        for bucket in range(1, num_buckets)
    }
    cutoffs = exact_quantiles(
        values.groupBy("score", "value").count(), ["score"], "value", quantiles
    )
    cutoffs_by_score = {
        name: score_cutoffs for name, *score_cutoffs in cutoffs.collect()
    }

    def compute_score(name: str) -> Column:
        exceeded = (
            (measures[name] > cutoff).cast("int")
            for cutoff in cutoffs_by_score.get(name, [])
        )
        return sum(exceeded, F.lit(1))

    return customers.withColumns({name: compute_score(name) for name in measures})


def compute_cohort_revenue(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue by signup month cohort and months since signup."""
    cohorts = (
        filter_not_null(customers, "customer_id")
        .groupBy("customer_id")
        .agg(F.trunc(F.min("signup_date"), "month").alias("cohort_month"))
        .filter(F.col("cohort_month").isNotNull())
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        lookup(filter_not_null(facts, "order_date"), cohorts, "customer_id")
        .withColumn(
            "months_since", calendar_months_between("cohort_month", "order_date")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            F.count_distinct("order_id").alias("orders"),
            sum_amount_or_zero("order_amount").alias("revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month", "months_since", "cohort_size", "buyers", "orders", "revenue"
        )
    )


def cluster_accounts_by_email(*customer_tables: DataFrame) -> DataFrame:
    """Cluster accounts linked directly or transitively by any email address they have shared."""
    address = F.when(F.col("email").contains("@"), F.trim(F.lower("email"))).alias(
        "address"
    )
    accounts = union_all(
        table.select("customer_id", address) for table in customer_tables
    )
    clusters = group_linked_members(accounts, "customer_id", "address")
    return clusters.toDF("customer_id", "cluster_id", "cluster_size")


def predict_repeat_purchases(
    orders: DataFrame, as_of_date: date, horizon_days: int = 28
) -> DataFrame:
    """Predict the ``probability`` that each existing customer orders again within the horizon.

    The horizon starts on ``as_of_date``. The model is trained with a cutoff one horizon earlier, so
    its labels are fully observed by then. Orders on or after ``as_of_date`` only populate the
    ``ordered_again`` label, which can be used for evaluation.
    """
    columns = ["customer_id", "order_id", "order_date"]
    valid_orders = materialize(filter_not_null(orders, *columns).select(columns))
    history_start = (
        valid_orders.filter(F.col("order_date") < as_of_date)
        .agg(F.min("order_date"))
        .first()[0]
        or as_of_date
    )

    def build_labeled_features(cutoff_date: date) -> DataFrame:
        age = F.datediff(F.lit(cutoff_date), "order_date")
        past_order_age = F.when(age > 0, age)
        in_horizon = age.between(1 - horizon_days, 0)
        return (
            valid_orders.groupBy("customer_id", "order_id")
            .agg(F.min(past_order_age).alias("age"), F.bool_or(in_horizon).alias("due"))
            .groupBy("customer_id")
            .agg(
                F.count("age").alias("past_orders"),
                F.bool_or("due").alias("ordered_again"),
                F.min("age").alias("days_idle"),
                F.max("age").alias("days_known"),
            )
            .filter(F.col("past_orders") > 0)
            .withColumn("days_open", F.lit((cutoff_date - history_start).days))
        )

    # Use rates rather than counts: the history is one horizon longer at inference than at training.
    features = [
        F.log(F.col("past_orders") / (F.col("days_known") + horizon_days)),
        F.log((F.col("past_orders") + 1) / (F.col("days_open") + horizon_days)),
        F.log1p("days_idle"),
    ]
    training_data = build_labeled_features(as_of_date - timedelta(horizon_days))
    probability = fit_logistic_regression(training_data, features, "ordered_again")
    return build_labeled_features(as_of_date).select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )
