"""Sales models: customer clustering, repeat purchase probability and sales forecasting.

Sales are aggregated to one row per buyer, or per category and month, before any model is fitted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    exp,
    get,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from lakeward.functions.dates import (
    days_since,
    month_index,
    month_start,
    timestamp_literal,
)
from lakeward.functions.numbers import array_median, sum_money, safe_divide
from lakeward.operators.relational import aggregate, aggregate_non_null_keys
from lakeward.workspace import checkpoint_and_measure

# Days added to a buyer's active period, so a single purchase doesn't imply a daily purchase rate.
_PACE_SMOOTHING_DAYS = 90
# Cap on missed purchases. Higher values add no signal and would let outlier accounts skew the fit.
_LAPSE_CAP = 20


def customer_clusters(
    buyer_totals: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster buyers who have a dated purchase using k-means on recency, frequency and spend.

    Frequency and spend are log-transformed so that a few outlier accounts don't dominate the
    clusters. All three features are then standardised. Clusters are numbered from 0, the most
    recently active first.
    """
    spend = greatest(col("total_spend").cast("double"), lit(0.0))
    measures = array("recency_days", log1p("transaction_count"), log1p(spend))
    buyers, metrics = checkpoint_and_measure(
        buyer_totals.withColumnRenamed("days_since_last_purchase", "recency_days")
        .select("customer_id", "recency_days", "transaction_count", "total_spend")
        .filter(isnotnull("recency_days")),
        buyers=count("*"),
    )
    if metrics["buyers"] < 2:
        return buyers.withColumn("cluster_id", lit(0))

    vectors = buyers.withColumn("measures", array_to_vector(measures))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    model = KMeans(k=num_clusters, seed=seed, maxIter=40, tol=0.01).fit(scaled)
    recencies = [centroid[0] for centroid in model.clusterCenters()]
    recency_ranks = lit(np.argsort(np.argsort(recencies)).tolist())
    cluster_id = get(recency_ranks, "prediction").alias("cluster_id")
    return model.transform(scaled).select(*buyers.columns, cluster_id)


def repeat_purchase_model(
    transactions: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=90)
) -> DataFrame:
    """Predict each buyer's ``probability`` of purchasing within ``horizon`` after ``cutoff``.

    A logistic regression is trained on features as of one horizon earlier, whose labels are known
    by the cutoff. No data from the cutoff onward leaks into the predictions. The actual outcome is
    returned as ``bought_again``.
    """
    history = transactions.filter(_transaction_date() < timestamp_literal(cutoff))
    probability = _fit_repeat_probability(
        _build_buyer_features(history, cutoff - horizon, horizon)
    )
    return _build_buyer_features(transactions, cutoff, horizon).select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )


def category_sales_forecast(
    monthly_sales: DataFrame, month: datetime, lookback_months: int = 3
) -> DataFrame:
    """Forecast each category's sales for ``month`` from earlier months only, alongside actuals.

    The baseline is the median daily rate over the last ``lookback_months`` months, which is robust
    to a single peak month. Given enough history, it is scaled by a seasonal factor: the ratio of
    the same month's rate a year earlier to that month's own baseline.
    """
    target = timestamp_literal(month)
    start = month_start(col("month_year"))
    age, sales = col("age"), col("total_sales")
    monthly_rates = monthly_sales.withColumns(
        {
            "age": month_index(target) - month_index(start),
            "daily_rate": safe_divide(sales, _days_in_month(start)),
        }
    )
    categories = aggregate(
        monthly_rates,
        ["product_category"],
        history_months=count_if(age > 0).cast("int"),
        previous_sales=sum_money(when(age == 1, sales)),
        actual_sales=sum_money(when(age == 0, sales)),
        oldest=F.max(age),
        rates=map_from_entries(collect_list(when(age > 0, struct(age, "daily_rate")))),
    ).filter(col("history_months") > 0)

    last_year_baseline = _median_rate(13, lookback_months)
    has_seasonal_history = (col("oldest") >= 12 + lookback_months) & (
        last_year_baseline > 0
    )
    seasonal_factor = when(
        has_seasonal_history, _rate_at(lit(12)) / last_year_baseline
    ).otherwise(1.0)
    forecast = (
        _median_rate(1, lookback_months) * seasonal_factor * _days_in_month(target)
    )
    return categories.withColumn("forecast_sales", forecast).drop("oldest", "rates")


def _transaction_date() -> Column:
    return col("transaction_date")


def _build_buyer_features(
    transactions: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Build each buyer's ``features`` before ``as_of`` and label over the following ``horizon``.

    A month of inactivity is a weak signal for an occasional buyer but a strong one for a daily
    buyer. The features are therefore recency, log purchase rate and purchases missed at that rate.
    """
    is_before = _transaction_date() < timestamp_literal(as_of)
    recency_days = days_since(F.max(when(is_before, _transaction_date())), as_of)
    active_days = days_since(F.min(_transaction_date()), as_of) - recency_days
    purchase_rate = count_if(is_before) / (active_days + _PACE_SMOOTHING_DAYS)
    missed_purchases = least(recency_days * purchase_rate, lit(_LAPSE_CAP))
    return aggregate_non_null_keys(
        transactions.filter(_transaction_date() < timestamp_literal(as_of + horizon)),
        ["customer_id"],
        recency_days=recency_days,
        bought_again=bool_or(~is_before),
        features=array(recency_days, log(purchase_rate), missed_purchases),
    ).filter(isnotnull("recency_days"))


def _fit_repeat_probability(training_data: DataFrame) -> Column:
    """Fit a model of ``bought_again`` and return its probability expression over ``features``."""
    training_data, metrics = checkpoint_and_measure(
        training_data.select(
            col("bought_again").cast("double").alias("label"), "features"
        ),
        buyers=count("*"),
        returned=count_if(col("label") == 1),
    )
    if not 0 < metrics["returned"] < metrics["buyers"]:
        # A classifier needs examples of both classes; fall back to the Laplace-smoothed base rate.
        return lit((metrics["returned"] + 1) / (metrics["buyers"] + 2))
    estimator = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    terms = [get("features", i) * float(w) for i, w in enumerate(model.coefficients)]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _days_in_month(timestamp: Column) -> Column:
    return dayofmonth(last_day(timestamp))


def _rate_at(age: Column) -> Column:
    """Return the daily rate ``age`` months ago, or 0 if there were no sales or net refunds."""
    return greatest(try_element_at("rates", age), lit(0.0))


def _median_rate(first_age: int, num_months: int) -> Column:
    """Return the median daily rate over ``num_months`` months, going back from ``first_age``.

    The window is truncated at the month of the first sale.
    """
    last_age = greatest(
        least(lit(first_age + num_months - 1), "oldest"), lit(first_age)
    )
    return array_median(transform(sequence(lit(first_age), last_age), _rate_at))
