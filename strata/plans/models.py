"""Predictive jobs over the gold star: revenue forecast, churn scores, customer segments.

Features are aggregates computed by Spark over the fact; the models are
Spark ML estimators that train on the distributed feature tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.plans.layers import silver_from_source, star_from_source
from strata.session import stage

AS_OF = AS_OF_DEFAULT
CHURN_HORIZON_MONTHS = 6
SEGMENTS = 4
SEED = 42


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def monthly_category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per (category, month) over fact rows with an order date."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy("category", F.trunc("order_date", "month").alias("month"))
            .agg(F.sum(F.col("sales_amount").cast("long")).alias("revenue")))


def linear_trend_forecast(monthly: DataFrame) -> DataFrame:
    """Next month's revenue per category from a least-squares line through its months.

    The fit uses the closed form over the per-category sums (n, sum x, sum y,
    sum xy, sum x squared), so it is one aggregation.  The forecast month is
    the month after the latest month of any category; a category with a
    single month forecasts that month's revenue.
    """
    x = _month_index(F.col("month")).cast("double")
    y = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    sums = monthly.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.max(F.struct(F.col("month"), F.col("revenue"))).alias("last"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    horizon = F.max(F.col("last.month")).over(Window.partitionBy())
    next_month = F.add_months(horizon, 1)
    forecast = intercept + slope * _month_index(next_month).cast("double")
    return sums.select(
        "category",
        next_month.alias("forecast_month"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_sales"),
        slope.alias("trend_per_month"),
        F.col("n").cast("long").alias("history_months"),
        F.col("last.month").alias("last_month"),
        F.col("last.revenue").alias("last_month_sales"),
    )


def category_forecast(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Forecast next month's revenue for every product category."""
    fact = star_from_source(spark, source_dir, as_of).fact_with(("category",))
    return linear_trend_forecast(monthly_category_revenue(fact))


def customer_orders(silver: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (customer, order): order date and revenue, from dated sales lines of known customers.

    Silver lines are used because the star repeats a line for every matching
    dimension row, which would count its revenue more than once.
    """
    known = silver["crm_cust_info"].select(F.col("cst_id").alias("customer_id"))
    lines = silver["crm_sales_details"].where(F.col("sls_order_dt").isNotNull()).withColumnRenamed("sls_cust_id", "customer_id")
    return (lines.join(known, "customer_id", "left_semi")
            .groupBy("customer_id", F.col("sls_ord_num").alias("order_number"))
            .agg(F.min("sls_order_dt").alias("order_date"),
                 F.sum(F.coalesce(F.col("sls_sales"), F.lit(0)).cast("long")).alias("revenue")))


def rfm_features(orders: DataFrame, as_of_date) -> DataFrame:
    """Recency (days since last order), frequency (orders), monetary (revenue) and tenure per customer."""
    return orders.groupBy("customer_id").agg(
        F.datediff(as_of_date, F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").alias("monetary"),
        F.datediff(as_of_date, F.min("order_date")).alias("tenure_days"),
    )


FEATURES = ["recency_days", "frequency", "monetary", "tenure_days"]


def _log_features(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}")
                            for c in FEATURES])


def churn_training_set(orders: DataFrame, horizon_months: int = CHURN_HORIZON_MONTHS) -> tuple[DataFrame, object]:
    """Features as of a cutoff ``horizon_months`` before the last order, labelled 1 when the
    customer ordered nothing between the cutoff and the last order date."""
    last = orders.agg(F.max("order_date")).first()[0]
    cutoff = F.add_months(F.lit(last), -horizon_months)
    before = orders.where(F.col("order_date") <= cutoff)
    after = orders.where(F.col("order_date") > cutoff).select("customer_id").distinct() \
        .withColumn("active_after", F.lit(1))
    feats = rfm_features(before, cutoff)
    labelled = feats.join(after, "customer_id", "left") \
        .withColumn("label", F.when(F.col("active_after").isNull(), 1.0).otherwise(0.0)).drop("active_after")
    return labelled, last


def churn_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def linear_score(model, features: list[str]) -> F.Column:
    """The churn probability of a fitted scaler + logistic-regression pipeline as a column.

    The standardisation and the logistic function are written out from the
    fitted means, deviations, coefficients and intercept (a handful of
    numbers), so scoring runs as plain generated code over the rows.
    """
    scaler, regression = model.stages[1], model.stages[2]
    means, stds = scaler.mean.toArray(), scaler.std.toArray()
    weights, intercept = regression.coefficients.toArray(), float(regression.intercept)
    z = F.lit(intercept)
    for name, mean, std, weight in zip(features, means, stds, weights):
        if std > 0:
            z = z + F.lit(float(weight)) * (F.col(name) - F.lit(float(mean))) / F.lit(float(std))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def churn_scores(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                 horizon_months: int = CHURN_HORIZON_MONTHS) -> DataFrame:
    """Each customer's probability of placing no order in the next ``horizon_months`` months.

    The model learns from history before a cutoff ``horizon_months`` before
    the last order (label: no order after the cutoff), then scores every
    customer on features as of the last order date.  When the history holds
    only one outcome, every customer gets that outcome's rate.
    """
    # One row per (customer, order) is far smaller than the fact; store it once for the passes below.
    orders, _ = stage(customer_orders(silver_from_source(spark, source_dir, as_of)))
    training, last = churn_training_set(orders, horizon_months)
    training, _ = stage(_log_features(training))
    rate = training.agg(F.avg("label")).first()[0]
    current = _log_features(rfm_features(orders, F.lit(last)))
    if rate is None or rate in (0.0, 1.0):
        probability = F.lit(float(rate or 0.0))
    else:
        features = [f"log_{c}" for c in FEATURES]
        probability = linear_score(churn_pipeline().fit(training), features)
    return current.select("customer_id", "recency_days", "frequency", "monetary", "tenure_days",
                          probability.alias("churn_probability"))


def customer_segments(spark: SparkSession, source_dir: str, as_of: str = AS_OF, k: int = SEGMENTS,
                      seed: int = SEED) -> DataFrame:
    """k-means segments of customers by recency, frequency and revenue (log-scaled, standardised)."""
    orders = customer_orders(silver_from_source(spark, source_dir, as_of))
    last = orders.agg(F.max("order_date")).first()[0]
    # k-means passes over the features many times; store the one-row-per-customer table once.
    feats, _ = stage(_log_features(rfm_features(orders, F.lit(last))))
    assembler = VectorAssembler(inputCols=["log_recency_days", "log_frequency", "log_monetary"],
                                outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    return model.transform(feats).select("customer_id", "recency_days", "frequency", "monetary",
                                         F.col("segment").cast("int").alias("segment"))


def customer_lifetime_value(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                            horizon_months: int = 12) -> DataFrame:
    """Expected revenue per customer over the next ``horizon_months`` months.

    The customer's order rate (orders per month of tenure, at least one
    month), times the average order value, times the probability of staying
    active from the churn model, over the horizon.
    """
    scores = churn_scores(spark, source_dir, as_of)
    months = F.greatest(F.col("tenure_days").cast("double") / F.lit(30.4375), F.lit(1.0))
    rate = F.col("frequency").cast("double") / months
    value = F.col("monetary").cast("double") / F.col("frequency").cast("double")
    return scores.select(
        "customer_id",
        rate.alias("orders_per_month"),
        value.alias("avg_order_value"),
        "churn_probability",
        (rate * value * F.lit(float(horizon_months)) * (F.lit(1.0) - F.col("churn_probability")))
        .alias("expected_revenue"),
    )
