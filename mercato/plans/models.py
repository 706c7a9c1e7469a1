"""Predictive jobs trained with Spark MLlib: delivery delays, repurchase propensity,
weekly category demand and missing product categories.

Features are built with DataFrame aggregations at a fixed grain (order, person,
category-week, product); models train on executors with MLlib, so nothing passes
whole through the driver.  Each job keeps a time-based or hashed hold-out so its
quality can be measured, and returns the scored rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import days_between, epoch_micros
from mercato.plans.customers import person_orders
from mercato.plans.silver import silver_from_folder
from mercato.session import scratch_path, stored
from mercato.sources.tables import read_table

SEED = 42


def without_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The fitted model as it is when saved and loaded.  Fresh from training it also holds a summary with
    the session and the training rows, which can't always be sent to tasks."""
    path = scratch_path(spark, "model")
    model.write().save(path)
    return PipelineModel.load(path)


def _held_out(key: str, share: float = 0.2) -> F.Column:
    """A repeatable hold-out flag from a hash of the key."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(SEED)), F.lit(1000)) < F.lit(int(share * 1000))


# -- delivery delay ---------------------------------------------------------------------

def delay_features(silver: DataFrame) -> DataFrame:
    """One row per delivered order with an estimate: label ``late`` and features known
    at purchase time (promised lead time, basket, freight, states, calendar)."""
    orders = (silver.where(F.col("order_delivered_customer_date").isNotNull()
                           & F.col("order_estimated_delivery_date").isNotNull())
              .groupBy("order_id")
              .agg(F.max("delayed_flag").cast("double").alias("late"),
                   F.min("order_purchase_timestamp").alias("purchase"),
                   F.max(days_between("order_purchase_timestamp",
                                      "order_estimated_delivery_date")).alias("lead_days"),
                   F.count("order_item_id").alias("items"),
                   F.count_distinct("seller_id").alias("sellers"),
                   F.coalesce(F.sum("item_price"), F.lit(0.0)).alias("price"),
                   F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
                   F.coalesce(F.min("customer_state"), F.lit("unknown")).alias("customer_state"),
                   F.coalesce(F.min("seller_state"), F.lit("unknown")).alias("seller_state")))
    return orders.withColumns({"dow": F.dayofweek("purchase").cast("double"),
                               "month": F.month("purchase").cast("double")})


def delivery_delay_classifier(silver: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Logistic regression of late delivery, trained on the earlier orders and scored
    on every order; ``split`` marks the later orders held out for evaluation.
    Returns ``(order_id, split, late, probability, predicted)``."""
    data = delay_features(silver).withColumn("_t", epoch_micros("purchase").cast("double"))
    data = stored(data, "delay-features")  # every step of the training reads them again
    cut = data.approxQuantile("_t", [1 - test_share], 0.0001)[0]
    data = data.withColumn("split", F.when(F.col("_t") >= F.lit(cut), "test").otherwise("train"))
    stages = [
        StringIndexer(inputCols=["customer_state", "seller_state"],
                      outputCols=["_cs", "_ss"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_cs", "_ss"], outputCols=["_csv", "_ssv"]),
        VectorAssembler(inputCols=["lead_days", "items", "sellers", "price", "freight", "dow",
                                   "month", "_csv", "_ssv"], outputCol="_raw",
                        handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(labelCol="late", featuresCol="features", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = without_summary(model, data.sparkSession).transform(data)
    out = scored.select("order_id", "split", F.col("late").cast("int").alias("late"),
                        vector_to_array("probability")[1].alias("probability"),
                        F.col("prediction").cast("int").alias("predicted"))
    return out


def held_out_auc(scored: DataFrame, label: str = "late", score: str = "probability") -> float:
    """Area under the ROC curve on the held-out rows."""
    test = scored.where(F.col("split") == "test").select(
        F.col(label).cast("double").alias("label"), F.col(score).alias("score"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(test)


# -- repurchase propensity --------------------------------------------------------------

def _person_features(orders: DataFrame, as_of: F.Column) -> DataFrame:
    """Recency, frequency, monetary value, tenure and ticket per person, from the
    orders placed up to ``as_of`` (a date column of ``orders``)."""
    past = orders.withColumn("_asof", as_of).where(F.col("first_ts").cast("date") <= F.col("_asof"))
    return (past.groupBy("customer_unique_id")
            .agg(F.max("first_ts").alias("_last"), F.min("first_ts").alias("_first"),
                 F.max("_asof").alias("_asof"),
                 F.count(F.lit(1)).cast("double").alias("frequency"),
                 F.sum("value").alias("monetary"))
            .select("customer_unique_id",
                    F.datediff("_asof", F.col("_last").cast("date")).cast("double").alias("recency_days"),
                    "frequency", "monetary",
                    F.datediff("_asof", F.col("_first").cast("date")).cast("double").alias("tenure_days"),
                    (F.col("monetary") / F.col("frequency")).alias("avg_ticket")))


PERSON_FEATURES = ["recency_days", "frequency", "monetary", "tenure_days", "avg_ticket"]


def _repurchase_training(silver: DataFrame, horizon_days: int):
    """(orders with the last purchase day attached, labelled training persons)."""
    orders = stored(person_orders(silver), "person-orders")  # read again by every step of the training
    last_day = orders.agg(F.max(F.col("first_ts").cast("date")).alias("_d"))
    with_days = orders.crossJoin(F.broadcast(last_day))  # one-row constant
    cut = F.date_sub(F.col("_d"), horizon_days)
    buy_day = F.col("first_ts").cast("date")
    future = (with_days.where((buy_day > cut) & (buy_day <= F.col("_d")))
              .select("customer_unique_id").distinct().withColumn("label", F.lit(1.0)))
    train = (_person_features(with_days, cut).join(future, "customer_unique_id", "left")
             .withColumn("label", F.coalesce("label", F.lit(0.0)))
             .withColumn("split", F.when(_held_out("customer_unique_id"), "test")
                         .otherwise("train")))
    return with_days, stored(train, "training-persons")


def _fit_repurchase(train: DataFrame):
    model = Pipeline(stages=[
        VectorAssembler(inputCols=PERSON_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ]).fit(train.where(F.col("split") == "train"))
    return without_summary(model, train.sparkSession)


def customer_repurchase_propensity(silver: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Probability that each person orders again within ``horizon_days``.

    Training examples are persons as they stood ``horizon_days`` before the last
    purchase day, labelled by whether they ordered in the following window; the fitted
    model then scores every person as they stand on the last purchase day.  A hashed
    fifth of the training persons is held out (see :func:`repurchase_holdout`)."""
    with_days, train = _repurchase_training(silver, horizon_days)
    model = _fit_repurchase(train)
    current = _person_features(with_days, F.col("_d"))
    return model.transform(current).select(
        "customer_unique_id", *PERSON_FEATURES,
        vector_to_array("probability")[1].alias("repurchase_probability"))


def repurchase_holdout(silver: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Training persons scored by the propensity model, for evaluation:
    ``(customer_unique_id, split, label, probability)``."""
    _, train = _repurchase_training(silver, horizon_days)
    return _fit_repurchase(train).transform(train).select(
        "customer_unique_id", "split", "label",
        vector_to_array("probability")[1].alias("probability"))


# -- weekly category demand -------------------------------------------------------------

def weekly_category_units(silver: DataFrame) -> DataFrame:
    """Units sold (silver item rows) per category and complete purchase week, with
    weeks without sales filled as 0 from each category's first week on."""
    rows = (silver.where(F.col("product_id").isNotNull())
            .select(F.coalesce("product_category_name", F.lit("unknown")).alias("category"),
                    F.date_trunc("week", "order_purchase_timestamp").cast("date").alias("week")))
    last_day = rows.agg(F.max(F.date_add("week", 6)).alias("_last_week_end"),
                        F.max("week").alias("_last_week"))
    units = rows.groupBy("category", "week").agg(F.count(F.lit(1)).cast("double").alias("units"))
    spans = units.groupBy("category").agg(F.min("week").alias("_first"))
    grid = (spans.crossJoin(F.broadcast(last_day))  # one-row constant
            .select("category", F.explode(F.sequence("_first", "_last_week", F.expr("INTERVAL 7 DAYS")))
                    .alias("week")))
    return (grid.join(units, ["category", "week"], "left")
            .select("category", "week", F.coalesce("units", F.lit(0.0)).alias("units")))


def forecast_weeks(weekly: DataFrame, horizon: int = 8) -> DataFrame:
    """Linear-trend forecast of the next ``horizon`` weeks from each category's whole history,
    never below 0.  Categories with fewer than three weeks keep their mean."""
    week = F.datediff("week", F.lit("1970-01-01").cast("date")) / 7
    trend = weekly.groupBy("category").agg(
        F.max("week").alias("_last"), F.avg("units").alias("_mean"), F.avg(week).alias("_middle"),
        F.when(F.count("*") >= 3, F.regr_slope("units", week)).alias("_slope"))
    ahead = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_n"))
    start = F.date_add("_last", F.col("_n") * 7)
    at = F.datediff(start, F.lit("1970-01-01").cast("date")) / 7
    units = F.col("_mean") + F.coalesce("_slope", F.lit(0.0)) * (at - F.col("_middle"))
    return ahead.select(F.col("category").alias("product_category_name"), start.alias("week_start"),
                        F.greatest(units, F.lit(0.0)).alias("forecast_units"))


def category_demand_forecast(silver: DataFrame, horizon: int = 8) -> DataFrame:
    """Weekly units per category for the ``horizon`` weeks after the last full week."""
    weekly = weekly_category_units(silver)
    last_full = (silver.agg(F.max(F.col("order_purchase_timestamp").cast("date")).alias("_m"))
                 .select(F.date_sub(F.date_trunc("week", F.date_add("_m", 1)).cast("date"), 7)
                         .alias("_w")))
    complete = weekly.join(F.broadcast(last_full), F.col("week") <= F.col("_w")).drop("_w")
    return forecast_weeks(complete, horizon)


def demand_backtest(silver: DataFrame, horizon: int = 8) -> DataFrame:
    """Forecast the last ``horizon`` full weeks from the weeks before them and return
    ``(product_category_name, week_start, forecast_units, actual_units)``."""
    weekly = weekly_category_units(silver)
    last_full = (silver.agg(F.max(F.col("order_purchase_timestamp").cast("date")).alias("_m"))
                 .select(F.date_sub(F.date_trunc("week", F.date_add("_m", 1)).cast("date"), 7)
                         .alias("_w")))
    weekly = weekly.join(F.broadcast(last_full), F.col("week") <= F.col("_w"))
    split = F.date_sub(F.col("_w"), 7 * horizon)
    history = weekly.where(F.col("week") <= split).drop("_w")
    actual = weekly.where(F.col("week") > split).select(
        F.col("category").alias("product_category_name"), F.col("week").alias("week_start"),
        F.col("units").alias("actual_units"))
    return forecast_weeks(history, horizon).join(
        actual, ["product_category_name", "week_start"], "inner")


# -- missing product categories ---------------------------------------------------------

PRODUCT_NUMERIC = ["product_weight_g", "product_length_cm", "product_height_cm",
                   "product_width_cm"]


def product_features(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: its category (NULL when missing), physical measures, average item
    price and freight, and the category most often bought together with it.

    Co-purchases are counted per order and category (an order's category histogram),
    then summed per product, so an order with many products is never expanded into
    product pairs."""
    dims = (products.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.min("product_category_name").alias("category"),
                 *[F.max(c).cast("double").alias(c) for c in PRODUCT_NUMERIC]))
    prices = (items.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.avg("price").alias("avg_price"), F.avg("freight_value").alias("avg_freight")))
    members = (items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
               .select("order_id", "product_id").distinct())
    labelled = dims.where(F.col("category").isNotNull()).select("product_id", "category")
    histogram = (members.join(labelled, "product_id")
                 .groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("_n")))
    own = labelled.withColumnRenamed("category", "_own")
    votes = (members.join(histogram, "order_id").join(own, "product_id", "left")
             .withColumn("_n", F.col("_n") - F.when(F.col("category") == F.col("_own"), 1)
                         .otherwise(0))
             .groupBy("product_id", "category").agg(F.sum("_n").alias("_votes"))
             .where(F.col("_votes") > 0)
             .groupBy("product_id")
             .agg(F.max_by("category", F.struct("_votes", F.col("category"))).alias("copurchase_category")))
    # Trees take a missing measure as its own value below every real one.
    missing = {c: F.coalesce(F.col(c), F.lit(-1.0))
               for c in PRODUCT_NUMERIC + ["avg_price", "avg_freight"]}
    return (dims.join(prices, "product_id", "left").join(votes, "product_id", "left")
            .withColumns(missing)
            .withColumn("copurchase_category",
                        F.coalesce("copurchase_category", F.lit("none"))))


def _category_model(train: DataFrame):
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label"),
        StringIndexer(inputCol="copurchase_category", outputCol="_co", handleInvalid="keep"),
        # As a plain number, by frequency, it needs no bin per category.
        SQLTransformer(statement="SELECT *, _co + 0.0D AS _co_rank FROM __THIS__"),
        VectorAssembler(inputCols=PRODUCT_NUMERIC + ["avg_price", "avg_freight", "_co_rank"],
                        outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30,
                               maxDepth=4, minInstancesPerNode=20, seed=SEED),
    ]).fit(train)


def _predicted(scored: DataFrame, model) -> DataFrame:
    labels = model.stages[0].labels
    mapping = F.array(*[F.lit(x) for x in labels])
    return scored.select("product_id",
                         F.element_at(mapping, F.col("prediction").cast("int") + 1)
                         .alias("predicted_category"),
                         F.array_max(vector_to_array("probability")).alias("probability"))


def product_category_imputation(products: DataFrame, items: DataFrame) -> DataFrame:
    """Predicted category for every product whose category is missing, from a random
    forest trained on the products that have one."""
    feats = product_features(products, items)
    model = _category_model(feats.where(F.col("category").isNotNull()))
    return _predicted(model.transform(feats.where(F.col("category").isNull())), model)


def category_holdout(products: DataFrame, items: DataFrame) -> DataFrame:
    """Held-out labelled products scored by a model trained on the others:
    ``(product_id, category, predicted_category)``."""
    feats = product_features(products, items).where(F.col("category").isNotNull())
    test = _held_out("product_id")
    model = _category_model(feats.where(~test))
    scored = _predicted(model.transform(feats.where(test)), model)
    return scored.join(feats.select("product_id", "category"), "product_id")


def delivery_delay_classifier_at(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_delay_classifier(silver_from_folder(spark, folder))


def customer_repurchase_propensity_at(spark: SparkSession, folder: str) -> DataFrame:
    return customer_repurchase_propensity(silver_from_folder(spark, folder))


def category_demand_forecast_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_demand_forecast(silver_from_folder(spark, folder))


def product_category_imputation_at(spark: SparkSession, folder: str) -> DataFrame:
    return product_category_imputation(read_table(spark, folder, "products"),
                                       read_table(spark, folder, "order_items"))
