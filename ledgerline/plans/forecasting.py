"""Forecasting jobs: features, split, model training, scoring and backtests.

Trained models are saved as one unit under the shared checkpoint folder,
keyed by the input table's location and version, so scoring jobs over the
same gold reuse one fit instead of refitting.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import hour_start, utc_day
from ledgerline.models import bundle, forecaster
from ledgerline.models.isolation_forest import fit_detector, score_forest
from ledgerline.operators import features as feat
from ledgerline.operators import demand, gold, merge, silver
from ledgerline.plans.landing import ingested_once
from ledgerline.plans.orders import gold_hourly, silver_orders
from ledgerline.session import checkpoint_root, ensure_utc, path_exists, scratch_path
from ledgerline.sources.tables import read_table, table_path

FEATURES = feat.FEATURE_COLUMNS
# Part of the saved-model key: change it whenever training or the saved format changes,
# so models written by older code are never reused.
MODEL_FORMAT = "volume-models/4"


def feature_rows(spark, root) -> DataFrame:
    return feat.hourly_features(gold_hourly(spark, root))


def split_rows(spark, root) -> DataFrame:
    return feat.chronological_split(feature_rows(spark, root))


def run_hourly_features(spark, root):
    return feature_rows(spark, root)


def run_category_hourly_features(spark, root):
    from ledgerline.operators.reports import hourly_metrics_by
    by_cat = hourly_metrics_by(silver_orders(spark, root), ["category_clean"])
    return feat.hourly_features(by_cat, keys=["category_clean"])


def run_chronological_split(spark, root, fraction: float = 0.8):
    return feat.chronological_split(feature_rows(spark, root), fraction).select("hour_start", "position", "split")


def run_regression_metrics(spark, root):
    return feat.regression_metrics(split_rows(spark, root), "total_orders", "lag_1h")


def _train(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def _test(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "test")


def fit_models(split: DataFrame) -> bundle.VolumeModels:
    """Fit forecaster and detector on the train rows of ``split``."""
    train = _train(split).cache()
    model = forecaster.fit_forecaster(train, FEATURES)
    detector = fit_detector(train, FEATURES, key="hour_start")
    return bundle.VolumeModels(model, detector, bundle.feature_schema(split, FEATURES))


def _model_key(spark: SparkSession, root: str) -> str:
    """Identity of the bronze files the models derive from.

    An order-independent fingerprint of every file's path, size and
    modification time (XOR of their hashes, count, newest time), aggregated
    in Spark so only one row reaches the driver however many files there are.
    """
    path = table_path(root, "order_events")
    files = spark.read.format("binaryFile").load(path)
    row = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("x"),
        F.count(F.lit(1)).alias("n"),
        F.max("modificationTime").cast("string").alias("newest")).first()
    parts = [MODEL_FORMAT, path, str(row["x"]), str(row["n"]), str(row["newest"])]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _saved(spark: SparkSession, location: str) -> bool:
    """Whether a complete model unit is stored at ``location`` (its metadata is written last)."""
    return path_exists(spark, f"{location}/meta/_SUCCESS")


def model_location(spark: SparkSession, root: str) -> str:
    """Where the training job over ``root`` saves its model unit."""
    return f"{checkpoint_root(spark)}/models/{_model_key(spark, root)}"


def trained_models(spark: SparkSession, root: str, location: str | None = None) -> bundle.VolumeModels:
    """The models of the training job over ``root``: loaded if saved, else trained and saved."""
    ensure_utc(spark)
    location = location or model_location(spark, root)
    if _saved(spark, location):
        return bundle.load_models(spark, location)
    models = fit_models(split_rows(spark, root))
    bundle.save_models(models, location)
    return bundle.load_models(spark, location)


def run_train_volume_forecaster(spark, root):
    """Test-hour forecasts of the regressor, fitted now on the training hours."""
    split = split_rows(spark, root).cache()
    model = forecaster.fit_forecaster(_train(split), FEATURES)
    return forecaster.predict_volume(model, _test(split)).select(
        "hour_start", "total_orders", "expected_volume")


def run_train_anomaly_detector(spark, root):
    """Scores, threshold and flags of the training hours under a forest fitted on them now."""
    train = _train(split_rows(spark, root)).cache()
    detector = fit_detector(train, FEATURES, key="hour_start")
    return (score_forest(detector, train.select("hour_start", *FEATURES))
            .select("hour_start", "anomaly_score", F.lit(detector.threshold).alias("threshold"), "is_anomaly"))


def train_and_evaluate(spark: SparkSession, root: str, save_to: str | None = None,
                       metrics_location: str | None = None) -> DataFrame:
    """The training job: fit both models, evaluate on test hours, save models, append metrics.

    The model unit goes to ``save_to``, by default the place scoring jobs
    over the same bronze files load it from.

    Fails when gold cannot be read or has no feature rows; it never trains on
    stand-in data.
    """
    ensure_utc(spark)
    split = split_rows(spark, root).cache()
    if split.isEmpty():
        raise ValueError("gold yields no feature rows; refusing to train")
    location = save_to or model_location(spark, root)
    models = fit_models(split)
    bundle.save_models(models, location)
    train, test = _train(split), _test(split)
    mean_label = train.agg(F.avg("total_orders")).first()[0]
    scored_test = forecaster.predict_volume(models.forecaster, test)
    err = F.col("expected_volume") - F.col("total_orders")
    lag_err = F.col("lag_1h") - F.col("total_orders")
    mean_err = F.lit(mean_label) - F.col("total_orders")
    test_metrics = scored_test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(mean_err * mean_err)).alias("mean_baseline_rmse"),
        F.sqrt(F.avg(lag_err * lag_err)).alias("lag_baseline_rmse"))
    flagged = (score_forest(models.detector, train.select("hour_start", *FEATURES))
               .agg(F.count(F.lit(1)).alias("train_rows"),
                    F.try_divide(F.count_if("is_anomaly").cast("double"),
                                 F.count(F.lit(1)).cast("double")).alias("anomaly_ratio")))
    t = test_metrics.first()
    f = flagged.first()
    metrics = spark.createDataFrame(
        [(int(f["train_rows"]), int(t["test_rows"]), t["rmse"], t["mae"], t["mean_baseline_rmse"],
          t["lag_baseline_rmse"], float(f["anomaly_ratio"] or 0.0))],
        "train_rows bigint, test_rows bigint, rmse double, mae double, mean_baseline_rmse double, "
        "lag_baseline_rmse double, anomaly_ratio double")
    metrics_path = metrics_location or f"{checkpoint_root(spark)}/model_metrics"
    (metrics.withColumn("model_location", F.lit(location))
     .withColumn("trained_at", F.current_timestamp())
     .write.mode("append").parquet(metrics_path))
    return metrics


def run_train_volume_models(spark, root):
    return train_and_evaluate(spark, root)


PROMOTIONS = "location string, train_rows bigint, promoted_at timestamp"
EVALUATIONS = "model string, train_rows bigint, test_rows bigint, rmse double, mae double, promoted boolean"


def _last_promotion(spark: SparkSession, registry: str | None):
    """Location and training rows of the models promoted last in ``registry``, or None."""
    if registry is None or not path_exists(spark, f"{registry}/promotions"):
        return None
    return spark.read.schema(PROMOTIONS).json(f"{registry}/promotions").agg(
        F.max_by(F.struct("location", "train_rows"), "promoted_at")).first()[0]


def current_models(spark: SparkSession, root: str, registry: str | None = None) -> bundle.VolumeModels:
    """The models that scoring uses: those promoted last in ``registry``, else those of the training job."""
    promoted = _last_promotion(spark, registry)
    return bundle.load_models(spark, promoted.location) if promoted else trained_models(spark, root)


def promote_volume_model(spark: SparkSession, root: str, rows: DataFrame, registry: str, days: int = 3) -> DataFrame:
    """Fit a new forecaster and let it replace the current one if it is better on the latest ``days`` with ``rows``.

    ``rows`` are feature rows, the newest orders included. The challenger learns
    from all before the first test day. Both models stay stored; a promotion is
    an entry in ``registry``, where :func:`current_models` finds it. Both
    evaluations are appended to ``registry`` and returned. Without feature rows
    before the test days there is nothing to learn from, which is an error.
    """
    checkpoint_root(spark)
    rows = rows.withColumn("day", utc_day("hour_start")).checkpoint()
    first_day = rows.select("day").distinct().orderBy(F.desc("day")).limit(days).agg(F.min("day")).first()[0]
    past, test = rows.filter(F.col("day") < F.lit(first_day)), rows.filter(F.col("day") >= F.lit(first_day))
    known = past.count()
    if not known:
        raise ValueError("no feature rows before the test days; refusing to train")
    champion, promotion = current_models(spark, root, registry), _last_promotion(spark, registry)
    challenger = bundle.VolumeModels(forecaster.fit_forecaster(past, FEATURES), champion.detector,
                                     bundle.feature_schema(rows, FEATURES))
    location = f"{registry}/models/{uuid.uuid4().hex}"
    bundle.save_models(challenger, location)

    error = F.col("expected_volume") - F.col("total_orders")
    old, new = (forecaster.predict_volume(models.forecaster, test).agg(
        F.count("*"), F.sqrt(F.avg(error * error)), F.avg(F.abs(error))).first() for models in (champion, challenger))
    better = new[1] < old[1]
    trained_on = promotion.train_rows if promotion else _train(split_rows(spark, root)).count()
    result = spark.createDataFrame([("champion", trained_on, *old, not better), ("challenger", known, *new, better)],
                                   EVALUATIONS)
    result.withColumn("evaluated_at", F.current_timestamp()).write.mode("append").parquet(f"{registry}/evaluations")
    if better:
        (spark.createDataFrame([(location, known)], "location string, train_rows bigint")
         .withColumn("promoted_at", F.current_timestamp()).write.mode("append").json(f"{registry}/promotions"))
    return result


def run_promote_volume_model(spark, root, registry: str | None = None):
    """Retrain on the stored and the newly landed orders, and promote the new forecaster if it is better."""
    ensure_utc(spark)
    orders = merge.union_bronze(read_table(spark, root, "order_events"), ingested_once(spark, root))
    rows = feat.hourly_features(gold.hourly_order_metrics(silver.clean_orders(orders)))
    return promote_volume_model(spark, root, rows, registry or scratch_path(spark, "volume-registry"))


def scored_features(spark, root, registry: str | None = None) -> DataFrame:
    return current_models(spark, root, registry).score(split_rows(spark, root))


def run_score_volume_anomalies(spark, root, registry: str | None = None):
    return scored_features(spark, root, registry).select("hour_start", "total_orders", "expected_volume",
                                               "anomaly_score", "is_anomaly")


def run_anomaly_ratio(spark, root):
    return (scored_features(spark, root).groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anomaly").alias("flagged"))
            .withColumn("anomaly_ratio", F.coalesce(
                F.try_divide(F.col("flagged").cast("double"), F.col("rows").cast("double")), F.lit(0.0))))


# Alert threshold of the severity label: scores strictly below it are HIGH.
SEVERITY_THRESHOLD = -0.3


def anomaly_severity(scored: DataFrame, threshold: float = SEVERITY_THRESHOLD) -> DataFrame:
    return scored.withColumn("severity", F.when(F.col("anomaly_score") < F.lit(threshold), "HIGH")
                             .otherwise("NORMAL"))


def run_anomaly_severity(spark, root, threshold: float = SEVERITY_THRESHOLD):
    return anomaly_severity(scored_features(spark, root), threshold).select(
        "hour_start", "anomaly_score", "is_anomaly", "severity")


def next_hour_features(gold_rows: DataFrame) -> DataFrame:
    """Features of the hour after the latest gold hour, from the last gold rows.

    Only the last six rows matter to the lags and rolling values, so the
    window runs over them and the new row alone.
    """
    from pyspark.sql import Window
    last = gold_rows.select("hour_start", "total_orders").orderBy(F.col("hour_start").desc()).limit(6)
    nxt = gold_rows.agg((F.max("hour_start") + F.make_dt_interval(hours=F.lit(1))).alias("hour_start")) \
        .select("hour_start", F.lit(None).cast("bigint").alias("total_orders"))
    series = last.unionByName(nxt)
    out = feat.lag_and_rolling_features(feat.calendar_features(series))
    w = Window.orderBy(F.col("hour_start").desc())
    return out.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def run_predict_next_hour(spark, root):
    models = trained_models(spark, root)
    row = next_hour_features(gold_hourly(spark, root))
    return models.score(row).select("hour_start", *FEATURES, "expected_volume", "anomaly_score", "is_anomaly")


def run_reload_model_scores(spark, root):
    """Save the trained unit to a new place, load it in a fresh session and score every feature hour."""
    location = scratch_path(spark, "volume-models")
    bundle.save_models(trained_models(spark, root), location)
    fresh = spark.newSession()
    ensure_utc(fresh)
    models = bundle.load_models(fresh, location)
    rows = feat.chronological_split(feat.hourly_features(
        gold.hourly_order_metrics(silver.clean_orders(read_table(fresh, root, "order_events")))))
    return models.score(rows).select("hour_start", "total_orders", "expected_volume",
                                     "anomaly_score", "is_anomaly")


def _complete(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def run_score_forecast_requests(spark, root):
    """Score each distinct request; requests with a missing feature are not scored."""
    models = trained_models(spark, root)
    requests = read_table(spark, root, "forecast_requests").dropDuplicates(["request_id"])
    scored = models.score(requests)
    valid = _complete(FEATURES)
    return scored.select("request_id", "requested_at", valid.alias("valid"),
                         F.when(valid, F.col("expected_volume")).alias("expected_volume"),
                         F.when(valid, F.col("anomaly_score")).alias("anomaly_score"),
                         F.when(valid, F.col("is_anomaly")).alias("is_anomaly"))


def invalid_forecast_requests(requests: DataFrame, features=FEATURES) -> DataFrame:
    """Requests with a null feature: which features are missing, and how many copies arrived."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in features]))
    return (requests.groupBy("request_id")
            .agg(F.min("requested_at").alias("requested_at"),
                 F.first(missing, ignorenulls=True).alias("missing"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.size("missing") > 0))


def run_invalid_forecast_requests(spark, root):
    return invalid_forecast_requests(read_table(spark, root, "forecast_requests"))


def _fit_concurrently(tasks, max_workers: int = 8):
    """Run independent fits as concurrent Spark jobs; results keep the task order.

    Each fit is a chain of small distributed jobs, so submitting several at
    once keeps the cluster busy instead of waiting on one job at a time.
    """
    from concurrent.futures import ThreadPoolExecutor
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda task: task(), tasks))


def run_category_volume_forecasts(spark, root):
    """One forecaster per clean category, each fitted on that category's train rows only.

    Clean categories form a fixed domain of six values, so the fits are a
    bounded loop of distributed jobs.
    """
    feats = run_category_hourly_features(spark, root)
    split = feat.chronological_split(feats, keys=["category_clean"]).cache()
    categories = [r[0] for r in split.filter(F.col("split") == "train")
                  .select("category_clean").distinct().orderBy("category_clean").collect()]

    def forecast(cat):
        part = split.filter(F.col("category_clean") == cat)
        model = forecaster.fit_forecaster(_train(part), FEATURES)
        return forecaster.predict_volume(model, _test(part)).select(
            "category_clean", "hour_start", "total_orders", "expected_volume")

    preds = _fit_concurrently([lambda c=c: forecast(c) for c in categories])
    if not preds:
        return spark.createDataFrame([], "category_clean string, hour_start timestamp, "
                                         "total_orders bigint, expected_volume double")
    out = preds[0]
    for p in preds[1:]:
        out = out.unionByName(p)
    return out


def backtest_forecasts(rows: DataFrame, days: int = 7) -> DataFrame:
    """Forecasts of the latest ``days`` UTC days holding feature rows, each by a model fitted on all earlier days.

    Adds ``day`` and ``expected_volume``.  A day without earlier rows gives none.
    """
    rows = rows.withColumn("day", utc_day("hour_start")).cache()
    latest = [r[0] for r in rows.select("day").distinct().orderBy(F.col("day").desc()).limit(days + 1).collect()]
    # The earliest day of all has nothing to learn from.
    tested = sorted(latest[:days] if len(latest) > days else latest[:-1])

    def forecast(day):
        model = forecaster.fit_forecaster(rows.filter(F.col("day") < F.lit(day)), FEATURES)
        return forecaster.predict_volume(model, rows.filter(F.col("day") == F.lit(day)))

    out = rows.limit(0).withColumn("expected_volume", F.lit(None).cast("double"))
    for part in _fit_concurrently([lambda d=d: forecast(d) for d in tested]):
        out = out.unionByName(part.select(out.columns))
    return out


def run_volume_backtest(spark, root, days: int = 7):
    """Rolling-origin backtest over the latest days holding feature rows."""
    err = F.col("expected_volume") - F.col("total_orders")
    base = F.col("lag_1h") - F.col("total_orders")
    return (backtest_forecasts(feature_rows(spark, root), days).groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(base * base)).alias("baseline_rmse")))


def run_forecast_residual_report(spark, root, days: int = 7):
    """Every backtested hour with its forecast, actual orders and standardised residual."""
    rows = backtest_forecasts(feature_rows(spark, root), days).withColumn(
        "residual", F.col("total_orders") - F.col("expected_volume"))
    spread = rows.agg(F.avg("residual").alias("mean"), F.stddev_samp("residual").alias("deviation"))
    # One row of two numbers beside at most ``days`` x 24 hours.
    return rows.join(F.broadcast(spread)).select(
        "hour_start", "total_orders", "expected_volume", "residual",
        F.when(F.col("deviation") > 0, (F.col("residual") - F.col("mean")) / F.col("deviation")).alias("residual_z"))


def run_category_anomaly_scores(spark, root):
    """One isolation forest per clean category over its hourly features."""
    feats = run_category_hourly_features(spark, root)
    split = feat.chronological_split(feats, keys=["category_clean"]).cache()
    categories = [r[0] for r in split.select("category_clean").distinct().orderBy("category_clean").collect()]

    def detect(cat):
        part = split.filter(F.col("category_clean") == cat)
        train = _train(part)
        if train.limit(2).count() < 2:
            return None
        detector = fit_detector(train, FEATURES)
        scored = score_forest(detector, part.select("category_clean", "hour_start", "total_orders", "split",
                                                    *FEATURES))
        return scored.select("category_clean", "hour_start", "total_orders", "split", "anomaly_score",
                             F.lit(detector.threshold).alias("threshold"), "is_anomaly")

    parts = [p for p in _fit_concurrently([lambda c=c: detect(c) for c in categories]) if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_category_models(rows: DataFrame, location: str) -> dict[str, bundle.VolumeModels]:
    """A forecaster and a detector for each clean category, fitted on its own feature rows, saved and loaded again.

    A category with fewer than two rows has none. ``rows`` are read several times, so they should be stored.
    """
    spark = rows.sparkSession
    sizes = rows.groupBy("category_clean").count().filter("count > 1 and category_clean is not null")
    categories = sorted(r.category_clean for r in sizes.collect())

    def fit(category):
        own = rows.filter(F.col("category_clean") == category)
        return bundle.VolumeModels(forecaster.fit_forecaster(own, FEATURES), fit_detector(own, FEATURES),
                                   bundle.feature_schema(rows, FEATURES))

    models = {}
    for i, fitted in enumerate(_fit_concurrently([lambda c=c: fit(c) for c in categories])):
        models[categories[i]] = bundle.load_models(spark, bundle.save_models(fitted, f"{location}/{i}"))
    return models


def product_hours(spark, root):
    """Orders of each product in every UTC hour with any, stored once."""
    checkpoint_root(spark)
    timed = silver_orders(spark, root).filter("event_timestamp is not null and product_id is not null")
    return (timed.groupBy("product_id", hour_start("event_timestamp").alias("hour_start"))
            .agg(F.count("*").alias("orders")).checkpoint())


def run_product_demand_forecasts(spark, root):
    """Every product's orders expected in the hour after the last one in bronze."""
    return demand.next_hour_by_series(product_hours(spark, root), "product_id")
