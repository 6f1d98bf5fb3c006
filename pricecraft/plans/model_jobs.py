"""Jobs that fit, evaluate and apply the demand models."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.config import DECISION_DATE, MODEL_INPUTS, TRAIN_BEFORE, DecisionDays
from pricecraft.functions.frames import full_frame, series_window
from pricecraft.functions.prices import ceil_non_negative, half_even
from pricecraft.models import linear, pooled, registry
from pricecraft.models.frame import inputs_complete, model_frame, scoring_rows, series_frame, split_frame, training_rows
from pricecraft.operators.price_list import REQUIRED_COLUMNS, normalize_price_list, price_grid
from pricecraft.operators.products import rejected_requests, resolve_requests
from pricecraft.operators.series import pilot_credit_lines, pilot_tender_series, requested_credit_series
from pricecraft.plans import common
from pricecraft.plans.publish import write_model_comparison
from pricecraft.session import ensure_checkpoint_dir, new_work_dir, partitions_for, ship_package
from pricecraft.sources.tables import read_table

PRODUCTION_MODEL = "gbt_weighted"


def frame(spark: SparkSession, data_dir: str, end: dt.date = DECISION_DATE) -> DataFrame:
    """The model frame, checkpointed to the shared folder: every fit and score
    of a job reads it back instead of recomputing the feature pipeline.

    It is hash-partitioned by product over at least every task slot, and over more
    partitions the more sale lines there are: each product's rows (one per day) stay
    together for the per-product steps (levels, windows, per-series fits) without another
    shuffle, the pooled fits use every core, and no task holds a share that grows.
    """
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    f = model_frame(common.pilot_lines(spark, data_dir), read_table(spark, data_dir, "promotions"), end)
    return f.repartition(_partitions(spark, data_dir), "sku").checkpoint(eager=True)


def _partitions(spark: SparkSession, data_dir: str) -> int:
    """Partitions of per-product daily rows, by the number of sale lines behind them."""
    return partitions_for(spark, read_table(spark, data_dir, "pos_records").count())


def _forecast(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    f = frame(spark, data_dir)
    return registry.forecast(training_rows(f), scoring_rows(f), name)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production model (recency-weighted boosted trees) on the scoring fortnight."""
    return _forecast(spark, data_dir, PRODUCTION_MODEL)


def forecast_requested_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of every requested product at its own level: a single product, a model or a brand.

    Requests that cannot be modelled are stored with their reason in the shared folder, and
    the others go on.  One production model is fitted over the series of all requests.
    """
    ensure_checkpoint_dir(spark)
    resolved = resolve_requests(read_table(spark, data_dir, "product_requests"), read_table(spark, data_dir, "products")).checkpoint()
    lines = common.pilot_lines(spark, data_dir)
    rejected_at = new_work_dir(spark, "rejected-requests")
    rejected_requests(resolved, pilot_credit_lines(lines)).write.parquet(rejected_at)
    rejected = spark.read.schema("request_id string, reason string").parquet(rejected_at)
    accepted = resolved.join(rejected, "request_id", "left_anti")
    f = series_frame(requested_credit_series(lines, accepted), read_table(spark, data_dir, "promotions"))
    f = f.repartition(_partitions(spark, data_dir), "sku").checkpoint()
    scored = registry.forecast(training_rows(f), scoring_rows(f), PRODUCTION_MODEL)
    return (
        scored.join(f.select("sku", "ds", "units", "price"), ["sku", "ds"])
        .withColumnRenamed("sku", "request_id")
        .join(accepted.select("request_id", "level").distinct(), "request_id")
        .select("request_id", "level", "ds", "units", "price", "actual", "predicted")
    )


def forecast_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast(spark, data_dir, "gbt")


def forecast_gbt_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast(spark, data_dir, "gbt_default")


def forecast_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _forecast(spark, data_dir, "poisson_glm")
    return out.withColumn("predicted", F.greatest(F.col("predicted"), F.lit(0.0)))


def forecast_log_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _forecast(spark, data_dir, "log_forest")
    return out.withColumn("predicted", F.greatest(F.col("predicted"), F.lit(0.0)))


def forecast_negative_binomial(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast(spark, data_dir, "negative_binomial")


def forecast_sarimax(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast(spark, data_dir, "sarimax")


def forecast_ard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast(spark, data_dir, "ard")


def forecast_bayesian_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast(spark, data_dir, "bayesian_ridge")


def forecast_by_series(spark: SparkSession, data_dir: str, model: str = "least_squares") -> DataFrame:
    """Forecasts of a model chosen by name from the registry (default: per-product least squares)."""
    return _forecast(spark, data_dir, model)


def mean_and_errors(train: DataFrame, blocks: int = 2, mean_model: str = "gbt_mean") -> tuple[pooled.FittedDemandModel, DataFrame]:
    """A model of all training rows, and these rows with ``sq_error``, the squared error of a
    model that has not seen their days.

    The days are cut into ``blocks`` equal spans, and each span is predicted by a model
    fitted on the others, so every row gets an error and none is kept from the final model.
    """
    first, last = train.agg(F.min("ds"), F.max("ds")).first()
    days = (last - first).days + 1
    block = F.floor(F.date_diff("ds", F.lit(first)) * blocks / days)
    sets = [pooled.TrainingSet(F.lit(True)), *[pooled.TrainingSet(block != held) for held in range(blocks)]]
    mean, *others = pooled.fit_sets(train, sets, mean_model, known=F.lit(True))
    scored = reduce(DataFrame.unionByName, [pooled.predict(m, train.where(block == held), mean_model) for held, m in enumerate(others)])
    return mean, scored.withColumn("sq_error", F.pow(F.col("target_4").cast("double") - F.col("predicted"), 2)).drop("predicted")


def uncertainty_scores(train: DataFrame, score: DataFrame) -> DataFrame:
    """Score rows with ``mean``, from a model of all training rows, and ``sigma``, from a
    second model of the squared errors on held-out days."""
    mean_model, errors = mean_and_errors(train)
    spread_model = pooled.fit(errors, "gbt_spread", target="sq_error")
    mean = pooled.predict(mean_model, score, "gbt_mean").withColumnRenamed("predicted", "mean")
    spread = pooled.predict(spread_model, mean, "gbt_spread")
    return spread.withColumn("sigma", F.sqrt(F.greatest(F.col("predicted"), F.lit(0.0)))).drop("predicted")


def uncertainty_forecast(train: DataFrame, score: DataFrame, z: float = 1.96) -> DataFrame:
    scored = uncertainty_scores(train, score)
    return scored.select(
        "sku",
        "ds",
        F.col("target_4").cast("long").alias("actual"),
        F.col("mean").alias("predicted"),
        "sigma",
        (F.col("mean") - z * F.col("sigma")).alias("lower"),
        (F.col("mean") + z * F.col("sigma")).alias("upper"),
    )


def forecast_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frame(spark, data_dir)
    return uncertainty_forecast(training_rows(f), scoring_rows(f))


def _with_cash_target(spark: SparkSession, data_dir: str, f: DataFrame) -> DataFrame:
    cols = ["ds", "sku", "cohort", "credit_units", "cash_units"]
    tenders = pilot_tender_series(common.lines(spark, data_dir, ["pilot"], cols))
    cash = F.col("cash")
    cash_t = tenders.select("sku", "ds", full_frame(F.sum(cash), cash, series_window("sku"), 0, 3).alias("cash_target"))
    return f.join(cash_t, ["sku", "ds"], "left").repartition(_partitions(spark, data_dir), "sku")


def forecast_multi_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and cash four-day demand from the same inputs, rounded, and their total."""
    f = _with_cash_target(spark, data_dir, frame(spark, data_dir))
    credit_train = training_rows(f)
    cash_train = training_rows(f, target="cash_target")
    score = scoring_rows(f)
    credit_model = pooled.fit(credit_train, "gbt_default", "target_4")
    cash_model = pooled.fit(cash_train, "gbt_default", "cash_target")
    scored = pooled.predict(credit_model, score, "gbt_default").withColumnRenamed("predicted", "_credit")
    scored = pooled.predict(cash_model, scored, "gbt_default").withColumnRenamed("predicted", "_cash")
    return scored.select(
        "sku",
        "ds",
        F.col("target_4").cast("long").alias("actual_credit"),
        F.col("cash_target").cast("long").alias("actual_cash"),
        half_even(F.col("_credit")).alias("predicted_credit"),
        half_even(F.col("_cash")).alias("predicted_cash"),
        (half_even(F.col("_credit")) + half_even(F.col("_cash"))).alias("predicted_total"),
    )


ELASTIC_NET_GRID = [
    (alpha, l1, iters) for alpha in (0.1, 0.5, 1.0, 2.0) for l1 in (0.2, 0.5, 0.8) for iters in (1000, 5000)
]


def forecast_elastic_net_search(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Best elastic-net settings by mean R^2 over contiguous folds in day order.

    Rows are read once into per-fold Gram matrices; the 24 candidates are
    scored from those few small matrices.
    """
    train = training_rows(frame(spark, data_dir)).withColumn("y", F.col("target_4").cast("double"))
    grams = linear.fold_grams(train, folds, MODEL_INPUTS, "y").toPandas()
    results = linear.cv_search(grams, ELASTIC_NET_GRID)
    best = max(results, key=lambda r: (r[3], -r[0], -r[1], -r[2]))
    row = [(float(best[0]), float(best[1]), int(best[2]), float(best[3]), len(results))]
    return spark.createDataFrame(row, "alpha double, l1_ratio double, max_iter int, cv_r2 double, candidates int")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the production model's inputs, rank 1 the largest."""
    model = pooled.fit(training_rows(frame(spark, data_dir)), PRODUCTION_MODEL)
    pairs = pooled.feature_importances(model)
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    rows = [(name, float(value), i + 1) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


REQUIRED_INPUTS = ("index_d1", "index_d2", "index_d3")


def select_features(spark: SparkSession, data_dir: str, extra: int = 5) -> DataFrame:
    """Required inputs plus the ``extra`` most important others of a tree fit."""
    model = pooled.fit(training_rows(frame(spark, data_dir)), "gbt_default")
    pairs = [p for p in pooled.feature_importances(model) if p[0] not in REQUIRED_INPUTS]
    top = sorted(pairs, key=lambda p: (-p[1], p[0]))[:extra]
    rows = [(name, True, None) for name in REQUIRED_INPUTS] + [(name, False, i + 1) for i, (name, _) in enumerate(top)]
    return spark.createDataFrame(rows, "feature string, required boolean, rank int")


def backtest_cutoffs(end: dt.date, days: int = 30, calendar: DecisionDays = DecisionDays()) -> list[tuple[dt.date, int]]:
    """Tuesdays and Fridays in the ``days`` days ending ``end``, with their horizon."""
    out = []
    for k in range(days):
        d = end - dt.timedelta(days=days - 1 - k)
        if d.weekday() == 1:
            out.append((d, calendar.tuesday_horizon))
        elif d.weekday() == 4:
            out.append((d, calendar.friday_horizon))
    return out


def refits(
    f: DataFrame, cutoffs: list[tuple[dt.date, int]], model: str, workers: int = 8
) -> list[tuple[pooled.FittedDemandModel, DataFrame]]:
    """For each cutoff, the model fitted on all history before it and its predictions for that day.

    The refits share one pass that prepares their training rows, and run at once from driver
    threads, so one fit's small jobs fill the gaps of another.
    """
    rows = f.where(inputs_complete())
    sets = []
    for cutoff, horizon in cutoffs:
        target = f"target_{horizon}"
        earlier = F.col("ds") < F.lit(cutoff - dt.timedelta(days=1))
        sets.append(pooled.TrainingSet(earlier & F.col(target).isNotNull(), target))
    models = pooled.fit_sets(rows, sets, model, workers=workers)

    def score(fitted: pooled.FittedDemandModel, cutoff: dt.date, horizon: int) -> DataFrame:
        scored = pooled.predict(fitted, rows.where(F.col("ds") == F.lit(cutoff)), model)
        result = scored.select(
            "sku",
            F.lit(cutoff).alias("cutoff"),
            F.lit(horizon).alias("horizon"),
            F.col(f"target_{horizon}").cast("long").alias("actual"),
            "predicted",
        )
        return result.checkpoint(eager=True)

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(zip(models, pool.map(lambda m, c: score(m, *c), models, cutoffs)))


def walk_forward(f: DataFrame, cutoffs: list[tuple[dt.date, int]], model: str = PRODUCTION_MODEL, workers: int = 8) -> DataFrame:
    """Refit on all history before each cutoff and predict the cutoff day.

    ``f`` should be a checkpointed frame.
    """
    return reduce(DataFrame.unionByName, [result for _, result in refits(f, cutoffs, model, workers)])


def walk_forward_backtest(spark: SparkSession, data_dir: str, end: dt.date = dt.date(2024, 7, 24)) -> DataFrame:
    return walk_forward(frame(spark, data_dir), backtest_cutoffs(end))


COMPARED_MODELS = {"demand_forecast": PRODUCTION_MODEL, "forecast_log_forest": "log_forest", "forecast_poisson": "poisson_glm"}
BASELINE = "weekly_repeat"


def compare_on_cutoffs(
    f: DataFrame, cutoffs: list[tuple[dt.date, int]], models: dict[str, str] = COMPARED_MODELS, workers: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Predictions of every model on the same product days, and what the tree models learned.

    Next to the models (shown name -> preset) stands ``weekly_repeat``, which predicts the
    target of seven days earlier.  Only products and cutoffs with complete inputs, a target
    and a target seven days earlier are kept, so that all are judged on the same days.
    Predictions are whole units, at least 0.  Importances are those of each tree model's fit
    at the latest cutoff.
    """
    by_target: dict[int, list[dt.date]] = {}
    for cutoff, horizon in cutoffs:
        by_target.setdefault(horizon, []).append(cutoff)
    week_ago = {f"_ago_{h}": F.lag(f"target_{h}", 7).over(series_window("sku")) for h in by_target}
    days = f.withColumns(week_ago).where(inputs_complete())
    known = [
        days.where(F.col("ds").isin(dates)).select(
            "sku", F.col("ds").alias("cutoff"), F.col(f"target_{h}").cast("long").alias("actual"), F.col(f"_ago_{h}").alias("ago")
        )
        for h, dates in by_target.items()
    ]
    pairs = reduce(DataFrame.unionByName, known).dropna(subset=["actual", "ago"]).checkpoint()

    runs = [(name, *cutoff) for name in models for cutoff in cutoffs]
    fits = [fitted for name in models for fitted in refits(f, cutoffs, models[name], workers)]
    scored = [
        result.select(F.lit(name).alias("model_name"), "sku", "cutoff", "predicted") for (name, *_), (_, result) in zip(runs, fits)
    ]
    scored.append(pairs.select(F.lit(BASELINE).alias("model_name"), "sku", "cutoff", F.col("ago").cast("double").alias("predicted")))
    units = F.greatest(half_even(F.col("predicted")), F.lit(0)).cast("long")
    predictions = reduce(DataFrame.unionByName, scored).join(pairs.drop("ago"), ["sku", "cutoff"])

    latest = max(cutoffs)[0]
    learned = [
        (name, feature, float(value))
        for (name, cutoff, _), (fitted, _) in zip(runs, fits)
        if cutoff == latest and pooled.preset(models[name]).kind != "poisson"
        for feature, value in pooled.feature_importances(fitted)
    ]
    importances = f.sparkSession.createDataFrame(learned, "model_name string, feature string, importance double")
    return predictions.select("model_name", "sku", "cutoff", "actual", units.alias("predicted")), importances


def compare_demand_models(
    spark: SparkSession, data_dir: str, end: dt.date = dt.date(2024, 7, 24), out_dir: str | None = None
) -> DataFrame:
    """Demand models ranked by their error on the decision days of the last month.

    Predictions, metrics per product and importances are stored under ``out_dir`` (default:
    a new folder in the shared checkpoint folder).
    """
    predictions, importances = compare_on_cutoffs(frame(spark, data_dir), backtest_cutoffs(end))
    return write_model_comparison(predictions, importances, out_dir or new_work_dir(spark, "model-comparison"))


def price_scenarios_for(f: DataFrame, grid: DataFrame, decision: dt.date = DECISION_DATE) -> DataFrame:
    """The decision-day row of each product once per candidate price.

    The price inputs of days 1-4 become the candidate as an index against
    the series' first price; all other inputs are the decision day's.
    """
    day = f.where(F.col("ds") == F.lit(decision)).withColumn(
        "_base", F.col("price") * 1000.0 / F.col("credit_index")
    )
    rows = day.join(grid, "sku")
    index = F.col("credit_price") / F.col("_base") * 1000.0
    return rows.withColumns({f"index_d{i}": index for i in range(1, 5)}).drop("_base")


def _scenarios(spark: SparkSession, data_dir: str, f: DataFrame) -> DataFrame:
    """Scenario rows of the price list for the checkpointed frame ``f``.

    There are 100 for each listed product, so the short list is dealt to as many tasks as
    ``f`` has before its options are made; one task would otherwise make and store them all.
    """
    prices = normalize_price_list(read_table(spark, data_dir, "price_list", REQUIRED_COLUMNS))
    grid = price_grid(prices.repartition(f.rdd.getNumPartitions(), "sku"))
    return price_scenarios_for(f, grid.hint("shuffle_hash")).where(inputs_complete())


def price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frame(spark, data_dir)
    out = _scenarios(spark, data_dir, f)
    return out.select("sku", "ds", "option", "credit_price", "cash_price", *MODEL_INPUTS, F.col("units").alias("actual_units"))


def demand_curves(spark: SparkSession, data_dir: str, decision: dt.date = DECISION_DATE, model: str = PRODUCTION_MODEL) -> DataFrame:
    """Demand and revenue for 100 candidate prices per product on the decision day."""
    f = frame(spark, data_dir, decision)
    train = f.where(F.col("ds") < F.lit(decision - dt.timedelta(days=1)))
    train = training_rows(train, before=decision)
    fitted = pooled.fit(train, model)
    scored = pooled.predict(fitted, _scenarios(spark, data_dir, f), model)
    demand = ceil_non_negative(F.col("predicted"))
    return scored.select(
        F.lit(model).alias("model_name"),
        F.lit(decision).alias("decision_date"),
        "sku",
        "option",
        "credit_price",
        "cash_price",
        demand.alias("demand"),
        (F.col("credit_price") * demand).alias("revenue"),
        F.col("units").cast("long").alias("actual_units"),
    )


def curve_bands(spark: SparkSession, data_dir: str, decision: dt.date = DECISION_DATE, z: float = 1.96) -> DataFrame:
    """Lower, central and upper demand and revenue per candidate from the spread model."""
    f = frame(spark, data_dir, decision)
    train = training_rows(f.where(F.col("ds") < F.lit(decision - dt.timedelta(days=1))), before=decision)
    scored = uncertainty_scores(train, _scenarios(spark, data_dir, f))
    mid = F.greatest(F.col("mean"), F.lit(0.0))
    lo = F.greatest(mid - z * F.col("sigma"), F.lit(0.0))
    hi = mid + z * F.col("sigma")
    price = F.col("credit_price")
    return scored.select(
        "sku",
        "option",
        "credit_price",
        lo.alias("demand_lo"),
        mid.alias("demand_mid"),
        hi.alias("demand_hi"),
        (price * lo).alias("revenue_lo"),
        (price * mid).alias("revenue_mid"),
        (price * hi).alias("revenue_hi"),
    )


def model_frame_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs and target with the training / decision-day split of the decision date."""
    out = split_frame(frame(spark, data_dir))
    return out.select("sku", "ds", *MODEL_INPUTS, "target_4", "weight", "split")


def walk_forward_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product SMAPE, directional accuracy and MAE of the walk-forward backtest."""
    from pricecraft.operators.metrics import forecast_metrics

    preds = walk_forward_backtest(spark, data_dir)
    rows = preds.where(F.col("actual").isNotNull()).select(
        "sku", F.col("cutoff").alias("ds"), "actual", F.col("predicted").alias("forecast")
    )
    return forecast_metrics(rows).select("sku", "n", "smape", "mda", "mae")
