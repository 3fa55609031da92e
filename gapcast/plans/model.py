"""Gap-model jobs: label coding, split, training, evaluation, scoring and backtests.

Training writes every artefact below the checkpoint root: the split rows (a
lineage cut, so a lost executor never recomputes the feature table), the
saved model (forest, feature order and label dictionary together),
the scored hold-out rows, the confusion matrix, the class report and the
summary.  Within one Spark application a trained run is reused by the jobs
that report on it, so the forest is fitted once per data folder and scope.
"""

from __future__ import annotations

import logging
from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import and_

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapcast.functions.columns import FLAT, GAP_DOWN, GAP_UP
from gapcast.ml import forest, metrics
from gapcast.ml.split import stratified_split
from gapcast.operators.drift import monthly_drift
from gapcast.operators.features import MODEL_FEATURES
from gapcast.plans.features import (
    feature_panel,
    latest_features,
    latest_features_by_list,
    watchlist_features,
)
from gapcast.session import work_dir
from gapcast.sources.csv_files import read_csv_table, write_csv_table
from gapcast.sources.tables import DERIVATIVES, EQUITY, WATCHLISTS, has_table, market_version

log = logging.getLogger(__name__)

LABEL = "GAP_LABEL"
ROW_KEYS = ["SYMBOL", "DATE"]
FIT_ORDER = [*ROW_KEYS, *MODEL_FEATURES]

# Rows of a symbol in persistence order; NEXT_OPEN and GAP_LABEL only break
# ties between repeated bars, so the forecast does not depend on row order.
PERSISTENCE_ORDER = ["DATE", "OPEN", "HIGH", "LOW", "CLOSE", "TOTTRDQTY", "NEXT_OPEN", "GAP_LABEL"]

REPORT_LABELS = [GAP_UP, GAP_DOWN, FLAT]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("DATE", T.DateType()),
        T.StructField("SYMBOL", T.StringType()),
        T.StructField("GAP_LABEL", T.StringType()),
        T.StructField("PROB_GAP_UP", T.DoubleType()),
        T.StructField("PROB_GAP_DOWN", T.DoubleType()),
        T.StructField("PROB_FLAT", T.DoubleType()),
        T.StructField("position", T.IntegerType()),
    ]
)

# Trained runs of this application, by folder, scope and version of the landed data.
_RUNS: dict[tuple, dict] = {}


def persist_rows(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back."""
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_codes(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Distinct labels with their 0-based code in ascending label order (a handful of rows)."""
    labels = rows.select(F.col(label).alias("label")).where(F.col("label").isNotNull()).distinct()
    return labels.select(
        (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("code"), "label"
    )


def split_rows(rows: DataFrame) -> DataFrame:
    return stratified_split(rows, LABEL, keys=ROW_KEYS, tie_break=MODEL_FEATURES)


def train_and_evaluate(spark: SparkSession, rows: DataFrame, name: str) -> dict:
    """Split, fit, score the hold-out and write the reports; return the run's artefacts."""
    out = work_dir(spark, name)
    # The split reads its rows more than once, so they are computed beforehand.
    split = split_rows(persist_rows(spark, rows, f"{name}_rows"))
    split.write.mode("overwrite").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    model = forest.fit_forest(split.where(~F.col("is_test")), MODEL_FEATURES, LABEL, FIT_ORDER)
    forest.save_model(model, f"{out}/model")
    labels = forest.model_labels(model)
    scored = forest.score(model, split.where(F.col("is_test")).drop("is_test"))
    scored.write.mode("overwrite").parquet(f"{out}/holdout")
    holdout = spark.read.parquet(f"{out}/holdout")
    confusion = metrics.confusion_matrix(holdout, LABEL, "pred_label", labels=labels)
    confusion.write.mode("overwrite").parquet(f"{out}/confusion")
    confusion = spark.read.parquet(f"{out}/confusion")
    report = metrics.class_report(confusion)
    report.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    metrics.report_summary(report, confusion).write.mode("overwrite").parquet(f"{out}/summary")
    return {"dir": out, "model": model, "model_path": f"{out}/model", "labels": labels}


def trained_run(spark: SparkSession, folder: str, scope: str = "watchlist") -> dict:
    """The run of ``scope`` ('watchlist' or 'market') for ``folder``, trained on first use."""
    key = (spark.sparkContext.applicationId, folder, scope, market_version(spark, folder))
    if key not in _RUNS:
        rows = watchlist_features(spark, folder) if scope == "watchlist" else feature_panel(spark, folder)
        _RUNS[key] = train_and_evaluate(spark, rows, f"gap_model_{scope}")
    return _RUNS[key]


def _read(spark: SparkSession, run: dict, part: str) -> DataFrame:
    return spark.read.parquet(f"{run['dir']}/{part}")


# --- jobs over the labelled training rows -------------------------------------------------


def label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The gap model's class codes: each label of the training set and its code."""
    return label_codes(watchlist_features(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: the nine features as one ordered array and the label code."""
    rows = watchlist_features(spark, folder)
    codes = label_codes(rows).withColumnRenamed("label", LABEL)
    return rows.join(F.broadcast(codes), LABEL).select(
        "SYMBOL",
        "DATE",
        F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("features"),
        F.col("code").alias("label"),
    )


def stratified_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """The training rows with ``is_test`` marking an exact 20 % stratified hold-out."""
    return split_rows(watchlist_features(spark, folder)).select("SYMBOL", "DATE", LABEL, "is_test")


def gap_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save the gap model; the hold-out class report."""
    return _read(spark, trained_run(spark, folder), "report")


def holdout_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the trained gap model on its hold-out rows."""
    return _read(spark, trained_run(spark, folder), "confusion")


def holdout_report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and macro and weighted means of the gap model on its hold-out."""
    return _read(spark, trained_run(spark, folder), "summary")


def market_wide_gap_model(spark: SparkSession, folder: str) -> DataFrame:
    """The gap model trained and evaluated on the market-wide panel; its class report."""
    return _read(spark, trained_run(spark, folder, "market"), "report")


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows in ten confidence bands: rows, mean confidence and hit rate."""
    holdout = _read(spark, trained_run(spark, folder), "holdout")
    confidence = F.array_max("probs")
    return (
        holdout.select(
            confidence.alias("confidence"),
            (F.col("pred_label") == F.col(LABEL)).alias("hit"),
        )
        .withColumn("band", F.least(F.lit(9), F.floor(F.col("confidence") * 10)).cast("int"))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("confidence").alias("mean_confidence"),
            F.avg(F.col("hit").cast("double")).alias("hit_rate"),
        )
    )


# --- persistence baseline ----------------------------------------------------------------


def persistence_forecast(rows: DataFrame) -> DataFrame:
    """Rows with ``predicted`` = the symbol's previous label; first rows left out."""
    w = Window.partitionBy("SYMBOL").orderBy(*PERSISTENCE_ORDER)
    return (
        rows.select(F.col(LABEL).alias("actual"), F.lag(LABEL).over(w).alias("predicted"))
        .where(F.col("predicted").isNotNull())
    )


def baseline_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the persistence forecast over the training rows."""
    return metrics.confusion_matrix(persistence_forecast(watchlist_features(spark, folder)))


def baseline_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, f1 and support of the persistence forecast."""
    return metrics.class_report(baseline_confusion_matrix(spark, folder))


def baseline_report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and macro and weighted means of the persistence forecast."""
    confusion = baseline_confusion_matrix(spark, folder)
    return metrics.report_summary(metrics.class_report(confusion), confusion)


# --- scoring and reports -----------------------------------------------------------------


def ranked_rows(model: forest.ForestModel, rows: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Score ``rows``; features, probabilities by the model's labels, predicted label and rank.

    ``position`` is the 0-based rank within DATE (and the ``within`` columns,
    which lead the output) by PROB_GAP_UP descending, then SYMBOL and the nine
    features, so equal rows are interchangeable.
    """
    within = list(within or [])
    labels = forest.model_labels(model)
    scored = forest.score(model, rows.select(*within, *ROW_KEYS, *MODEL_FEATURES))
    probs = forest.probability_columns(labels, REPORT_LABELS)
    report = scored.select(
        *within, *ROW_KEYS, *MODEL_FEATURES, F.col("pred_label").alias(LABEL), *probs
    )
    w = Window.partitionBy(*within, "DATE").orderBy(
        F.desc("PROB_GAP_UP"), "SYMBOL", *MODEL_FEATURES
    )
    return report.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def ranked_report(model: forest.ForestModel, rows: DataFrame, within: list[str] | None = None) -> DataFrame:
    """``ranked_rows`` with the columns of the forecast report."""
    return ranked_rows(model, rows, within).select(*(within or []), *REPORT_SCHEMA.fieldNames())


def gap_forecast_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rank the newest session's watchlisted symbols by their probability of opening higher.

    The report is exported as CSV with a header in rank order to ``out``
    (default: a fresh folder below the checkpoint root) and read back.  With
    no rows to score, or without the tables they come from, it warns, scores
    nothing and writes nothing.
    """
    is_there = all(has_table(spark, folder, t) for t in (EQUITY, DERIVATIVES, WATCHLISTS))
    rows = latest_features(spark, folder) if is_there else None
    if rows is None or rows.isEmpty():
        log.warning("no feature rows of the newest session to score; no report written")
        return spark.createDataFrame([], REPORT_SCHEMA)
    model = forest.load_model(trained_run(spark, folder)["model_path"])
    out = out or work_dir(spark, "gap_forecast_report")
    report = ranked_report(model, rows).orderBy("DATE", "position")
    write_csv_table(report, out)
    return read_csv_table(spark, out, REPORT_SCHEMA)


def gap_forecast_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast report of every named watchlist: each list's newest session scored
    with the saved gap model and ranked within the list."""
    model = forest.load_model(trained_run(spark, folder)["model_path"])
    return ranked_report(model, latest_features_by_list(spark, folder), within=["list_name"])


def gap_forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every training row scored with the saved gap model and ranked within its session."""
    model = forest.load_model(trained_run(spark, folder)["model_path"])
    return ranked_report(model, watchlist_features(spark, folder))


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save the trained model to a new path, load it, and check it scores identically."""
    run = trained_run(spark, folder)
    path = work_dir(spark, "gap_model_copy")
    forest.save_model(run["model"], path)
    loaded = forest.load_model(path)
    rows = latest_features(spark, folder)
    before = (
        forest.score(run["model"], rows.select(*ROW_KEYS, *MODEL_FEATURES))
        .withColumnRenamed("probs", "_probs0")
        .withColumnRenamed("pred_code", "_code0")
        .drop("pred_label")
    )
    after = forest.score(loaded, before)
    same = (F.col("probs") == F.col("_probs0")) & (F.col("pred_code") == F.col("_code0"))
    return after.select(*ROW_KEYS, F.coalesce(same, F.lit(False)).alias("same"))


# --- out-of-time evaluation -------------------------------------------------------------


# Months of history before the first month evaluated out of time.
WARMUP_MONTHS = 3

# Months whose forests are fitted at the same time.
MONTHS_AT_ONCE = 4

TRIAL_SCHEMA = "month date, train_rows bigint, test_rows bigint, raw_accuracy double, relative_accuracy double"

WALK_FORWARD_SCHEMA = (
    "month date, train_rows bigint, DATE date, GAP double, CLOSE double, GAP_LABEL string, pred_label string"
)


def fit_months(rows: DataFrame, out: str, feature_cols: list[str], kept: list[str]) -> list:
    """Fit one forest per month on all rows before it and predict the month's rows.

    ``rows`` are stored rows with ``month``.  Each evaluated month gets its model at
    ``out/models/<month>`` and its rows' ``kept`` columns with ``month``, ``train_rows``
    and ``pred_label`` at ``out/predictions/<month>``.  The first months are history only,
    and so is a month with fewer than two labels before it.  A few months train side by
    side, so that one fit's short jobs fill the executors that another leaves idle.
    """
    def fit(month) -> bool:
        train = rows.where(F.col("month") < F.lit(month))
        if train.select(LABEL).distinct().limit(2).count() < 2:
            return False
        model = forest.fit_forest(train, feature_cols, LABEL, [*ROW_KEYS, *feature_cols], path=f"{out}/models/{month}")
        predicted(model, rows.where(F.col("month") == F.lit(month))).select(
            "month", F.lit(train.count()).cast("bigint").alias("train_rows"), *kept, "pred_label"
        ).write.parquet(f"{out}/predictions/{month}")
        return True

    # One entry per calendar month of history.
    months = [r[0] for r in rows.select("month").distinct().orderBy("month").collect()][WARMUP_MONTHS:]
    with ThreadPool(MONTHS_AT_ONCE) as pool:
        # The longest histories go first, so that no executor waits for them at the end.
        done = pool.map(inheritable_thread_target(rows.sparkSession)(fit), months[::-1], chunksize=1)
    return [m for m, evaluated in zip(months, done[::-1]) if evaluated]


def predicted(model: forest.ForestModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``pred_label``; they may carry labels that the model has never seen."""
    return forest.score(model, rows.withColumnRenamed(LABEL, "_observed")).withColumnRenamed("_observed", LABEL)


def walk_forward(spark: SparkSession, folder: str) -> dict:
    """The watchlist's training rows with every month's model and predictions, made on first use."""
    key = (spark.sparkContext.applicationId, folder, "walk_forward", market_version(spark, folder))
    if key not in _RUNS:
        rows = persist_rows(spark, watchlist_features(spark, folder), "walk_forward_rows")
        rows = rows.withColumn("month", F.trunc("DATE", "month"))
        out = work_dir(spark, "walk_forward")
        months = fit_months(rows, out, MODEL_FEATURES, ["DATE", "GAP", "CLOSE", LABEL])
        _RUNS[key] = {"rows": rows, "dir": out, "months": months}
    return _RUNS[key]


def walk_forward_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The training rows from the fourth month on, each predicted from earlier months only."""
    run = walk_forward(spark, folder)
    if not run["months"]:
        return spark.createDataFrame([], WALK_FORWARD_SCHEMA)
    return spark.read.schema(WALK_FORWARD_SCHEMA).parquet(*[f"{run['dir']}/predictions/{m}" for m in run["months"]])


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month from the fourth month: accuracy of a model that saw earlier sessions only."""
    return walk_forward_predictions(spark, folder).groupBy("month").agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("pred_label") == F.col(LABEL)).cast("double")).alias("accuracy"),
        F.avg((F.col(LABEL) == F.lit(FLAT)).cast("double")).alias("flat_share"),
    )


UPDATE_SCHEMA = (
    "month date, saved_from date, test_rows bigint, saved_accuracy double, new_accuracy double, replaced boolean"
)


def monthly_model_update(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Offer every month's new model and keep the saved one unless the new one predicts the month better.

    Each decision is a row of ``decisions`` below ``out`` (default: a fresh folder below
    the checkpoint root).  A winning model is saved, with feature order and labels, as
    ``models/<month>``; the model in use is that of the latest decision to replace.
    """
    run = walk_forward(spark, folder)
    out = out or work_dir(spark, "monthly_model_update")
    offers = {r.month: r for r in walk_forward_backtest(spark, folder).collect()}
    spark.createDataFrame([], UPDATE_SCHEMA).write.parquet(f"{out}/decisions")
    saved = None
    for month in run["months"]:
        test_rows, new_accuracy, saved_accuracy = offers[month].test_rows, offers[month].accuracy, None
        if saved:
            model = forest.load_model(f"{out}/models/{saved}")
            hits = predicted(model, run["rows"].where(F.col("month") == F.lit(month))).where(F.col("pred_label") == F.col(LABEL))
            saved_accuracy = hits.count() / test_rows
        replaced = saved is None or new_accuracy > saved_accuracy
        if replaced:
            forest.save_model(forest.load_model(f"{run['dir']}/models/{month}"), f"{out}/models/{month}")
        decision = (month, saved, test_rows, saved_accuracy, new_accuracy, replaced)
        spark.createDataFrame([decision], UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/decisions")
        saved = month if replaced else saved
    return spark.read.schema(UPDATE_SCHEMA).parquet(f"{out}/decisions")


# Days before a session that its relative features look back on.
RECENT_DAYS = 30


def relative_features(rows: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """``rows`` with ``REL_`` columns: each model feature over its mean in the symbol's last ``days`` days, less 1.

    The session itself does not count towards the mean.  Rows for which any mean is
    missing or 0 are left out.
    """
    day = F.datediff("DATE", F.lit("1970-01-01").cast("date"))
    recent = Window.partitionBy("SYMBOL").orderBy(day).rangeBetween(-days, -1)
    means = {f"_mean_{c}": F.avg(c).over(recent) for c in MODEL_FEATURES}
    usable = [F.coalesce(F.col(m) != 0, F.lit(False)) for m in means]
    return (
        rows.withColumns(means)
        .where(reduce(and_, usable))
        .select(*rows.columns, *[(F.col(c) / F.col(f"_mean_{c}") - 1).alias(f"REL_{c}") for c in MODEL_FEATURES])
    )


def relative_feature_trial(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Month by month, the accuracy of the raw features against features relative to a symbol's recent past.

    Both models of a month learn from the same earlier rows.  The relative features of
    every symbol are stored as ``features`` below ``out`` (default: a fresh folder below
    the checkpoint root).
    """
    out = out or work_dir(spark, "relative_feature_trial")
    relative_features(feature_panel(spark, folder)).write.parquet(f"{out}/features")
    rows = spark.read.parquet(f"{out}/features").withColumn("month", F.trunc("DATE", "month"))
    accuracy = []
    for name, columns in (("raw", MODEL_FEATURES), ("relative", [f"REL_{c}" for c in MODEL_FEATURES])):
        months = fit_months(rows, f"{out}/{name}", columns, [LABEL])
        if not months:
            return spark.createDataFrame([], TRIAL_SCHEMA)
        hit = (F.col("pred_label") == F.col(LABEL)).cast("double")
        accuracy.append(
            spark.read.parquet(*[f"{out}/{name}/predictions/{m}" for m in months])
            .groupBy("month", "train_rows").agg(F.count(F.lit(1)).alias("test_rows"), F.avg(hit).alias(f"{name}_accuracy"))
        )
    return accuracy[0].join(accuracy[1].drop("train_rows", "test_rows"), "month")


def gap_strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What trading the forecast would have earned per session, and the growth of one unit so far."""
    return strategy_returns(walk_forward_predictions(spark, folder))


def strategy_returns(predictions: DataFrame) -> DataFrame:
    """Per session: buy the closes predicted to open higher, sell those predicted to open lower.

    Costs are left out.  A session without any position earns 0.
    """
    position = F.when(F.col("pred_label") == GAP_UP, 1).when(F.col("pred_label") == GAP_DOWN, -1).otherwise(0)
    rows = predictions.select("DATE", position.alias("position"), (F.col("GAP") / F.col("CLOSE")).alias("r"))
    sessions = rows.groupBy("DATE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("position") == 1).alias("longs"),
        F.count_if(F.col("position") == -1).alias("shorts"),
        F.avg("r").alias("hold_return"),
        F.coalesce(F.avg(F.when(F.col("position") != 0, F.col("position") * F.col("r"))), F.lit(0.0)).alias("strategy_return"),
    )
    # One row per session, so the window stays as short as the calendar.
    return sessions.withColumn("equity", F.product(1 + F.col("strategy_return")).over(Window.orderBy("DATE")))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how far each model feature lies from its distribution in all earlier months."""
    panel = feature_panel(spark, folder).select("DATE", *MODEL_FEATURES)
    return monthly_drift(persist_rows(spark, panel, "drift_rows"), MODEL_FEATURES)


# --- what the model relies on --------------------------------------------------------------

# Rows among which one feature's values change places.
SHUFFLE_GROUP_ROWS = 100_000


def gap_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy that the gap model loses when one feature's values change places."""
    run = trained_run(spark, folder)
    return feature_importance(run["model"], _read(spark, run, "holdout"))


def feature_importance(model: forest.ForestModel, holdout: DataFrame, seed: int = forest.SEED) -> DataFrame:
    """``feature, rows, accuracy, shuffled_accuracy, importance`` for scored hold-out rows.

    Rows fall into random groups, and within a group each row takes the value of
    the next one in an order drawn anew for every feature, so every value is used
    once and no task sorts more than a group.
    """
    groups = holdout.count() // SHUFFLE_GROUP_ROWS + 1
    drawn = lambda name: F.xxhash64(F.lit(f"{seed} {name}"), *FIT_ORDER)
    rows = holdout.select(
        *FIT_ORDER, LABEL, (F.col("pred_label") == F.col(LABEL)).alias("hit"), F.pmod(drawn("group"), F.lit(groups)).alias("group")
    )
    moved = {}
    for name in MODEL_FEATURES:
        order = Window.partitionBy("group").orderBy(drawn(name), *FIT_ORDER)
        moved[f"moved_{name}"] = F.coalesce(F.lead(name).over(order), F.first(name).over(order))
    variants = F.array(*[
        F.struct(F.lit(name).alias("feature"), *[F.col(f"moved_{c}" if c == name else c).alias(c) for c in MODEL_FEATURES])
        for name in MODEL_FEATURES
    ])
    changed = rows.select("*", *[c.alias(n) for n, c in moved.items()]).select(LABEL, "hit", F.inline(variants))
    return (
        forest.score(model, changed)
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.col("hit").cast("double")).alias("accuracy"),
            F.avg((F.col("pred_label") == F.col(LABEL)).cast("double")).alias("shuffled_accuracy"),
        )
        .withColumn("importance", F.col("accuracy") - F.col("shuffled_accuracy"))
    )
