"""Predict the probability that a symbol with large prints today closes higher at its next quote."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    log,
    tanh,
    try_divide,
)

from bellsift.analytics.flows import compute_daily_flow
from bellsift.analytics.returns import change_pct, later
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize
from bellsift.storage.tables import add_edition, get_next_edition

# Light L1 (lasso) regularization, to avoid fitting noise features on a short history.
REG_PARAM = 0.01
MAX_ITERATIONS = 50
TOLERANCE = 1e-4
DEFAULT_PROBABILITY = 0.5

_log = logging.getLogger(__name__)


def _build_feature_columns() -> dict[str, Column]:
    """Build the features available at the close. Each is bounded or log-scaled so that outliers can't dominate."""
    day_range = col("high_price") - col("low_price")
    return {
        "buy_share": col("buys") / col("prints"),
        "buy_conviction": (col("buys") * 2 - col("prints")) / (col("prints") + 2),
        "lot_imbalance": col("net_lot") / col("total_lot"),
        "log_prints": log("prints"),
        "day_change": tanh(change_pct(col("previous_close"), col("close_price")) / 10),
        "close_in_range": tanh(
            try_divide(col("close_price") - col("low_price"), day_range) - 0.5
        ),
        "nonreg_share": try_divide(
            "nonreg_value", col("nonreg_value") + col("traded_value")
        ),
    }


def examples(raw_prints_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Build the features, `outcome_date` and `rose` label for each quote with large prints on the same day.

    `outcome_date` and `rose` are null for a symbol's latest quote, which can be scored but not used for training.
    """
    labeled_df = quotes_df.withColumns(
        {
            "previous_close": lag("close_price").over(
                Window.partitionBy("symbol").orderBy("run_date")
            ),
            "outcome_date": later("run_date"),
            "rose": later("close_price") > col("close_price"),
        }
    )
    feature_cols = (
        coalesce(value, lit(0.0)).alias(name)
        for name, value in _build_feature_columns().items()
    )
    joined_df = labeled_df.join(
        compute_daily_flow(raw_prints_df), ["run_date", "symbol"]
    )
    return joined_df.select("run_date", "symbol", "outcome_date", "rose", *feature_cols)


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(_build_feature_columns()), outputCol="features"
    ).transform(df)


def train(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts `rose` from the feature columns."""
    estimator = LogisticRegression(
        regParam=REG_PARAM,
        elasticNetParam=1.0,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        family="binomial",
    )
    return estimator.fit(
        _assemble_features(train_df).withColumn("label", col("rose").cast("double"))
    )


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add the predicted `probability` of a price rise to each example."""
    rise_probability = vector_to_array("probability")[1]
    return model.transform(_assemble_features(df)).select(
        *df.columns, rise_probability.alias("probability")
    )


def quality(scored_df: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the scored examples, using raw `buy_share` as the baseline."""
    labeled_df = scored_df.withColumn("label", col("rose").cast("double"))

    def compute_auc(column: str) -> float:
        return BinaryClassificationEvaluator(
            rawPredictionCol=column, numBins=0
        ).evaluate(labeled_df)

    model_auc, baseline_auc = run_concurrently(
        scored_df.sparkSession,
        lambda: compute_auc("probability"),
        lambda: compute_auc("buy_share"),
    )
    return labeled_df.agg(
        count("*").alias("examples"),
        avg("label").alias("rise_share"),
        avg("probability").alias("mean_probability"),
        avg((col("probability") - col("label")) ** 2).alias("brier_score"),
        lit(model_auc).alias("area_under_roc"),
        lit(baseline_auc).alias("buy_share_area_under_roc"),
    )


def backtest(
    raw_prints_df: DataFrame, quotes_df: DataFrame, split_date: date, output_dir: str
) -> DataFrame:
    """Train on outcomes known by the close of `split_date`, then score examples from that date onward.

    Each run saves its model as the next `edition` under `model` and scores with the saved copy. Holdout
    metrics are written to `quality` under the same edition. If there is no training data, no model is
    saved and every example gets `DEFAULT_PROBABILITY`.
    """
    labeled_df = materialize(
        examples(raw_prints_df, quotes_df).where(col("outcome_date").isNotNull())
    )
    train_df = labeled_df.where(col("outcome_date") <= split_date)
    test_df = labeled_df.where(col("run_date") >= split_date)
    if train_df.isEmpty():
        _log.warning(
            "no outcome is known by %s, so no model is trained and all odds are even",
            split_date,
        )
        return test_df.withColumn("probability", lit(DEFAULT_PROBABILITY))
    edition = get_next_edition(labeled_df.sparkSession, f"{output_dir}/model")
    model_path = f"{output_dir}/model/edition={edition}"
    train(train_df).save(model_path)
    scored_df = score(LogisticRegressionModel.load(model_path), test_df)
    add_edition(quality(scored_df), f"{output_dir}/quality", edition)
    return scored_df
