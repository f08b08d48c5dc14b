"""Suggest resources for unmapped legacy codes, based on their similarity to mapped codes.

A code's features are histograms of a few traits: amount magnitude, lifetime and owners. The
classifier is diagonal linear discriminant analysis (LDA), which gives the most weight to buckets
with low variance among the codes of the same resource.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    ln,
    min_by,
    mode,
    pmod,
    row_number,
    sqrt,
    when,
    zeroifnull,
)

from carryover.functions.amounts import effective_amount
from carryover.functions.times import SECONDS_PER_DAY, epoch_seconds
from carryover.model import Tables
from carryover.operators.frames import union_feeds
from carryover.operators.skew import broadcast_if_small
from carryover.runtime.scratch import materialize
from carryover.sources.warehouse import Warehouse

_CODE_KEY = ["feed", "legacy_id"]
# One model is fitted per feed and fold.
_CLASS_KEY = ["feed", "fold", "brm_id"]
_FEATURE_KEY = ["feed", "fold", "trait", "bucket"]

# SQL expressions that assign a record to a bucket for each trait. Nulls go to bucket -1.
_RECORD_FEATURE_EXPRS = {
    "size": "floor(2 * log10(1 + abs(double(value))))",
    "fraction": "bigint(value != floor(value))",
    "lifetime": f"floor(log2(1 + lifetime / {SECONDS_PER_DAY}))",
}
# Added to each variance so that rare buckets cannot dominate the score. Equal to the sampling
# variance of a feature for a code with 250 records.
_VARIANCE_FLOOR = 0.001
# The model is overconfident, so its probabilities are only used to bin suggestions at these
# thresholds.
_CONFIDENCE_BANDS = (0.9, 0.9999)
_NUM_FOLDS = 10


def suggest_code_mappings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest a resource and a runner-up for each unmapped staged code, for manual review.

    `confidence` is the accuracy on the feed's held-out codes in the same confidence band.
    """
    return _suggest_mappings(
        *_build_features_and_labels(
            Warehouse(spark, data_dir, store_dir), promotions=False
        )
    )


def suggest_promotion_mappings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest resources for codes missing from the manually maintained promotion crosswalk.

    Uses the same method as `suggest_code_mappings`.
    """
    return _suggest_mappings(
        *_build_features_and_labels(
            Warehouse(spark, data_dir, store_dir), promotions=True
        )
    )


def evaluate_code_suggestions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    n_folds: int = _NUM_FOLDS,
    promotions: bool = False,
) -> DataFrame:
    """Evaluate mapping suggestions against the mapped codes with k-fold cross-validation.

    `true_place` is the rank of the true resource, or null if it had no codes in the training folds.
    `baseline_is_right` is whether predicting the most frequent resource would have been correct.
    A high-confidence misclassification may also indicate an error in the crosswalk.
    """
    features_and_labels = _build_features_and_labels(
        Warehouse(spark, data_dir, store_dir), promotions
    )
    band_window = Window.partitionBy("feed", "band")
    n_other_correct = count_if("is_right").over(band_window) - col("is_right").cast(
        "int"
    )
    return _cross_validate(*features_and_labels, n_folds).select(
        *_CODE_KEY,
        "suggested_resource",
        _smoothed_rate(n_other_correct, count("*").over(band_window) - 1).alias(
            "confidence"
        ),
        "true_place",
        "is_right",
        "baseline_is_right",
    )


def _suggest_mappings(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    calibration_df = (
        _cross_validate(features_df, labels_df, _NUM_FOLDS)
        .groupBy("feed", "band")
        .agg(count_if("is_right").alias("n_right"), count("*").alias("n"))
    )
    features_df = features_df.withColumn("fold", lit(0))
    weights_df = _fit_weights(features_df.join(labels_df, _CODE_KEY))
    top_ranked_df = _rank_resources(
        features_df.join(labels_df, _CODE_KEY, "anti"), weights_df
    ).filter("place = 1")
    return top_ranked_df.join(calibration_df, ["feed", "band"], "left").select(
        *_CODE_KEY,
        col("brm_id").alias("suggested_resource"),
        _smoothed_rate(zeroifnull("n_right"), zeroifnull("n")).alias("confidence"),
        "runner_up",
    )


def _cross_validate(
    features_df: DataFrame, labels_df: DataFrame, n_folds: int
) -> DataFrame:
    """Return the out-of-fold results of the model and the baseline for each mapped code."""
    test_fold = pmod(F.hash("legacy_id"), lit(n_folds))
    train_labels_df = labels_df.withColumn(
        "fold", explode(lit(list(range(n_folds))))
    ).filter(col("fold") != test_fold)
    baseline_df = train_labels_df.groupBy("feed", "fold").agg(
        mode("brm_id", True).alias("commonest")
    )
    held_out_df = features_df.join(labels_df, _CODE_KEY, "semi").withColumn(
        "fold", test_fold
    )
    return (
        _rank_resources(
            held_out_df, _fit_weights(features_df.join(train_labels_df, _CODE_KEY))
        )
        .join(
            labels_df.withColumn("is_true", lit(True)), [*_CODE_KEY, "brm_id"], "left"
        )
        .withColumn("fold", test_fold)
        .join(baseline_df, ["feed", "fold"])
        .groupBy(*_CODE_KEY)
        .agg(
            min_by("brm_id", "place").alias("suggested_resource"),
            F.max("band").alias("band"),
            expr("min(if(is_true, place, NULL)) AS true_place"),
            expr("count_if(is_true AND brm_id = commonest) > 0 AS baseline_is_right"),
        )
        .withColumn("is_right", expr("true_place <=> 1"))
    )


def _smoothed_rate(n_correct: Column, n_total: Column) -> Column:
    return (n_correct + 0.5) / (n_total + 1)


def _build_features_and_labels(
    tables: Tables, promotions: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the features of each code and the known code-to-resource labels.

    There is one value `x` per code, trait and non-empty bucket: the square root of the bucket's
    relative frequency, which stabilizes the variance.
    """
    if promotions:
        feed_name = lit("promotion")
        promotion_counts_df = _bucket_counts(
            tables["promotion_feed"], "legacy_id", "accountkey", col("amount")
        )
        counts_df, crosswalk_df = (
            df.withColumn("feed", feed_name)
            for df in (promotion_counts_df, tables["promotion_map"])
        )
    else:
        counts_df = union_feeds(
            lambda feed: _bucket_counts(
                tables[feed.table], feed.code, feed.owner_key, effective_amount(feed)
            )
        )
        crosswalk_df = tables["resource_map"]
    frequency = col("n") / F.sum("n").over(Window.partitionBy(*_CODE_KEY, "trait"))
    return (
        materialize(
            counts_df.select(*_CODE_KEY, "trait", "bucket", sqrt(frequency).alias("x"))
        ),
        broadcast_if_small(
            crosswalk_df.select(*_CODE_KEY, "brm_id").dropna().distinct()
        ),
    )


def _bucket_counts(
    staged_df: DataFrame, code_col: str, owner_col: str, amount: Column
) -> DataFrame:
    """Build per-code histograms of records by trait and of owners by their number of codes.

    The `constant` trait has a single bucket, whose weight becomes each resource's intercept.
    """
    records_df = staged_df.filter(isnotnull(code_col)).select(
        col(code_col).alias("legacy_id"),
        col(owner_col).alias("owner"),
        amount.alias("value"),
        (epoch_seconds("expiretime") - epoch_seconds("applytime")).alias("lifetime"),
    )
    bucket_exprs = (
        expr(f"coalesce({sql}, -1) AS {name}")
        for name, sql in _RECORD_FEATURE_EXPRS.items()
    )
    record_counts_df = (
        records_df.groupBy("legacy_id", *bucket_exprs)
        .agg(count("*").alias("n"), expr("0L AS constant"))
        .unpivot(["legacy_id", "n"], None, "trait", "bucket")
    )
    owner_counts_df = (
        records_df.filter("owner IS NOT NULL")
        .groupBy("owner")
        .agg(collect_set("legacy_id").alias("codes"))
        .selectExpr("explode(codes)", "1L", "'owner'", "floor(2 * log2(size(codes)))")
    )
    counts_df = record_counts_df.union(owner_counts_df)
    return counts_df.groupBy("legacy_id", "trait", "bucket").agg(F.sum("n").alias("n"))


def _fit_weights(train_df: DataFrame) -> DataFrame:
    """Fit the LDA `weight` of each feature for each resource. Missing features count as 0."""
    class_window = Window.partitionBy(*_CLASS_KEY)
    feature_window = Window.partitionBy(*_FEATURE_KEY)
    model_window = Window.partitionBy("feed", "fold")
    is_constant = expr("trait = 'constant'")
    class_size = expr("if(trait = 'constant', sum_x, NULL)")
    degrees_of_freedom = greatest(F.sum(class_size - 1).over(model_window), lit(1))
    within_class_scatter = F.sum(expr("sum_xx - sum_x * sum_x / n_codes")).over(
        feature_window
    )
    intercept = ln("n_codes") - F.sum(expr("weight * sum_x / n_codes / 2")).over(
        class_window
    )
    return (
        train_df.groupBy(*_FEATURE_KEY, "brm_id")
        .agg(F.sum("x").alias("sum_x"), expr("sum(x * x) AS sum_xx"))
        .withColumn("freedom", degrees_of_freedom)
        .withColumn("n_codes", F.max(class_size).over(class_window))
        .withColumn("variance", within_class_scatter / col("freedom") + _VARIANCE_FLOOR)
        .withColumn("weight", when(~is_constant, expr("sum_x / n_codes / variance")))
        .select(*_FEATURE_KEY, "brm_id", coalesce("weight", intercept).alias("weight"))
    )


def _rank_resources(features_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    code_window = Window.partitionBy(*_CODE_KEY)
    rank_window = code_window.orderBy(desc("score"), "brm_id")
    probability = col("odds") / F.sum("odds").over(code_window)
    return (
        features_df.join(broadcast_if_small(weights_df), _FEATURE_KEY)
        .groupBy(*_CODE_KEY, "brm_id")
        .agg(expr("round(sum(x * weight), 6) AS score"))
        .withColumn("odds", exp(col("score") - F.max("score").over(code_window)))
        .withColumns(
            {
                "band": sum(
                    (probability >= threshold).cast("int")
                    for threshold in _CONFIDENCE_BANDS
                ),
                "place": row_number().over(rank_window),
                "runner_up": lead("brm_id").over(rank_window),
            }
        )
    )
