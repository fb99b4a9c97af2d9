"""Adoption propensity: how likely a line's outcome is an adoption.

A Spark MLlib pipeline - categorical encoders, numeric features and a
logistic regression - trained on past outcomes and applied to held-out
lines.  Training and scoring are distributed like any other Spark job; the
features are built-in column expressions.  The outcome type and subtype
are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcome_mart.session import materialize

ADOPTION = "Adoption"
CATEGORICAL = ["animal_type", "reprod", "gender", "breed_main", "color_main", "age_band", "month_name"]
NUMERIC = ["age_years", "age_missing", "named", "shelter_named", "mixed_breed", "hour", "weekday", "hour_day"]
# Categories seen fewer times than this in training share one "other" slot.
MIN_LEVEL_COUNT = 20


def _level(c: F.Column) -> F.Column:
    """A category label: missing or empty text becomes ``?``."""
    return F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit("?"))


def features(staging: DataFrame) -> DataFrame:
    """Model inputs of staging rows: animal, age, name and time-of-outcome features."""
    age_days = F.datediff(F.to_date("timestmp"), F.col("dob"))
    return staging.select(
        "*",
        _level(F.col("animal_type")).alias("animal_type_f"),
        _level(F.col("reprod")).alias("reprod_f"),
        _level(F.col("gender")).alias("gender_f"),
        _level(F.split(F.col("breed"), "/").getItem(0)).alias("breed_main"),
        _level(F.split(F.col("color"), "[ /]").getItem(0)).alias("color_main"),
        F.when(age_days.isNull(), F.lit("unknown"))
        .when(age_days < 60, F.lit("under 2 months"))
        .when(age_days < 180, F.lit("under 6 months"))
        .when(age_days < 365, F.lit("under 1 year"))
        .when(age_days < 3 * 365, F.lit("1-3 years"))
        .when(age_days < 8 * 365, F.lit("3-8 years"))
        .otherwise(F.lit("8 years+"))
        .alias("age_band"),
        _level(F.col("monthh")).alias("month_name"),
        F.coalesce(age_days / F.lit(365.0), F.lit(0.0)).alias("age_years"),
        age_days.isNull().cast("double").alias("age_missing"),
        (F.col("animal_name") != F.lit("Name_less")).cast("double").alias("named"),
        F.startswith(F.col("animal_name"), F.lit("*")).cast("double").alias("shelter_named"),
        F.contains(F.coalesce(F.col("breed"), F.lit("")), F.lit("Mix")).cast("double").alias("mixed_breed"),
        F.hour("timestmp").cast("double").alias("hour"),
        F.dayofweek("timestmp").cast("double").alias("weekday"),
        ((F.hour("timestmp") >= 8) & (F.hour("timestmp") < 20)).cast("double").alias("hour_day"),
    )


def pipeline(max_iter: int = 25) -> Pipeline:
    """Index all categorical columns in one pass, one-hot encode, assemble, fit a logistic regression."""
    inputs = {"animal_type": "animal_type_f", "reprod": "reprod_f", "gender": "gender_f"}
    indexer = StringIndexer(
        inputCols=[inputs.get(c, c) for c in CATEGORICAL],
        outputCols=[f"{c}_ix" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, tol=1e-5, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def _rare_to_other(train: DataFrame, rows: DataFrame, col: str, min_count: int) -> DataFrame:
    """Levels of ``col`` seen fewer than ``min_count`` times in training become ``other``.

    The kept-level table holds at most one row per distinct level; it is
    joined by shuffle or, when small, broadcast by adaptive execution.
    """
    kept = train.groupBy(col).count().where(F.col("count") >= min_count).select(col, F.lit(True).alias("__keep"))
    joined = rows.join(kept, col, "left")
    return joined.withColumn(col, F.when(F.col("__keep"), F.col(col)).otherwise(F.lit("other"))).drop("__keep")


def score_held_out(
    staging_with_lines: DataFrame, model_path: str, holdout_every: int = 5, max_iter: int = 25, min_level_count: int = MIN_LEVEL_COUNT
) -> DataFrame:
    """Train on lines whose ``src_line`` is not a multiple of ``holdout_every``; score the rest.

    Input: staging rows with ``src_line``; only lines with an outcome type
    take part.  The fitted classifier is saved to ``model_path`` (replacing
    an earlier one) and the held-out lines are scored with the saved copy,
    which carries no training summary (a summary holds the session, which
    cannot always be shipped to executors).  Output: ``src_line, p_adoption``
    for every held-out line.  Breeds and colors seen fewer than
    ``min_level_count`` times in training count as one.  Without training
    lines there is no model, and every held-out line gets an even chance.
    """
    labelled = features(staging_with_lines.where(F.col("outcome_type").isNotNull())).withColumn(
        "label", (F.col("outcome_type") == F.lit(ADOPTION)).cast("double")
    )
    held = (F.col("src_line") % F.lit(holdout_every)) == 0
    train = labelled.where(~held)
    test = labelled.where(held)
    for c in ("breed_main", "color_main"):
        train_levels = train
        train = _rare_to_other(train_levels, train, c, min_level_count)
        test = _rare_to_other(train_levels, test, c, min_level_count)
    # Stored once: fitting reads the rows again and again.
    train = materialize(train)
    if train.isEmpty():
        return test.select(F.col("src_line").cast("long"), F.lit(0.5).alias("p_adoption"))
    fitted = pipeline(max_iter).fit(train)
    fitted.stages[-1].write().overwrite().save(model_path)
    model = PipelineModel(stages=fitted.stages[:-1] + [LogisticRegressionModel.load(model_path)])
    scored = model.transform(test)
    return scored.select(F.col("src_line").cast("long"), vector_to_array("probability")[1].alias("p_adoption"))
