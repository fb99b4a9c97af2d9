"""Length of stay: how many days an animal is likely to remain in care, told at its intake.

Stays are skewed: most end within weeks and a few last a year.  A linear
regression of the logarithm of the days therefore predicts a typical stay,
not the mean that the long ones pull up.

Every feature is known at the moment of intake: the intake itself, and the
animal's stays before it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outcome_mart.session import materialize

CATEGORICAL = ["kind", "reason", "condition", "age_unit"]
NUMERIC = ["log_age", "earlier_intakes", "returned", "log_earlier_days"]
#: Intake cells that the features need beside the columns of a stay.
INTAKE_DETAILS = ["intake_condition", "age_upon_intake"]


def at_intake(stays: DataFrame, holdout_every: int) -> DataFrame:
    """``stays`` with the model's features and ``held``, true for those kept out of training.

    Earlier stays count in full only if they are not held out, so that no
    held-out length reaches the model through a later stay of the same animal.
    """
    held = F.col("intake_id") % F.lit(holdout_every) == 0
    before = Window.partitionBy("animal_id").orderBy("intake_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = F.avg(F.when(~held, F.col("stay_days"))).over(before)
    level = lambda c: F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit("?"))
    number = F.expr("try_cast(regexp_extract(age_upon_intake, '([0-9]+)', 1) AS double)")
    return stays.select(
        "intake_id",
        "status",
        "stay_days",
        held.alias("held"),
        F.concat_ws("/", level("animal_type"), level("intake_type")).alias("kind"),
        level("intake_type").alias("reason"),
        F.concat_ws("/", level("animal_type"), level("intake_condition")).alias("condition"),
        level(F.regexp_extract(F.coalesce("age_upon_intake", F.lit("")), "(day|week|month|year)", 1)).alias("age_unit"),
        F.log1p(F.coalesce(number, F.lit(0.0))).alias("log_age"),
        F.log1p(F.count("*").over(before)).alias("earlier_intakes"),
        earlier_days.isNotNull().cast("double").alias("returned"),
        F.log1p(F.coalesce(earlier_days, F.lit(0.0))).alias("log_earlier_days"),
    )


def fit(known: DataFrame, model_path: str) -> PipelineModel | None:
    """Fit the model on the closed stays of ``at_intake`` rows that are not held out; None without any.

    The regression is saved to ``model_path``, replacing an earlier one, and
    read back without its training summary: a summary holds the session,
    which cannot always be shipped to executors.
    """
    learn = known.where("status = 'closed' and not held").withColumn("label", F.log1p("stay_days"))
    # Stored once: the category levels and the regression each read the rows.
    learn = materialize(learn)
    if learn.isEmpty():
        return None
    codes, bits = [f"{c}_code" for c in CATEGORICAL], [f"{c}_bits" for c in CATEGORICAL]
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=bits, handleInvalid="keep"),
        VectorAssembler(inputCols=bits + NUMERIC, outputCol="features"),
        LinearRegression(regParam=0.001, predictionCol="log_days"),
    ]
    fitted = Pipeline(stages=stages).fit(learn)
    fitted.stages[-1].write().overwrite().save(model_path)
    return PipelineModel(stages=fitted.stages[:-1] + [LinearRegressionModel.load(model_path)])


def predict(known: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``intake_id`` and ``predicted_days``, never negative, for ``at_intake`` rows; 0 days without a model."""
    if model is None:
        return known.select("intake_id", F.lit(0.0).alias("predicted_days"))
    days = F.greatest(F.expm1("log_days"), F.lit(0.0))
    return model.transform(known).select("intake_id", days.alias("predicted_days"))
