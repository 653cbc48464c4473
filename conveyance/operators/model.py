"""A learned price model as an alternative to the comparables heuristic.

A regularised linear regression on log price, trained with Spark MLlib on the
star rows: outward code and property type one-hot encoded, the new-build flag,
the bank rate at sale and the sale date as a fractional year. Training and
scoring are distributed; the fitted model is a vector of coefficients.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.functions import codes, text

FEATURE_COLUMNS = ("outward_code", "property_type", "is_new_build", "rate", "when")


def _when(date_col) -> F.Column:
    return F.year(date_col) + (F.dayofyear(date_col) - F.lit(1)) / F.lit(366.0)


def training_rows(star: DataFrame) -> DataFrame:
    """Priced, flagged sales as (features..., label = log price)."""
    rows = star.where(F.col("price_paid").isNotNull() & (F.col("price_paid") > 0)
                      & F.col("is_new_build").isNotNull()
                      & F.col("boe_rate_at_sale_decimal").isNotNull())
    return rows.select(
        "outward_code", "property_type",
        F.col("is_new_build").cast("double").alias("is_new_build"),
        F.col("boe_rate_at_sale_decimal").cast("double").alias("rate"),
        _when("date_of_transfer").alias("when"),
        F.log(F.col("price_paid").cast("double")).alias("label"))


def price_pipeline(reg_param: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["outward_code", "property_type"],
                      outputCols=["_oc_idx", "_pt_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_oc_idx", "_pt_idx"], outputCols=["_oc_vec", "_pt_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["_oc_vec", "_pt_vec", "is_new_build", "rate", "when"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                         elasticNetParam=0.0, maxIter=50),
    ])


def train_price_model(star: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the price pipeline. Its stages pass over the training rows several times, so these
    are kept on the executors' disks until it is fitted: the star is joined once."""
    rows = training_rows(star).persist(StorageLevel.DISK_ONLY)
    try:
        return price_pipeline(reg_param).fit(rows)
    finally:
        rows.unpersist()


def predict_requests(model: PipelineModel, requests: DataFrame, current_rate) -> DataFrame:
    """Predicted price for every valuation request (NULL with status 'invalid' for a
    blank postcode, an unknown type or a NULL flag)."""
    req = requests.select(
        "request_id",
        text.postcode_sector("postcode").alias("outward_code"),
        codes.requested_type_label("property_type").alias("property_type"),
        F.col("is_new_build").cast("double").alias("is_new_build"),
        current_rate.cast("double").alias("rate"),
        _when(F.to_date("requested_at")).alias("when"))
    valid = ((F.col("outward_code") != "") & F.col("property_type").isNotNull()
             & F.col("is_new_build").isNotNull())
    scored = model.transform(req.where(valid)).select(
        "request_id", F.exp("prediction").alias("predicted_price"))
    return (req.join(scored, "request_id", "left")
            .select("request_id", F.col("outward_code").alias("postcode_sector"),
                    "property_type", F.col("is_new_build").cast("boolean").alias("is_new_build"),
                    F.col("predicted_price").cast("long").alias("predicted_price_gbp"),
                    F.when(valid, F.lit("ok")).otherwise(F.lit("invalid")).alias("status")))
