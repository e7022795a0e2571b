"""Predict the probability that an order arrives after its expected delivery date."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.kitchens import extract_base_ingredient, extract_kitchen
from larder.functions.numbers import clamp
from larder.operators.purchasing import is_late_delivery
from larder.session import materialize

RECENT_DAYS = 56
MAX_LEAD_DAYS = 7
# Prior standard deviation of each log-odds coefficient; shrinks rarely ordered ingredients towards the average.
COEFFICIENT_PRIOR_STDDEV = 0.5
HASH_BITS = 17
MAX_ITERATIONS = 200
TOLERANCE = 1e-4

logger = logging.getLogger(__name__)


def late_delivery_risk(
    purchases: DataFrame,
    recent_days: int = RECENT_DAYS,
    hash_bits: int = HASH_BITS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Score pending orders and orders from the last ``recent_days`` days, including the actual outcome if known.

    Trains a logistic regression on orders both placed and received before that window. It uses only features
    known at order time: the ingredient, the kitchen and the expected delivery day. Features are hashed to
    ``hash_bits`` bits regardless of table size. Logs a warning if the fit does not converge.
    """
    features = _order_features()
    valid_purchases = purchases.filter(
        "date IS NOT NULL AND expected_delivery IS NOT NULL"
    )
    orders = materialize(
        valid_purchases.withColumns({**features, "was_late": is_late_delivery()})
    )
    cutoff = F.lit(orders.agg(F.date_sub(F.max("date"), recent_days)).first()[0]).cast(
        "date"
    )
    placed_before_cutoff = F.to_date("date") < cutoff
    training_orders = orders.filter(
        placed_before_cutoff & (F.to_date("received_date") < cutoff)
    )
    orders_to_score = orders.filter(~placed_before_cutoff | F.isnull("received_date"))

    training_count, late_count = training_orders.agg(
        F.count("*"), F.count_if("was_late")
    ).first()
    if late_count in (0, training_count):
        scored = orders_to_score.withColumn(
            "late_probability", F.lit((late_count + 1) / (training_count + 2))
        )
    else:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=2**hash_bits
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / (training_count * COEFFICIENT_PRIOR_STDDEV**2),
            standardization=False,
            maxIter=max_iterations,
            tol=TOLERANCE,
        )
        # Aggregate orders with identical features and label into one weighted row to speed up each iteration.
        weighted_samples = training_orders.groupBy(
            *features, F.col("was_late").cast("double").alias("label")
        ).count()
        model = regression.fit(materialize(hasher.transform(weighted_samples)))
        if model.summary.totalIterations >= max_iterations:
            logger.warning(
                "The delivery model has not converged in %d iterations", max_iterations
            )
        scored = model.transform(hasher.transform(orders_to_score))
        scored = scored.withColumn(
            "late_probability", vector_to_array(F.col("probability"))[1]
        )
    return scored.select("row_id", "ingredient", "was_late", "late_probability")


def _order_features() -> dict[str, Column]:
    lead_days = clamp(F.datediff("expected_delivery", "date"), -1, MAX_LEAD_DAYS)
    return {
        "goods": extract_base_ingredient(F.col("ingredient")),
        "kitchen": extract_kitchen(F.col("ingredient")),
        "promised_weekday": F.dayname("expected_delivery"),
        "promised_lead": lead_days.cast("string"),
    }
