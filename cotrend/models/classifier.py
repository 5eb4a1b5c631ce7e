"""Classify reviews as missing-scent complaints using human-labelled training data.

The model is a sparse logistic regression on unigrams and bigrams, fitted with Spark ML. Feature hashing
maps every term to one of a fixed number of slots, so no term is dropped and the model size is bounded.
"""

import warnings
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.functions.text import mentions, make_bigrams, words
from cotrend.operators.columns import with_columns_evaluated_once
from cotrend.sources.folders import materialize, scratch_scope

# Labelled reviews before this date are used for training; the rest are held out for evaluation.
HOLDOUT_START = date(2021, 7, 1)

SLOTS = 2**20
MAX_ITERATIONS = 100
TOLERANCE = 1e-2


def _with_feature_slots(reviews: DataFrame) -> DataFrame:
    """Drop reviews with null text and add ``slots``, the distinct hashed feature indices of their terms."""
    tokenized = with_columns_evaluated_once(
        reviews.filter("review IS NOT NULL"), words=words(F.col("review"))
    )
    slots = F.transform(
        F.concat("words", make_bigrams(F.col("words"))),
        lambda term: F.pmod(F.hash(term), SLOTS),
    )
    return tokenized.withColumn("slots", F.array_distinct(slots))


@dataclass(frozen=True)
class ComplaintModel:
    """Logistic regression model. A complaint's log-odds are the intercept plus the weights of the review's slots."""

    intercept: float
    weights: dict[int, float]

    @classmethod
    @scratch_scope()
    def train(
        cls, labelled: DataFrame, cutoff: date = HOLDOUT_START, reg_param: float = 0.01
    ) -> "ComplaintModel":
        """Fit the model on labelled reviews dated before ``cutoff``. Warn if the fit does not converge."""
        train_df = (
            labelled.filter(F.col("review_date") < cutoff)
            .select("review", "no_scent")
            .dropna()
        )
        # Add the same text once per class as a prior, so that a model can be fitted even without labelled data.
        prior = labelled.sparkSession.range(2, numPartitions=1).selectExpr(
            "'a'", "boolean(id)"
        )
        examples = _with_feature_slots(train_df.union(prior)).selectExpr(
            "cast(slots AS array<string>)", "double(no_scent) AS label"
        )
        # The vocabulary can hold every slot. The vectorizer only keeps unused slots out of the optimization.
        stages = [
            CountVectorizer(inputCol="slots", outputCol="features", vocabSize=SLOTS),
            LogisticRegression(
                regParam=reg_param,
                elasticNetParam=0.8,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
            ),
        ]
        vectorizer, regression = (
            Pipeline(stages=stages).fit(materialize(examples)).stages
        )
        if regression.summary.totalIterations >= MAX_ITERATIONS:
            warnings.warn(
                f"The complaint model has not converged in {MAX_ITERATIONS} steps",
                RuntimeWarning,
                stacklevel=2,
            )
        slot_weights = zip(
            vectorizer.vocabulary, regression.coefficients.toArray().tolist()
        )
        # Floating-point sums across tasks vary slightly between runs; round to six decimals for reproducibility.
        return cls(
            round(regression.intercept, 6),
            {int(slot): round(weight, 6) for slot, weight in slot_weights if weight},
        )

    @classmethod
    def from_rows(cls, rows: DataFrame) -> "ComplaintModel":
        """Deserialize a model from the output of ``to_rows``."""
        entries = rows.collect()
        [intercept] = [weight for slot, weight in entries if slot is None]
        return cls(
            intercept, {slot: weight for slot, weight in entries if slot is not None}
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one ``(slot, weight)`` row per weight, plus a null-slot row for the intercept."""
        slots = pa.array([None, *self.weights], pa.int32())
        return spark.createDataFrame(
            pa.table(
                {"slot": slots, "weight": [self.intercept, *self.weights.values()]}
            )
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Return reviews with non-null text, adding the complaint ``probability`` and the ``predicted`` label."""
        weights = np.zeros(SLOTS)
        weights[list(self.weights)] = list(self.weights.values())

        @F.arrow_udf("double")
        def sum_weights(slots: pa.Array) -> pa.Array:
            sums = np.bincount(
                pc.list_parent_indices(slots),
                weights[slots.flatten().to_numpy()],
                len(slots),
            )
            return pa.array(sums, pa.float64())

        log_odds = self.intercept + sum_weights("slots")
        scored = _with_feature_slots(reviews).withColumn(
            "probability", 1 / (1 + F.exp(-log_odds))
        )
        return scored.select(
            *reviews.columns,
            "probability",
            (F.col("probability") >= 0.5).alias("predicted"),
        )


def evaluate_accuracy(scored: DataFrame) -> dict[str, float | None]:
    """Return the number of labelled reviews and the accuracy of the model and the keyword flag on them."""
    accuracies = [
        F.avg((prediction == F.col("no_scent")).cast("int")).alias(name)
        for name, prediction in {
            "model": F.col("predicted"),
            "keyword_flag": mentions(F.col("review")),
        }.items()
    ]
    return (
        scored.agg(F.count("no_scent").alias("verdicts"), *accuracies).first().asDict()
    )
