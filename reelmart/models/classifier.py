"""Train, save, apply and evaluate a logistic regression model on an array of features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, count_if, lit, try_divide

from reelmart.sources.commits import VersionedOutput

# Round probabilities to this many digits to limit the number of points on the ROC curve.
_CURVE_DIGITS = 4


def train(df: DataFrame, label: str, width: int, model_dir: str) -> None:
    """Fit and publish a model of boolean ``label`` from ``features`` arrays of length ``width``."""
    spark = df.sparkSession
    # Add one all-zero example per class so the model is defined even if a class is missing.
    prior = spark.range(2, numPartitions=1).select(array_repeat(lit(0.0), width), "id")
    train_df = df.select("features", col(label).cast("double").alias("label")).union(
        prior
    )
    estimator = LogisticRegression(regParam=1e-4, tol=1e-5)
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    with VersionedOutput(spark, model_dir).publish() as version_dir:
        model.save(version_dir)


def score(df: DataFrame, output_col: str, model_dir: str) -> DataFrame:
    """Replace ``features`` with the published model's predicted probability in ``output_col``."""
    model = LogisticRegressionModel.load(
        VersionedOutput(df.sparkSession, model_dir).current()
    )
    scored = model.transform(df.withColumn("features", array_to_vector("features")))
    probability = vector_to_array(col("probability"))[1].alias(output_col)
    return scored.select(*df.drop("features").columns, probability)


def quality(scored: DataFrame, label: str, probability_col: str) -> DataFrame:
    """Return one row with the example count, ROC AUC, mean probability and actual positive rate."""
    score_bins = scored.groupBy(
        F.round(probability_col, _CURVE_DIGITS).alias("threshold")
    ).agg(
        count_if(label).alias("positives"),
        count_if(~col(label)).alias("negatives"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("threshold")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return score_bins.withColumn("wins", col("positives") * negatives_below).agg(
        coalesce(positives + negatives, lit(0)).alias("examples"),
        try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
        (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
        (positives / (positives + negatives)).alias("true_share"),
    )
