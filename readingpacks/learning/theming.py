"""Theme classification for contributions, using MLlib naive Bayes on hashed word features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    concat_ws,
    lit,
    sort_array,
)

from readingpacks.functions.text import extract_distinct_words

N_FEATURES = 1 << 16


def extract_title_and_answer_words() -> Column:
    """Extract distinct ``words`` from the title and answers. Questions are excluded to avoid label leakage."""
    return extract_distinct_words(concat_ws(" ", "title", "responses.answer")).alias(
        "words"
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Train a classifier that predicts ``theme`` from ``words``. Return None if there are no examples."""
    themes = examples.agg(sort_array(collect_set("theme"))).first()[0]
    if not themes:
        return None
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=N_FEATURES
    )
    label = array_position(lit(themes), col("theme")) - 1.0
    classifier = NaiveBayes(smoothing=0.1).fit(
        hashing_tf.transform(examples).withColumn("label", label)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_theme", labels=themes
    )
    return PipelineModel([hashing_tf, classifier, label_decoder])


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Replace ``words`` with ``predicted_theme`` and ``confidence``. Both are null if ``model`` is None."""
    passthrough_cols = [name for name in df.columns if name != "words"]
    if model is None:
        null = lit(None)
        return df.select(
            *passthrough_cols,
            null.cast("string").alias("predicted_theme"),
            null.cast("double").alias("confidence")
        )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return model.transform(df).select(*passthrough_cols, "predicted_theme", confidence)
