"""Text classification and topic modelling jobs."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from readingpacks.functions.codes import extract_theme
from readingpacks.learning import tagging, theming, topics
from readingpacks.learning.evaluation import accuracy_report, is_held_out
from readingpacks.operators import corpus, sharing
from readingpacks.operators.annotations import ANSWER_KEYS, consensus
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint, stage_to_parquet
from readingpacks.sources.catalog import Catalog, Database, Folders
from readingpacks.sources.store import VersionedTable

_log = logging.getLogger(__name__)


def _save_report(database: Database, name: str, report: DataFrame) -> None:
    _log.info(
        "%s: %s", name, database.table(name).replace(report).read().first().asDict()
    )


def predict_answer_tags(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Train on the volunteers' majority tags and predict a tag for every answer to an annotated question.

    The model is stored as ``tag_model``, and its accuracy on held-out answers as ``tag_accuracy``.
    """
    catalog = Catalog(spark, data_dir)
    database = Database(spark, output_dir)
    forms = corpus.get_current_forms(catalog.spread("contributions"), "responses")
    held_out = is_held_out(col("reference"))
    labels = checkpoint(consensus(catalog["annotations"]).select(*ANSWER_KEYS, "tag"))
    train_labels = labels.filter(~held_out)
    annotated_forms = checkpoint_and_measure(
        train_labels.select("reference").distinct()
    ).prefilter(forms, "reference")
    train_examples = corpus.explode_nonblank_answers(annotated_forms).join(
        train_labels, ANSWER_KEYS
    )
    model = database.table("tag_model").replace(tagging.train(train_examples)).read()

    predictions = checkpoint(
        tagging.predict(model, corpus.explode_nonblank_answers(forms))
        .join(labels.withColumnRenamed("tag", "label"), ANSWER_KEYS, "left")
        .withColumn("held_out", held_out)
        .select(
            "reference",
            "response_no",
            "question_id",
            "held_out",
            "label",
            "predicted_tag",
            "confidence",
        )
    )
    _save_report(
        database,
        "tag_accuracy",
        accuracy_report(predictions, "label", "predicted_tag", per=["question_id"]),
    )
    return predictions


def predict_theme(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Train a theme classifier on titles and answers, to classify contributions whose reference encodes no theme.

    The model is stored as ``theme_model``, and its accuracy on held-out contributions as ``theme_accuracy``.
    """
    database = Database(spark, output_dir)
    reference = col("reference")
    texts = stage_to_parquet(
        corpus.get_current_forms(
            Catalog(spark, data_dir).spread("contributions"),
            theming.extract_title_and_answer_words(),
        ).select(
            reference,
            extract_theme(reference).alias("theme"),
            is_held_out(reference).alias("held_out"),
            "words",
        )
    )
    model = theming.train(texts.filter(isnotnull("theme") & ~col("held_out")))
    if model:
        with VersionedTable(database.location / "theme_model").writing(
            full=True
        ) as folder:
            model.save(folder)
    predictions = checkpoint(theming.predict(model, texts))
    _save_report(
        database,
        "theme_accuracy",
        accuracy_report(predictions, "theme", "predicted_theme"),
    )
    return predictions


def stored_theme_model(database: Database) -> PipelineModel | None:
    """Load the latest model saved by :func:`predict_theme`, if any, for :func:`readingpacks.learning.theming.predict`."""
    folders = VersionedTable(database.location / "theme_model").current()
    return PipelineModel.load(folders[0].path) if folders else None


def answer_topics(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Cluster each theme's free-text answers with an unsupervised topic model, and add each topic's keywords."""
    bags_of_words = topics.build_bags_of_words(
        corpus.free_text_answers(Catalog(spark, data_dir).spread("contributions"))
    )
    return topics.add_topic_words(
        topics.assign(topics.fit_topic_model(bags_of_words, rules.seed), bags_of_words)
    )


def varied_pack_selection(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Sample each representative's local contributions to cover the district's topics evenly.

    ``topics`` lists each selected contribution's topics, numbered as in ``answer_topics``. Rare topics are oversampled.
    """
    catalog = Catalog(spark, data_dir)
    bags_of_words = topics.build_bags_of_words(
        corpus.free_text_answers(catalog.spread("contributions"))
    )
    candidates = corpus.get_eligible_contributions(
        catalog.on_offer(), "postcode", rules=rules
    ).join(
        topics.aggregate_topics_by_reference(
            topics.assign(
                topics.fit_topic_model(bags_of_words, rules.seed), bags_of_words
            )
        ),
        "reference",
        "left",
    )
    return sharing.draw_diverse_packs(candidates, catalog.registers(), rules)
