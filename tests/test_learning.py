"""Tests for models trained on text and annotations, evaluated on held-out data or against brute-force results."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from random import Random
from statistics import fmean

from pyspark.sql.functions import lit

from readingpacks.learning import tagging, theming
from readingpacks.operators import corpus, sharing
from readingpacks.plans import draws, models, tags
from readingpacks.rules import THEMES, DrawRules
from readingpacks.sources.catalog import Catalog, Database
from tests.support import (
    assert_same_rows,
    form,
    group_rows,
    with_load_numbers,
    records,
    make_registers,
    run_statement,
    tuples,
    write_tables,
)


def expected_reliability(data_dir):
    answers = group_rows(
        run_statement(data_dir, "votes"), "reference", "question_id"
    ).values()
    multi_annotator_answers = [
        votes for votes in answers if len({vote["annotator"] for vote in votes}) > 1
    ]
    reliability = defaultdict(lambda: 1.0)
    for _ in range(10):
        agreement_scores = defaultdict(list)
        for votes in multi_annotator_answers:
            total_weight = sum(
                reliability[annotator]
                for annotator in {vote["annotator"] for vote in votes}
            )
            for vote in votes:
                tag_weight = sum(
                    reliability[other["annotator"]]
                    for other in votes
                    if other["tag"] == vote["tag"]
                )
                agreement_scores[vote["annotator"]].append(tag_weight / total_weight)
        reliability = {
            annotator: fmean(values) for annotator, values in agreement_scores.items()
        }
    return [
        {
            "annotator": key,
            "n_votes": len(agreement_scores[key]),
            "reliability": reliability[key],
        }
        for key in agreement_scores
    ]


def test_annotator_reliability(spark, sample):
    assert_same_rows(
        records(tags.annotator_reliability(spark, sample)), expected_reliability(sample)
    )


def test_annotator_reliability_with_heavily_annotated_answers(
    spark, awkward, as_if_large
):
    assert_same_rows(
        records(tags.annotator_reliability(spark, awkward)),
        expected_reliability(awkward),
    )


def most_common_label(labels):
    return min(Counter(labels).items(), key=lambda item: (-item[1], item[0]))


def held_out_accuracy(groups, label_col, prediction_col):
    n_tested = n_correct = n_baseline_correct = 0
    for rows in groups:
        labelled = [row for row in rows if row[label_col] is not None]
        majority_label, _ = most_common_label(
            row[label_col] for row in labelled if not row["held_out"]
        )
        test_rows = [row for row in labelled if row["held_out"]]
        n_tested += len(test_rows)
        n_correct += sum(row[label_col] == row[prediction_col] for row in test_rows)
        n_baseline_correct += sum(row[label_col] == majority_label for row in test_rows)
    return n_tested, n_correct / n_tested, n_baseline_correct / n_tested


def majority_tags(data_dir):
    return {
        (row["reference"], row["question_id"]): row["tag"]
        for row in run_statement(data_dir, "annotation_consensus")
    }


def test_tag_model_beats_majority_class_baseline(spark, large_sample, tmp_path):
    by_question = group_rows(
        records(models.predict_answer_tags(spark, large_sample, tmp_path)),
        "question_id",
    )
    n_tested, accuracy, baseline = held_out_accuracy(
        by_question.values(), "label", "predicted_tag"
    )
    assert n_tested >= 500 and accuracy >= baseline + 0.3
    assert tuples(Database(spark, tmp_path).table("tag_accuracy").read()) == [
        (n_tested, accuracy, baseline)
    ]


def test_predicts_valid_tag_for_every_answer_to_annotated_question(
    spark, awkward, as_if_large
):
    labels = majority_tags(awkward)
    tags_by_question = defaultdict(set)
    answers = {
        (row["reference"], row["response_no"]): row
        for row in run_statement(awkward, "classify_answers")
    }
    for row in answers.values():
        if (key := (row["reference"], row["question_id"])) in labels and not row[
            "reference"
        ].endswith(("0", "5")):
            tags_by_question[row["question_id"]].add(labels[key])
    predictions = records(models.predict_answer_tags(spark, awkward))
    predictions_by_answer = defaultdict(set)
    expected = sorted(
        key for key, row in answers.items() if row["question_id"] in tags_by_question
    )
    assert (
        sorted((row["reference"], row["response_no"]) for row in predictions)
        == expected
    )
    for row in predictions:
        assert row["label"] == labels.get((row["reference"], row["question_id"]))
        assert (
            row["predicted_tag"] in tags_by_question[row["question_id"]]
            and 0 < row["confidence"] <= 1
        )
        text = answers[row["reference"], row["response_no"]]["answer"]
        predictions_by_answer[row["question_id"], text].add(
            (row["predicted_tag"], row["confidence"])
        )
    assert all(
        len(distinct_predictions) == 1
        for distinct_predictions in predictions_by_answer.values()
    )


def test_held_out_labels_do_not_leak_into_stored_tag_model(spark, tmp_path):
    # Synthetic answers whose held-out labels contradict the training labels.
    patterns = [
        (1, "autobus", "transport"),
        (2, "lycée", "school"),
        (0, "autobus", "leak"),
        (5, "lycée", "leak"),
    ]
    examples = [
        (f"1-{n}{suffix}", text, tag)
        for n in range(9)
        for suffix, text, tag in patterns
    ]
    data_dir = write_tables(
        tmp_path / "data",
        contributions=with_load_numbers(
            form(reference, None, text) for reference, text, _ in examples
        ),
        annotations=[
            ("1", reference, "q1", tag, 1, 1.0) for reference, _, tag in examples
        ],
    )
    models.predict_answer_tags(spark, data_dir, tmp_path / "out")
    new_forms = [form("a", None, "Un AUTOBUS"), form("b", None, "lycée")]
    new_data_dir = write_tables(
        tmp_path / "later", contributions=with_load_numbers(new_forms)
    )
    model = Database(spark, tmp_path / "out").table("tag_model").read()
    predictions_df = tagging.predict(
        model,
        corpus.explode_nonblank_answers(Catalog(spark, new_data_dir)["contributions"]),
    )
    assert tuples(predictions_df, "reference", "predicted_tag") == [
        ("a", "transport"),
        ("b", "school"),
    ]
    assert model.filter("tag = 'leak'").isEmpty()


def test_three_letter_word_can_determine_tag_and_theme(spark, tmp_path):
    examples = [
        (f"{theme}-{i}", word)
        for i in range(20)
        for theme, word in (("2", "eau"), ("3", "ISF"))
    ]
    data_dir = write_tables(
        tmp_path,
        contributions=with_load_numbers(
            form(reference, None, f"Parlons de l'{word}")
            for reference, word in examples
        ),
        annotations=[
            (reference[0], reference, "q1", word, 1, 1.0)
            for reference, word in examples
        ],
    )
    assert tuples(
        models.predict_answer_tags(spark, data_dir), "reference", "predicted_tag"
    ) == sorted(examples)
    assert set(
        tuples(models.predict_theme(spark, data_dir), "theme", "predicted_theme")
    ) == {("2", "2"), ("3", "3")}


def test_theme_model_beats_majority_class_baseline(spark, sample, tmp_path):
    predictions = records(models.predict_theme(spark, sample, tmp_path))
    assert len(predictions) == len(run_statement(sample, "current_contributions"))
    assert all(
        row["predicted_theme"] in THEMES and 0 < row["confidence"] <= 1
        for row in predictions
    )
    n_tested, accuracy, baseline = held_out_accuracy(
        [predictions], "theme", "predicted_theme"
    )
    assert n_tested >= 500 and accuracy >= baseline + 0.3
    assert tuples(Database(spark, tmp_path).table("theme_accuracy").read()) == [
        (n_tested, accuracy, baseline)
    ]


def test_stored_theme_model_predicts_only_training_themes(spark, tmp_path):
    forms = [
        form("2-1", None, "climat"),
        form("4-1", None, "guichet"),
        form("1-5", None, "scrutin"),
        form("x"),
    ]
    data_dir = write_tables(tmp_path / "data", contributions=with_load_numbers(forms))
    predictions_df = models.predict_theme(spark, data_dir, tmp_path / "out")
    assert {theme for (theme,) in tuples(predictions_df, "predicted_theme")} == {
        "2",
        "4",
    }
    new_df = spark.range(1).withColumn("words", lit(["guichet"]))
    model = models.stored_theme_model(Database(spark, tmp_path / "out"))
    assert theming.predict(model, new_df).first().predicted_theme == "4"


def collect_and_check_topics(spark, data_dir):
    answers = {
        (row["reference"], row["response_no"]): row
        for row in run_statement(data_dir, "classify_answers")
        if row["kind"] == "free_text" and row["reference"][:1] in THEMES
    }
    assignments = records(models.answer_topics(spark, data_dir))
    rows = [
        row | answers.pop((row["reference"], row["response_no"])) for row in assignments
    ]
    assert not answers
    assert all(
        len({row["topic"] for row in duplicates}) == 1
        for duplicates in group_rows(rows, "theme", "answer").values()
    )
    for (_, topic), members in group_rows(rows, "theme", "topic").items():
        (words,) = {tuple(row["topic_words"]) for row in members}
        text = " ".join(row["answer"].lower() for row in members)
        assert (
            1 <= topic <= 8 and len(words) <= 10 and all(word in text for word in words)
        )
    return rows


def test_topics_align_with_annotator_tags(spark, sample):
    labels = majority_tags(sample)
    tagged = [
        row
        for row in collect_and_check_topics(spark, sample)
        if (row["reference"], row["question_id"]) in labels
    ]

    def compute_purity(*keys):
        groups = group_rows(tagged, *keys).values()
        n_majority = sum(
            most_common_label(
                labels[row["reference"], row["question_id"]] for row in rows
            )[1]
            for rows in groups
        )
        return n_majority / len(tagged)

    assert (
        len(tagged) >= 500
        and compute_purity("theme", "topic") >= compute_purity("theme") + 0.25
    )


def test_recovers_topics_from_rare_words(spark, tmp_path):
    # Each synthetic answer has 60 of 600 common words and 6 of the 50 rare words specific to one of 8 topics.
    rng = Random(0)
    common_words = [f"c{i}" for i in range(600)]
    topic_vocabularies = [[f"s{topic}w{i}" for i in range(50)] for topic in range(8)]
    answers = [
        rng.sample(common_words, 60) + rng.sample(topic_vocabularies[i % 8], 6)
        for i in range(4000)
    ]
    assert {
        word
        for word, _ in Counter(word for words in answers for word in words).most_common(
            600
        )
    } == set(common_words)

    forms = with_load_numbers(
        form(f"1-{i}", None, " ".join(words)) for i, words in enumerate(answers)
    )
    by_topic = group_rows(
        records(
            models.answer_topics(spark, write_tables(tmp_path, contributions=forms))
        ),
        "topic",
    )
    assert (
        sum(
            most_common_label(int(row["reference"][2:]) % 8 for row in rows)[1]
            for rows in by_topic.values()
        )
        >= 0.95 * 4000
    )
    assert all(
        word.startswith("s")
        for rows in by_topic.values()
        for word in rows[0]["topic_words"]
    )


def test_topic_model_handles_small_vocabulary_and_unusual_tokens(
    spark, awkward, as_if_large
):
    assert collect_and_check_topics(spark, awkward)


def test_diverse_pack_covers_all_topics_then_balances_them(spark, tmp_path):
    topic_lists = [[3]] * 200 + [[1, 2], [1], [2], [4], None]
    contribution_topics_df = spark.createDataFrame(
        [(f"1-{i}", "1", "01100", topics) for i, topics in enumerate(topic_lists)]
        + [
            ("1-far", "1", "02100", [5]),
            ("2-1", "2", "01100", None),
            ("2-2", "2", "01100", [1, 1]),
        ],
        "reference string, theme string, postcode string, topics array<int>",
    )
    registers = Catalog(
        spark, write_tables(tmp_path, **make_registers(Bourg=["01100"]))
    ).registers()
    pack = tuples(
        sharing.draw_diverse_packs(
            contribution_topics_df, registers, DrawRules(quota=7)
        ),
        "theme",
        "slot",
        "topics",
        "reference",
    )
    ordered_topics = [topics for _, _, topics, _ in pack]
    assert sorted(ordered_topics[:3]) == [[1, 2], [3], [4]] and sorted(
        ordered_topics[3:6]
    ) == [[1], [2], [3]]
    assert (
        ordered_topics[6:] == [[3], [1], []]
        and len({reference for *_, reference in pack}) == 9
    )


def test_diverse_packs_have_higher_tag_diversity_than_random_packs(spark, large_sample):
    tag_by_reference = {
        reference: tag
        for (reference, _), tag in sorted(
            majority_tags(large_sample).items(), reverse=True
        )
    }

    def compute_same_tag_pair_rate(selected_rows):
        tagged = group_rows(
            (row for row in selected_rows if row["reference"] in tag_by_reference),
            "target_id",
            "theme",
        )
        chapter_tag_counts = [
            Counter(tag_by_reference[row["reference"]] for row in rows)
            for rows in tagged.values()
        ]
        n_same_tag_pairs = sum(
            n * (n - 1) for counts in chapter_tag_counts for n in counts.values()
        )
        return n_same_tag_pairs / sum(
            counts.total() * (counts.total() - 1) for counts in chapter_tag_counts
        )

    def compute_rates_for_seed(seed):
        diverse_rows = records(
            models.varied_pack_selection(spark, large_sample, DrawRules(seed=seed))
        )
        random_rows = records(
            draws.allocate_by_district(
                spark, large_sample, DrawRules(seed=seed)
            ).filter("is_local")
        )
        slot_key = itemgetter("target_id", "theme", "slot")
        assert sorted(map(slot_key, diverse_rows)) == sorted(map(slot_key, random_rows))
        return compute_same_tag_pair_rate(diverse_rows), compute_same_tag_pair_rate(
            random_rows
        )

    # Few selected rows are tagged, so the rates for a single draw vary by several percent across seeds.
    with ThreadPoolExecutor(5) as pool:
        diverse_rates, random_rates = zip(
            *pool.map(compute_rates_for_seed, (42, 1, 2, 3, 4))
        )
    assert max(diverse_rates) < min(random_rates)
    assert fmean(diverse_rates) < 0.92 * fmean(random_rates)
