"""Unit tests for column expressions using hand-computed examples. All test strings, malformed or not, are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit, regexp_replace, struct

from readingpacks.functions import codes, dates, forms, names, text
from readingpacks.sources.catalog import Catalog
from tests.support import (
    form,
    with_load_numbers,
    read_table,
    records,
    settings,
    tuples,
    write_tables,
)


def assert_matches_examples(spark, function, examples, input_type="string"):
    df = spark.createDataFrame([(value,) for value in examples], f"given {input_type}")
    results = records(df.withColumn("result", function(col("given"))))
    assert {row["given"]: row["result"] for row in results} == examples


def test_typesetting(spark):
    examples = {
        None: "",
        "a": "a",
        "ßa": "SSa",
        "l’état , c’est 5%   .": r"L'état, c'est 5\%.",
        "cœur à 5€": "Cur à 5",
        "a\nb": "Ab",
        "x^2": "X 2",
        "«oui»": r" \og oui \fg ",
        "a&gt;b": "A > b",
        "a&amp;b": r"A \& b",
        "a&am\np;gt;": r"A \& gt;",
        r"\input{x}_~#$": r"\\input\{x\}\_\~\#\$",
        " " * 200_000 + "x": " " * 200_000 + "x",
    }
    assert_matches_examples(spark, text.typeset, examples)


def test_printable_fast_path_matches_full_cleaning(spark):
    raw_texts = [
        None,
        "",
        "a .",
        "a  ,",
        "a\n",
        *(f"l’{chr(code)}." for code in (*range(0x180), *range(0x2010, 0x2030))),
    ]
    expected = regexp_replace(
        text.escape_latex(text.clean_text(col("raw"))), " +(?=[.,])", ""
    )
    df = spark.createDataFrame(zip(raw_texts), "raw string")
    assert tuples(df.filter(~text.printable(col("raw")).eqNullSafe(expected))) == []


def test_clean_text_can_preserve_unicode(spark):
    assert_matches_examples(
        spark,
        lambda raw: text.clean_text(raw, latin1_only=False),
        {"cœur\t“😀”": 'cœur"😀"'},
    )


def test_has_content_uses_python_whitespace_definition(spark):
    examples = {chr(code): not chr(code).isspace() for code in range(0x3100)}
    assert_matches_examples(
        spark, text.has_content, {None: False, "": False} | examples
    )


def test_render_template_accepts_only_known_fields(spark):
    assert_matches_examples(
        spark,
        lambda value: text.render_template("{<<a>>}%s<<a>>", a=value),
        {"x": "{x}%sx", None: "{}%s"},
    )
    with pytest.raises(ValueError, match="typo"):
        text.render_template("<<typo>>", a=lit(1))


def test_weighted_words(spark):
    def count_weighted_words(answer):
        return forms.weighted_words(array(struct(answer.alias("answer"))))

    assert_matches_examples(
        spark,
        count_weighted_words,
        {"Oui": 11, "déjà vu en 2019": 15, " ": 10, "": 0, None: 0},
    )


def test_reading_time_at_minute_boundaries(spark):
    assert_matches_examples(
        spark, forms.reading_minutes, {149: 0, 150: 1, 299: 1, 300: 2}, "long"
    )
    assert_matches_examples(
        spark, forms.reading_label, {150: "moins de 1", 151: "1", 300: "2"}, "long"
    )


def compact_json_length(row):
    fields = {name: row.get(name) for name in (*forms.FORM_FIELDS, "responses")}
    return len(json.dumps(fields, ensure_ascii=False, separators=(",", ":")))


def test_payload_size_matches_compact_json_length(spark, awkward):
    sizes_df = Catalog(spark, awkward)["contributions"].select(
        "load_no", forms.payload_chars()
    )
    assert dict(tuples(sizes_df)) == {
        row["load_no"]: compact_json_length(row)
        for row in read_table(awkward, "contributions")
    }


@pytest.mark.parametrize(
    "row",
    [{}, {"responses": [{}] * 40}, form("1-1", None, "\x01" * 900, title="\x02" * 900)],
)
def test_payload_size_fast_path_rejects_oversized_rows(spark, tmp_path, row):
    contributions_df = Catalog(
        spark, write_tables(tmp_path, contributions=with_load_numbers([row]))
    )["contributions"]
    size = compact_json_length(*read_table(tmp_path, "contributions"))
    assert tuples(
        contributions_df.select(
            forms.is_payload_shorter_than(size), forms.is_payload_shorter_than(size + 1)
        )
    ) == [(False, True)]


def test_codes(spark):
    assert_matches_examples(
        spark,
        lambda code: codes.zero_pad(code, 2),
        {"1": "01", "": "00", "971": "71", None: None},
    )
    assert_matches_examples(
        spark,
        codes.department_of,
        {"75001": "75", "97139": "971", "01": "01", "2A004": "2A", None: None},
    )
    assert_matches_examples(
        spark,
        codes.postal_commune,
        {"ZA101": "97101", "ZN818": "98818", "ZW001": "ZW001", "01ZA1": "01ZA1"},
    )
    assert_matches_examples(
        spark,
        codes.is_out_of_area,
        {"97100": True, "00000": True, "": True, "01": False, "97": False, None: False},
    )
    assert_matches_examples(
        spark,
        codes.has_theme,
        {"1": True, "4\U0010ffff": True, "5": False, "09": False, "": False},
    )
    boroughs = {
        "13016": "13055",
        "13017": "own",
        "69001": "69123",
        "75": "75056",
        None: "own",
    }
    assert_matches_examples(
        spark,
        lambda postcode: codes.resolve_city_commune(lit("own"), postcode),
        boroughs,
    )


def test_names(spark):
    first_name = lit("Éloïse")
    assert_matches_examples(
        spark,
        lambda last_name: names.build_pack_key(last_name, first_name),
        {"Le Gall": "Le_Gall,Éloïse", None: ",Éloïse"},
    )
    addresses = {
        "Le Gall": "eloise.legall@x.org",
        "D'Œuf-Le\u0301a": "eloise.d'oeuf-lea@x.org",
        None: "eloise.@x.org",
    }
    assert_matches_examples(
        spark,
        lambda last_name: names.build_email_address(first_name, last_name, "x.org"),
        addresses,
    )
    assert_matches_examples(
        spark, names.ordinal, {1: "1ère", 2: "2e", None: None}, "long"
    )
    assert_matches_examples(
        spark,
        lambda n: names.format_count(n, "réunion"),
        {0: "0 réunion", 1: "1 réunion", 2: "2 réunions"},
        "long",
    )


def test_date_parsing_ignores_offsets_and_session_time_zone(spark):
    dst_gap_timestamp = "2023-03-26T02:40:59.9+11:00"
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        expected_dates = {
            dst_gap_timestamp: date(2023, 3, 26),
            "2023-02-30": None,
            "2023-2-3": None,
        }
        assert_matches_examples(spark, dates.published_day, expected_dates)
        assert_matches_examples(
            spark,
            lambda value: dates.truncate_to_period(
                dates.parse_published_timestamp(value), 30
            ),
            {
                dst_gap_timestamp: datetime(2023, 3, 26, 2, 30),
                "2023-02-03 24:00:00": None,
                "2023-02-03": None,
            },
        )
