"""Tests for large files split across tasks. All test files, including the intentionally corrupt ones, are synthetic."""

import gzip
import io
import json
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from readingpacks.plans import ingest
from readingpacks.sources import (
    byte_ranges,
    csv_lines,
    csv_ranges,
    delimited,
    deliveries,
    json_ranges,
)
from readingpacks.sources.catalog import Catalog, Database
from readingpacks.sources.filesystem import Location
from tests.support import (
    group_rows,
    largest_task_share,
    records,
    scans_of,
    settings,
    tuples,
    write_tables,
)
from tests.test_ingest import ANNOTATION_FILE, AUTHOR_FILES, csv_files, exports

# String content that a reader could mistake for JSON syntax when its split starts mid-string.
JSON_EDGE_CASE_FRAGMENTS = [
    '"',
    "\\",
    '\\"',
    "},{",
    '"},{"reference":"9-9"}]',
    "[",
    "]",
    "}}",
    "{",
    ",",
    "é",
    "😀",
    "\n",
]


def generate_export_texts(seed: int, n_forms: int) -> list[str]:
    rng = Random(seed)

    def make_text() -> str:
        return "".join(
            rng.choices(JSON_EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 3, 40]))
        )

    def make_form(form_id: int) -> dict:
        responses = [
            {
                "value": {"reference": make_text(), make_text(): [{}, []]},
                "formattedValue": make_text(),
            }
            for _ in range(3)
        ]
        return {
            "id": form_id,
            "reference": rng.choice([None, "1-1", make_text()]),
            "responses": responses,
        }

    dump_options = [
        {"separators": (",", ":")},
        {"indent": 0},
        {"indent": 2, "ensure_ascii": False},
    ]
    return [
        json.dumps(make_form(form_id), **rng.choice(dump_options))
        for form_id in range(n_forms)
    ]


def override_split_size(spark, n_bytes: int):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(n_bytes),
            "spark.sql.files.maxPartitionNum": "12",
        },
    )


def write_files(directory, files: dict[str, bytes]):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return directory


@pytest.mark.parametrize(
    ("layout", "separator", "n_bytes"), [("[{}]", ",", 211), ("\ufeff{}", "", 1000)]
)
def test_large_export_loads_forms_in_file_order(
    spark, tmp_path, layout, separator, n_bytes
):
    payloads = [*generate_export_texts(0, 25), json.dumps({"title": "long } " * 400})]
    (export_path := tmp_path / "all [1].json").write_text(
        layout.format(separator.join(payloads)), encoding="utf-8"
    )
    expected_df = ingest.ingest_contributions(
        spark, write_tables(tmp_path / "data", export_records=exports(*payloads))
    )
    with override_split_size(spark, n_bytes):
        actual_df = ingest.load_large_export(spark, export_path, tmp_path / "out")
    assert records(actual_df.orderBy("place")) == records(
        expected_df.drop("document_no")
        .withColumnRenamed("record_no", "place")
        .orderBy("place")
    )


def test_json_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "all.json").write_text(
        f"[{','.join(generate_export_texts(1, 400))}]", encoding="utf-8"
    )
    with override_split_size(spark, 20_000):
        assert (
            largest_task_share(
                json_ranges.split_exports(Location(spark, tmp_path)).values, "true"
            )
            < 0.2
        )


def test_json_validation_is_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_ranges, "MAX_VALUE_BYTES", 30)
    complete_json = '[{"a": "\\\\"}, {"b": [{"c": "\\"}"}]}\n]'
    valid_cases = {
        "[]": 0,
        " \r\n[ ]\n": 0,
        "\ufeff[{}]": 1,
        '[1,[{}],"}",{}]': 4,
        "{}": 1,
        '{"a":{}}\n {}{}\n': 3,
        complete_json: 2,
    }
    corrupt_cases = [
        complete_json[:length] for length in range(1, len(complete_json), 3)
    ]
    corrupt_cases += [
        " ",
        "[{},]",
        "[,{}]",
        "[{}{}]",
        "[{}]]",
        "[{}]}",
        "[{}}",
        "[{}] x",
        "[{}][{}]",
        "[][{}}",
        "[{'a':1}]",
    ]
    corrupt_cases += ["{}}", "{},{}", '{"a":1', "{}x", "}{", f'[{{"a":"{"}" * 30}"}}]']
    contents = [*valid_cases, *corrupt_cases]
    input_dir = write_files(
        tmp_path, {f"{i}.json": text.encode() for i, text in enumerate(contents)}
    )
    file_keys = dict(
        tuples(
            spark.read.format("binaryFile").load(str(input_dir)),
            "content",
            byte_ranges.file_key(),
        )
    )
    with override_split_size(spark, 5):
        result = json_ranges.split_exports(Location(spark, input_dir))
    assert result.sound == {file_keys[text.encode()] for text in valid_cases}
    assert set(result.damage) == {file_keys[text.encode()] for text in corrupt_cases}
    expected_positions = [
        (file_keys[text.encode()], i + 1)
        for text, n_values in valid_cases.items()
        for i in range(n_values)
    ]
    assert tuples(result.values, "file", "place") == sorted(expected_positions)


def test_corrupt_export_is_rejected_and_valid_export_overwrites_table(spark, tmp_path):
    files = {
        "first": b'[{"reference":"1-1"},7]',
        "cut": b'[{"reference":"1-2"},{"ref',
        "none": b"",
        "empty": b"[]",
    }
    input_dir = write_files(tmp_path, files)
    database = Database(spark, tmp_path / "out")

    def load_export(name: str) -> list:
        return tuples(
            ingest.load_large_export(spark, input_dir / name, tmp_path / "out"),
            "place",
            "reference",
        )

    assert load_export("first") == [(1, "1-1")]
    assert tuples(
        database.table("contributions").quarantine(), "record_no", "reason"
    ) == [(2, "not an object")]
    assert (
        load_export("cut") == load_export("none") == []
        and database.table("contributions").read().count() == 1
    )
    assert tuples(database.table("rejected_records").read(), "file_name") == [
        (f"{input_dir}/cut",),
        (f"{input_dir}/none",),
    ]
    assert load_export("empty") == tuples(database.table("contributions").read()) == []


def test_salvage_recovers_only_complete_values_before_first_error(spark, tmp_path):
    values = ['{"a":1}', '{"b":[{"c":"' + "}" * 900 + '\\"},{"}]}', '{"é":{}}']
    expected_counts = {
        b'[{"a":1},{a},{"b":2}]': 1,
        b'[{"a":1}][{"b":2}]': 1,
        b'[,{"a":1}]': 0,
        b'{"a":1} x {"b":2}': 1,
    }
    for text in (f"[{','.join(values)}]".encode(), "\n".join(values).encode()):
        for length in (*range(1, 24), 500, *range(len(text) - 24, len(text) + 1)):
            expected_counts[text[:length]] = sum(
                value.encode() in text[:length] for value in values
            )
    input_dir = write_files(
        tmp_path, {f"{i}.json": content for i, content in enumerate(expected_counts)}
    )
    file_keys = dict(
        tuples(
            spark.read.format("binaryFile").load(str(input_dir)),
            "content",
            byte_ranges.file_key(),
        )
    )
    with override_split_size(spark, 300):
        result = json_ranges.split_exports(Location(spark, input_dir), salvage=True)
    assert [
        (file_key, position, payload.lstrip())
        for file_key, position, payload in tuples(result.values)
    ] == sorted(
        (
            file_keys[content],
            position,
            f"[{value}]" if content.startswith(b"[") else value,
        )
        for content, n_values in expected_counts.items()
        for position, value in enumerate(values[:n_values], 1)
    )
    # Valid files: the complete array, and each JSON Lines prefix ending after an object, with or without its newline.
    assert len(result.sound) == 6 and len(result.damage) == len(expected_counts) - 6


def test_salvaged_forms_are_upserted_without_overwriting_table(spark, tmp_path):
    truncated_json = b'[{"reference":"1-1","title":"new"},7,{"reference":"1-3"},{"reference":"1-2","title":"lost"'
    input_dir = write_files(tmp_path, {"cut.json": truncated_json})
    salvaged_df = ingest.salvage_export(
        spark, input_dir / "cut.json", tmp_path / "saved"
    )
    assert tuples(salvaged_df, "place", "reference") == [(1, "1-1"), (3, "1-3")]
    assert tuples(
        Catalog(spark, tmp_path / "saved")["rejected_records"], "file_name"
    ) == [(f"{input_dir}/cut.json",)]

    existing_rows = [
        {"load_no": load_no, "reference": f"1-{load_no}", "title": "old"}
        for load_no in (1, 2)
    ]
    data_dirs = [
        tmp_path / "saved",
        write_tables(tmp_path / "data", contributions=existing_rows),
    ]
    merged_df = ingest.merge_contribution_exports(spark, data_dirs, tmp_path / "out")
    assert tuples(merged_df, "reference", "title") == [
        ("1-1", "new"),
        ("1-2", "old"),
        ("1-3", None),
    ]


def test_large_and_small_file_imports_produce_same_results(
    spark, tmp_path, monkeypatch
):
    payloads = generate_export_texts(2, 30)
    files = {
        "exports/a.json": f"[{','.join(payloads[:10])},7]".encode(),
        "exports/b.json": "\n".join(payloads[10:20]).encode(),
        "exports/c [cut].json": b'{"id": "saved"}\n{"cut\n{"id": "too"}',
        "exports/d.json": b"{}",
        "authors/forms.csv.gz": AUTHOR_FILES[0],
        "annotations/tags.csv": ANNOTATION_FILE,
    }
    input_dir = write_files(tmp_path / "delivered", files)

    def import_and_collect(raw_dir) -> tuple:
        ingest.import_deliveries(spark, input_dir, raw_dir)
        forms_df = ingest.ingest_contributions(spark, raw_dir).orderBy(
            "record_no", "document_no"
        )
        rejections = tuples(
            ingest.rejected_inputs(spark, raw_dir).drop("first_record_no")
        )
        return (
            records(forms_df.drop("record_no", "document_no")),
            rejections,
            tuples(ingest.extract_authors(spark, raw_dir)),
        )

    small_file_result = import_and_collect(tmp_path / "small")
    monkeypatch.setattr(deliveries, "MAX_BYTES_READ_WHOLE", 10)
    assert import_and_collect(tmp_path / "large") == small_file_result
    raw_catalog = Catalog(spark, tmp_path / "large")
    assert (
        len(group_rows(records(raw_catalog["export_records"]), "file_name")["a.json"])
        == 11
    )
    assert set(tuples(raw_catalog["csv_files"], "content")) == {(None,)}


MIXED_LINE_ENDS = b'title,authorId,authorType,authorZipCode\r\nx\ry,a\rb,"c\rd\r\ne","01100"\n#,#, ,1,2\r\n'
CSV_CASES = {
    "authors": (
        ingest.extract_authors,
        [*AUTHOR_FILES, gzip.compress(MIXED_LINE_ENDS), gzip.compress(b"")],
    ),
    "annotations": (
        ingest.load_annotations,
        [ANNOTATION_FILE, ANNOTATION_FILE.replace(b"\n", b"\r\n"), b"", b"\xe9"],
    ),
}


@pytest.mark.parametrize("kind", CSV_CASES)
def test_direct_csv_scan_matches_raw_table_rows_and_quarantine(spark, tmp_path, kind):
    job, contents = CSV_CASES[kind]
    suffix = ".gz" if kind == "authors" else ""
    rows = [
        (*row[:2], f"a+b {row[2]}{suffix}", row[3])
        for row in csv_files(kind, *contents)
    ]
    input_dir = write_files(
        tmp_path / "delivered",
        {f"{kind}/{name}": content for *_, name, content in rows},
    )

    def run_job(data_dir, output_dir) -> tuple:
        accepted_rows = tuples(job(spark, data_dir, output_dir))
        return accepted_rows, Counter(
            tuples(
                Database(spark, output_dir).table(kind).quarantine(),
                "file_name",
                "reason",
            )
        )

    with scans_of(spark, "content:binary") as binary_scans:
        direct_result = run_job(input_dir, tmp_path / "scanned")
    assert not binary_scans and direct_result == run_job(
        write_tables(tmp_path / "data", csv_files=rows), tmp_path / "given"
    )


CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "é",
    "a",
    " ",
    "\x00",
]


@trials(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=30))
def test_record_boundaries_match_csv_parser(fragments):
    content = "".join([*fragments, "\n"]).encode()
    segments = csv_ranges._split_range([content], csv_ranges._ParserState(False, 0))
    actual = [
        (record_no, fields or csv_ranges._fields(io.BytesIO(text)))
        for record_no, fields, text in segments
    ]
    assert actual == list(
        enumerate(csv_lines.parse_lines(map(bytes.decode, io.BytesIO(content))))
    )


def test_csv_records_and_numbering_are_independent_of_split_boundaries(spark, tmp_path):
    rng = Random(0)
    contents = [
        "".join(rng.choices(CSV_FRAGMENTS, k=200)).encode() + b"\n" for _ in range(12)
    ]
    contents += [
        b'\xef\xbb\xbf"long\nheader"\n"'
        + b"looks,like,a,record\n" * 20
        + b'",1\nno,line,end',
        b"header",
    ]
    contents += [b"a\n" * 50 + b"\xe9\n" + b"b\n" * 50]
    rows = csv_files("annotations", *contents)
    input_dir = write_files(
        tmp_path / "delivered", {name: content for *_, name, content in rows}
    )
    expected_df = delimited.read_records(
        Catalog(spark, write_tables(tmp_path / "data", csv_files=rows))["csv_files"]
    )
    with override_split_size(spark, 17):
        actual_df = csv_ranges.split_records(spark, [str(input_dir)])
    assert Counter(map(repr, records(actual_df))) == Counter(
        map(repr, records(expected_df))
    )


def test_csv_file_is_split_across_tasks_and_unclosed_quote_hits_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 2000)
    valid_records = b"".join(b'1,1-%d,q,"two\nlines",7,1\n' % i for i in range(300))
    write_files(
        tmp_path,
        {
            "tags [1].csv": b"header\n"
            + valid_records
            + b'1,"never closed\n'
            + b"1,1-1,q,t,7,1\n" * 300
        },
    )
    with override_split_size(spark, 1000):
        lines_df = byte_ranges.scan_ranges(spark, [str(tmp_path)], b"\n")
        assert largest_task_share(lines_df, "true") < 0.2
        annotations_df = ingest.load_large_annotations(
            spark, tmp_path / "tags [1].csv", tmp_path / "out"
        )
    assert tuples(annotations_df) == sorted(
        ("1", f"1-{i}", "q", "two\nlines", 7, 1.0) for i in range(300)
    )
    quarantine_df = Database(spark, tmp_path / "out").table("annotations").quarantine()
    assert tuples(quarantine_df) == [("tags [1].csv", 301, "too long", None)]


def test_large_and_small_csv_deliveries_load_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "MAX_BYTES_PER_TASK", 100)
    files = {
        "annotations/a+b large.csv": ANNOTATION_FILE,
        "annotations/small.csv": b"header\n2,2-1,q,bus,1,1\n",
    }
    annotations_df = ingest.load_annotations(
        spark, write_files(tmp_path / "delivered", files), tmp_path / "out"
    )
    assert tuples(annotations_df, "tag") == [
        ("",),
        ("bus",),
        ("t",),
        ('two\nlines, "quoted"',),
    ]
    quarantine_df = Database(spark, tmp_path / "out").table("annotations").quarantine()
    assert tuples(quarantine_df, "file_name", "record_no") == [
        ("a+b large.csv", record_no) for record_no in range(4, 11)
    ]


@pytest.mark.parametrize("job", [ingest.load_large_annotations, ingest.salvage_export])
def test_empty_file_returns_no_rows(spark, tmp_path, job):
    assert (
        tuples(
            job(
                spark, write_files(tmp_path, {"empty": b""}) / "empty", tmp_path / "out"
            )
        )
        == []
    )
