"""Tests for ingesting delivered files. All test files, including the intentionally corrupt ones, are synthetic."""

import gzip
import json
import os
import time
from datetime import UTC, datetime
from random import Random

import pytest

from readingpacks.plans import assignments, checks, ingest, places, statistics
from readingpacks.sources import json_values, listing
from readingpacks.sources.catalog import Catalog, Database
from readingpacks.sources.exports import split_json_values
from readingpacks.sources.schemas import INPUT_SCHEMAS, REPORT_FIELDS
from tests.support import (
    entries,
    form,
    with_load_numbers,
    read_table,
    records,
    make_registers,
    settings,
    stopping_at,
    tuples,
    write_tables,
)


def day(day_of_month):
    return datetime(2023, 2, day_of_month, tzinfo=UTC)


def exports(*payloads):
    return [
        (record_no, "export.json", day(1), payload)
        for record_no, payload in enumerate(payloads, 1)
    ]


def csv_files(kind, *contents):
    return [
        (file_no, kind, f"{file_no}.csv", content)
        for file_no, content in enumerate(contents, 1)
    ]


PAYLOADS = (
    '{"id": 1.50, "authorZipCode": 1e3, "title": "a\\": 1", "origin": {"id": "inner"}}',
    ' \n[7, {"id": "b", "responses": "none"}, "{\\"id\\": \\"text\\"}", [{"id": "nested"}], {"responses": []}]',
    '{"responses": [null, 3, {"questionId": 44, "value": {"a": 1}, "formattedValue": "Oui"}], "id": "c"}',
    '{"id": "cut", "title": "of',
    '{"id": "trailing"} x',
    '{"id": "one"}, {"id": "two"}',
    '[{"id": "one"}], [{"id": "two"}]',
    "{'id': 'single'}",
    '{"id": NaN}',
    '{"id": 01}',
    *("42", "null", "", None),
)


def test_forms_are_parsed_strictly_and_invalid_payloads_are_quarantined(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", export_records=exports(*PAYLOADS, "[]"))
    forms_df = ingest.ingest_contributions(spark, data_dir, tmp_path / "out")
    null_response = {"question_id": None, "question": None, "answer": None}
    assert tuples(
        forms_df,
        "record_no",
        "document_no",
        "contribution_id",
        "postcode",
        "title",
        "responses",
    ) == [
        (1, 1, "1.50", "1e3", 'a": 1', None),
        (2, 2, "b", None, None, None),
        (2, 5, None, None, None, []),
        (
            3,
            1,
            "c",
            None,
            None,
            [
                null_response,
                null_response,
                null_response | {"question_id": "44", "answer": "Oui"},
            ],
        ),
    ]
    quarantined_rows = tuples(
        Database(spark, tmp_path / "out").table("contributions").quarantine(),
        "record_no",
        "content",
    )
    assert quarantined_rows == [
        (2, None),
        (2, None),
        (2, PAYLOADS[1]),
        *enumerate(PAYLOADS[3:], 4),
    ]
    form_keys = tuples(forms_df, "record_no", "document_no")
    assert (
        tuples(ingest.strip_value_fields(spark, data_dir), "record_no", "document_no")
        == form_keys
    )


def test_edge_case_payloads_are_validated_consistently(spark, tmp_path):
    def make_nested_payload(member):
        return (
            '{"id":"deep","x":'
            + '[{"a":' * 20_000
            + f"{{{member}}}"
            + "}]" * 20_000
            + "}"
        )

    data_dir = write_tables(
        tmp_path,
        export_records=exports(
            '[{"id":"ok"},{"id":"b","x":1,"x":2},7]',
            '{"id":"first","id":"a","x":1,"x":2,"responses":"none"}',
            r'{"i\u0064":1.50}',
            make_nested_payload('"value":1'),
            '{"id":"forged"}],[{"id":"end of payload"}]]} junk',
            '[1]],"lists":[[{"id":"forged"}]',
            make_nested_payload('"value":1,'),
        ),
    )
    forms_df = ingest.ingest_contributions(spark, data_dir)
    assert tuples(
        forms_df, "record_no", "document_no", "contribution_id", "responses"
    ) == [
        (1, 1, "ok", None),
        (1, 2, "b", None),
        (2, 1, "a", None),
        (3, 1, "1.50", None),
        (4, 1, "deep", None),
    ]
    assert tuples(
        ingest.strip_value_fields(spark, data_dir),
        "record_no",
        "document_no",
        "document",
        "n_removed",
    ) == [
        (1, 1, '{"id":"ok"}', 0),
        (1, 2, '{"id":"b","x":1,"x":2}', 0),
        (2, 1, '{"id":"first","id":"a","x":1,"x":2,"responses":"none"}', 0),
        (3, 1, '{"id":1.50}', 0),
        (4, 1, make_nested_payload(""), 1),
    ]


def generate_corrupt_payloads(n_payloads):
    """Yield fuzzed copies of valid payloads, each with up to three insertions, deletions or replacements."""
    rng = Random(0)
    valid_payloads = [
        *PAYLOADS[:3],
        '[{"id": "a", "x": {"y": [1, {}]}}, {"responses": [{"value": -0.5e1}]}]',
    ]
    fragments = [
        *'{}[]",:\\ \n\f01.e-',
        "",
        "",
        "",
        "null",
        "true",
        '""',
        r"\u0041",
        '"id":',
        '"responses":',
        "],[",
    ]
    for _ in range(n_payloads):
        payload = rng.choice(valid_payloads)
        for _ in range(rng.randrange(1, 4)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(fragments)
                + payload[offset + rng.randrange(3) :]
            )
        yield payload


def test_loading_and_stripping_accept_the_same_documents(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, export_records=exports(*generate_corrupt_payloads(6000))
    )
    accepted_keys = tuples(
        ingest.strip_value_fields(spark, data_dir), "record_no", "document_no"
    )
    assert len(accepted_keys) > 500
    assert (
        tuples(ingest.ingest_contributions(spark, data_dir), "record_no", "document_no")
        == accepted_keys
    )


def test_json_validation_is_independent_of_nesting_depth():
    def try_compact(text):
        try:
            return json_values.compact(json_values.parse(text))[0]
        except ValueError:
            return None

    nested_array = "[" * 15_000 + "]" * 15_000
    for payload in generate_corrupt_payloads(40):
        shallow_result = try_compact(f"[0,{payload}]")
        assert try_compact(f"[{nested_array},{payload}]") == (
            shallow_result and shallow_result.replace("0", nested_array, 1)
        )


def test_stripping_removes_only_value_fields(spark, tmp_path):
    payload = r"""{
        "z": [{"value": {"value": 1}, "formattedValue": "the \"value\": \u00e9\/\u001F\n"}, [{"val\u0075e": 2}]],
        "Value": 1.50, "big": 1E400, "z": [null, true, {}], "value": null
    }"""
    expected = r'{"z":[{"formattedValue":"the \"value\": é/\u001f\n"},[{}]],"Value":1.50,"big":1E400,"z":[null,true,{}]}'
    data_dir = write_tables(
        tmp_path,
        export_records=exports(payload, expected, '{"a": "\\ud83d\\ude00\\ud83d"}'),
    )
    assert tuples(ingest.strip_value_fields(spark, data_dir)) == [
        (1, 1, expected, 3, len(expected)),
        (2, 1, expected, 0, len(expected)),
        (3, 1, '{"a":"😀?"}', 0, 10),
    ]


def test_stripped_forms_load_same_rows_as_originals(spark, sample, tmp_path):
    stripped_documents = [
        document
        for _, _, document, *_ in tuples(ingest.strip_value_fields(spark, sample))
    ]
    reloaded_df = ingest.ingest_contributions(
        spark, write_tables(tmp_path, export_records=exports(*stripped_documents))
    )
    assert [row[2:] for row in tuples(reloaded_df)] == [
        row[2:] for row in tuples(ingest.ingest_contributions(spark, sample))
    ]


def test_splits_concatenated_json_values():
    text = '{"a": 1}{"b": "}"}\n[\n  {"c": 3}\n]\n{"cut": \n{"d": 4} 5\n'
    assert list(split_json_values(text)) == [
        '{"a": 1}',
        '{"b": "}"}',
        '[\n  {"c": 3}\n]',
        '{"cut": ',
        '{"d": 4}',
        "5",
    ]


AUTHOR_FILES = (
    gzip.compress(
        '\ufeffauthorId,authorType,authorZipCode\r\na,"",01100\r\n\r\nb\\,Élu\r\n'.encode()
    ),
    gzip.compress(
        f'text,authorZipCode,authorId,authorType\n"{"x" * 250_000}\n,""",01100,a,\n,"0,2",a,\n'.encode()
    ),
    gzip.compress(b"authorId,authorType,authorZipCode\n" + b"cut,off,01100\n" * 50)[
        :-6
    ],
    gzip.compress(b"authorId,authorType\nno,postcode\n"),
    gzip.compress(b"authorId,authorType,authorZipCode\nlatin,\xe9,01100\n"),
    b"authorId,authorType,authorZipCode\nnot,gzipped,01100\n",
)


def test_authors_are_extracted_only_from_valid_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", csv_files=csv_files("authors", *AUTHOR_FILES)
    )
    authors_df = ingest.extract_authors(spark, data_dir, tmp_path / "out")
    database = Database(spark, tmp_path / "out")
    assert tuples(authors_df) == [
        ("a", None, "0,2"),
        ("a", None, "01100"),
        ("b\\", "Élu", None),
    ]
    assert tuples(database.export("authors").read(authors_df.schema)) == tuples(
        authors_df
    )
    assert tuples(database.table("authors").quarantine(), "file_name", "reason") == [
        ("3.csv", "damaged archive"),
        ("4.csv", "no column authorZipCode"),
        ("5.csv", "not UTF-8"),
        ("6.csv", "damaged archive"),
    ]


def test_bare_carriage_return_does_not_terminate_record(spark, tmp_path):
    content = gzip.compress(
        b'title,authorId,authorType,authorZipCode\r\nx\ry,a\rb,"c\rd\r\ne",01100\r\n'
    )
    data_dir = write_tables(tmp_path, csv_files=csv_files("authors", content))
    assert tuples(ingest.extract_authors(spark, data_dir)) == [
        ("a\rb", "c\rd\r\ne", "01100")
    ]


def test_authors_are_reconciled_with_contributions(spark, tmp_path):
    authors_csv = b"authorId,authorType,authorZipCode\nsame,x,2\nsame,y,1\nmoved,,1\ncsv,,\n,,1\nbare,,\n"
    stored_authors = [
        ("same", "1"),
        ("same", "2"),
        ("same", ""),
        ("moved", "2"),
        ("stored", "1"),
        (None, "1"),
        ("bare", None),
    ]
    data_dir = write_tables(
        tmp_path,
        csv_files=csv_files("authors", gzip.compress(authors_csv)),
        contributions=with_load_numbers(
            form("1-1", postcode, author_id=author)
            for author, postcode in stored_authors
        ),
    )
    assert tuples(checks.author_reconciliation(spark, data_dir)) == [
        ("bare", [], [], "same"),
        ("csv", [], [], "csv_only"),
        ("moved", ["1"], ["2"], "different"),
        ("same", ["1", "2"], ["1", "2"], "same"),
        ("stored", [], ["1"], "stored_only"),
    ]


ANNOTATION_FILE = (
    b'a,b,c,d,e,f\n1,1-1,q,"two\nlines, ""quoted""",7,0.5\n,,,"",,\n1,1-1,q,t,-7,1e1\n'
    b'1,1-1,q,t,7\n1,1-1,q,t,7,1,x\n1,1-1,q,t,1.5,1\n1,1-1,q,t,99999999999999999999,1\n1,1-1,q,t,"",1\n'
    b'1,1-1,q,t,7,"0,5"\n1,1-1,q,t,7,1d\n'
)


def test_invalid_annotations_are_rejected_per_record(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", csv_files=csv_files("annotations", ANNOTATION_FILE, b"")
    )
    ingest.load_annotations(spark, data_dir, tmp_path / "out")
    assert tuples(ingest.load_annotations(spark, data_dir, tmp_path / "out")) == [
        (None, None, None, "", None, None),
        ("1", "1-1", "q", "t", -7, 10.0),
        ("1", "1-1", "q", 'two\nlines, "quoted"', 7, 0.5),
    ]
    reasons = tuples(
        Database(spark, tmp_path / "out").table("annotations").quarantine(),
        "record_no",
        "reason",
    )
    assert reasons == list(
        enumerate(["not 6 fields"] * 2 + ["bad annotator"] * 3 + ["bad weight"] * 2, 4)
    )


def test_rejections_are_counted_per_file_and_reason(spark, tmp_path):
    files = [
        (1, "annotations", "tags.csv", ANNOTATION_FILE),
        (2, "authors", "forms.csv.gz", AUTHOR_FILES[2]),
    ]
    data_dir = write_tables(
        tmp_path,
        csv_files=files,
        export_records=exports('{"reference": "1-1"}', "{", "{}", "1", "["),
    )
    assert tuples(ingest.rejected_inputs(spark, data_dir)) == [
        ("annotations", "tags.csv", "bad annotator", 3, 6),
        ("annotations", "tags.csv", "bad weight", 2, 9),
        ("annotations", "tags.csv", "not 6 fields", 2, 4),
        ("authors", "forms.csv.gz", "damaged archive", 1, None),
        ("contributions", "export.json", "no reference", 1, 3),
        ("contributions", "export.json", "not an object", 1, 4),
        ("contributions", "export.json", "not one JSON value", 2, 2),
    ]


def test_district_codes_are_zero_padded(spark, tmp_path):
    content = 'a,b,c,d,e,f,g\n1, Val ,4,"Île, ""bas""\nbis",2,,""\n971,,1234,,003,,\n,,4,,,,\n'.encode()
    data_dir = write_tables(tmp_path, registry_files=[("districts.csv", content)])
    assert tuples(ingest.load_district_table(spark, data_dir)) == [
        (None,) * 7,
        ("01", " Val ", "01004", 'Île, "bas"\nbis', "02", None, ""),
        ("71", None, "71234", None, "03", None, None),
    ]


def test_district_load_fails_on_missing_fields(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        registry_files=[("districts.csv", b"a,b,c,d,e,f,g\n1,,4,,2,,\n1,,4\n")],
    )
    with pytest.raises(Exception, match="districts.csv: record 2 has 3 fields, not 7"):
        ingest.load_district_table(spark, data_dir, tmp_path / "out")
    assert not Database(spark, tmp_path / "out").table("district_communes").exists()


def test_postal_points_map_boroughs_to_parent_commune(spark, tmp_path):
    borough = {
        "code_commune_insee": "75101",
        "nom_de_la_commune": "CITÉ",
        "code_postal": "75001",
    }
    features = [
        {
            "properties": borough,
            "geometry": {"type": "Point", "coordinates": [2, 48.5]},
        },
        {"properties": {"code_commune_insee": "01004"}, "geometry": None},
        {},
    ]
    content = json.dumps({"features": features}, indent=1, ensure_ascii=False).encode(
        "utf-8-sig"
    )
    data_dir = write_tables(tmp_path, registry_files=[("postcodes.geojson", content)])
    assert tuples(ingest.load_postal_points(spark, data_dir)) == [
        (None,) * 5,
        ("01004", None, None, None, None),
        ("75056", "CITÉ", "75001", 2.0, 48.5),
    ]


def test_recipient_register_is_converted_to_utf8(spark, tmp_path):
    content = "édition\r\nheader\r\n01\tx\t1\tx\tLe Gall \tÉloïse\tF\tx\tx\r\n\r\n2A\tx\t\tx\tZed\n".encode(
        "latin-1"
    )
    data_dir = write_tables(
        tmp_path / "data", registry_files=[("recipients.tsv", content)]
    )
    recipients_df = ingest.load_recipient_register(spark, data_dir, tmp_path / "out")
    assert tuples(recipients_df) == [
        ("01", "1", "Le Gall ", "Éloïse", "F"),
        ("2A", None, "Zed", None, None),
    ]
    assert tuples(
        Database(spark, tmp_path / "out")
        .export("recipients")
        .read(recipients_df.schema)
    ) == tuples(recipients_df)


def make_listing_row(
    links,
    organiser="Mairie",
    town='<i class="cellule-uppercase">BOURG</i>',
    row_class="ligne",
):
    cells = "".join(
        f'<div class="wide cellule">{cell}</div>'
        for cell in ("01500", " 1 mars ", links, organiser)
    )
    return f'<DIV CLASS="{row_class}">{town}{cells}</DIV>'


def test_report_links_are_scraped_from_malformed_html(spark, tmp_path):
    ignored_link = '<a href="/ignored">x</a>'
    html = "".join(
        [
            f"<p>Liste<br></span><script>'{make_listing_row(ignored_link)}'</script><!-- {make_listing_row(ignored_link)} -->",
            make_listing_row(ignored_link, row_class="ligne-titre"),
            make_listing_row(ignored_link, town=""),
            "<![odd]><![ ]><?x?><!x>",
            f'<div class="ligne"><b class="cellule-uppercase">X</b><b class="cellule">{ignored_link}</b></div>',
            make_listing_row(
                '<A HREF=" /a?x=1&amp;y\n"><b>1 < 2</b></A><a name="n">x</a><a href><img>x</a>',
                "Caf&eacute;",
            ),
            make_listing_row("<p><a href=/b>unclosed", "<b>two</b> nodes"),
            "<b>" * 5000,
        ]
    )
    data_dir = write_tables(
        tmp_path / "data",
        listing_pages=[(1, "u", day(1), html), (2, "u", day(1), None)],
    )
    links_df = ingest.scrape_meeting_listing(spark, data_dir, tmp_path / "out")
    meeting = ("01500", "BOURG", " 1 mars ")
    assert tuples(links_df) == [
        (1, 1, *meeting, "Café", "/a?x=1&y", "1 < 2"),
        (1, 2, *meeting, "Café", "", None),
        (1, 3, *meeting, None, "/b", "unclosed"),
    ]
    exported_df = (
        Database(spark, tmp_path / "out")
        .export("meeting_links")
        .read(INPUT_SCHEMAS["meeting_docs"])
    )
    assert tuples(exported_df) == tuples(links_df, *REPORT_FIELDS)


def test_scrapes_many_unclosed_rows_within_time_limit():
    cells = '<p class="cellule">01100</p><p class="cellule">1 mars</p><p class="cellule-uppercase">BOURG</p></stray>'
    row_template = (
        '<div class="ligne">'
        + cells
        + '<p class="cellule"><a href="{}">CR</a></p><p class="cellule">Mairie</p>'
    )
    start = time.process_time()
    reports = list(
        listing.parse_report_links("".join(map(row_template.format, range(5000))))
    )
    assert reports == [
        ("01100", "BOURG", "1 mars", "Mairie", str(i), "CR") for i in range(5000)
    ]
    assert time.process_time() - start < 5


def test_meeting_docs_are_upserted_from_latest_page(spark, tmp_path):
    def make_page(page_id, fetch_day, *docs):
        return (
            page_id,
            "u",
            day(fetch_day),
            make_listing_row(
                "".join(f'<a href="{url}">{doc}</a>' for url, doc in docs)
            ),
        )

    data_dir = write_tables(
        tmp_path / "data",
        meeting_docs=[
            {"url": "/a"},
            {"url": "/k", "doc": "a"},
            {"url": "/k", "town": "Z", "doc": "z"},
            {"doc": "x"},
        ],
        listing_pages=[
            make_page(9, 1, ("/a", "old"), ("/n", "new")),
            make_page(1, 2, ("/a", "first"), ("/a", "last")),
        ],
    )
    merged_rows = tuples(
        ingest.merge_meeting_docs(spark, data_dir, tmp_path / "out"),
        "url",
        "doc",
        "outcome",
    )
    assert merged_rows == [
        ("/a", "last", "updated"),
        ("/k", "z", "kept"),
        ("/n", "new", "inserted"),
    ]
    assert tuples(
        ingest.merge_meeting_docs(spark, data_dir, tmp_path / "out"), "url", "doc"
    ) == [row[:2] for row in merged_rows]


def test_merge_is_atomic_and_idempotent_and_ignores_stale_exports(spark, tmp_path):
    def write_delivery(name, export_day, answer):
        payload = json.dumps(
            [
                {"reference": "1-1", "responses": [{"formattedValue": answer}]},
                {"id": "nameless"},
            ]
        )
        contributions = with_load_numbers(
            [
                form("1-1", "01100", "stored"),
                form("1-2", None, "old"),
                form("1-2", None, "kept"),
            ]
        )
        export_records = [(1, "export.json", day(export_day), payload)]
        return write_tables(
            tmp_path / name, contributions=contributions, export_records=export_records
        )

    def read_contributions():
        return tuples(
            Catalog(spark, output_dir)["contributions"],
            "reference",
            "postcode",
            "responses.answer",
        )

    output_dir = tmp_path / "out"
    newer_dir = write_delivery("newer", 2, "newer")
    older_dir = write_delivery("older", 1, "older")
    with stopping_at("/contributions/00000002"):
        ingest.merge_contribution_exports(spark, newer_dir, output_dir)
    assert read_contributions() == [
        ("1-1", "01100", ["stored"]),
        ("1-2", None, ["kept"]),
    ]
    for data_dir in (newer_dir, newer_dir, older_dir):
        ingest.merge_contribution_exports(spark, data_dir, output_dir)
        assert read_contributions() == [
            ("1-1", None, ["newer"]),
            ("1-2", None, ["kept"]),
        ]
    assert tuples(
        Database(spark, output_dir).table("incoming_contributions").quarantine(),
        "reason",
    ) == [("no reference",)]


def test_prepare_database_recovers_from_interruption_and_feeds_downstream_jobs(
    spark, sample, tmp_path
):
    with stopping_at("/crosswalk/"):
        ingest.prepare_database(spark, sample, tmp_path)
    Database(spark, tmp_path).table("ledger").append(
        spark.createDataFrame([(1, "01", "1-1")], INPUT_SCHEMAS["ledger"])
    )
    assert dict(tuples(ingest.prepare_database(spark, sample, tmp_path))) == {
        "district_communes": ingest.load_district_table(spark, sample).count(),
        "postal_communes": ingest.load_postal_points(spark, sample).count(),
        "recipients": ingest.load_recipient_register(spark, sample).count(),
        "authors": ingest.extract_authors(spark, sample).count(),
        "annotations": ingest.load_annotations(spark, sample).count(),
        "contributions": ingest.ingest_contributions(spark, sample).count(),
        "crosswalk": places.build_crosswalk(spark, tmp_path).count(),
        "ranks": statistics.district_ranks(spark, tmp_path).count(),
        "map_layer": places.export_map_layer(spark, tmp_path).count(),
        "ledger": 1,
    }
    load_numbers = [
        row["load_no"] for row in records(Catalog(spark, tmp_path)["contributions"])
    ]
    assert len(set(load_numbers)) == len(load_numbers) > 0


def test_delivered_files_are_imported_into_raw_tables(spark, sample, tmp_path):
    files = {
        "exports/b.json": b'{"reference": "1-1", "title": "first"}\n{"cut\n{\n "reference": "1-2"\n}',
        "exports/a.json": b'[{"reference": "1-1", "title": "later"}]',
        "exports/sub folder/c.jsonl": b"".join(
            b'{"reference": "2-1", "title": "%d"}\n\n' % i for i in range(50)
        ),
        "authors/forms.csv.gz": AUTHOR_FILES[0],
        "annotations/tags.csv": ANNOTATION_FILE,
        "listings/page.html": make_listing_row('<a href="/a">é</a>').encode(),
    } | {
        f"registers/{row['file_name']}": row["content"]
        for row in read_table(sample, "registry_files")
    }
    for mtime_offset, (name, content) in enumerate(files.items()):
        path = tmp_path / "delivered" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (1e9 + mtime_offset, 1e9 + mtime_offset))

    raw_dir = tmp_path / "raw"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        counts = dict(
            tuples(ingest.import_deliveries(spark, tmp_path / "delivered", raw_dir))
        )
    assert counts == {
        "registry_files": 3,
        "csv_files": 2,
        "listing_pages": 1,
        "export_records": 54,
    }
    form_rows = tuples(
        ingest.ingest_contributions(spark, raw_dir), "record_no", "reference", "title"
    )
    jsonl_rows = [("2-1", str(i)) for i in range(50)]
    assert [row[1:] for row in form_rows] == [
        ("1-1", "first"),
        ("1-2", None),
        ("1-1", "later"),
        *jsonl_rows,
    ]
    assert tuples(ingest.merge_meeting_docs(spark, raw_dir), "url", "doc") == [
        ("/a", "é")
    ]
    assert ingest.extract_authors(spark, raw_dir).count() == 2


def test_register_update_impact_compares_new_and_current_registers(spark, tmp_path):
    commune_by_postcode = {
        "01100": "01001",
        "01300": "01001",
        "01400": "01002",
        "01200": "01003",
    }
    features = [
        {"properties": {"code_postal": postcode, "code_commune_insee": commune}}
        for postcode, commune in commune_by_postcode.items()
    ]
    recipient_lines = [
        f"01\t\t0{district_no}\t\t{name}\tA"
        for district_no, name in enumerate(("Moved", "Same", "New"), 1)
    ]
    data_dir = write_tables(
        tmp_path,
        registry_files=[
            ("districts.csv", b"header\n1,,1,,1,,\n1,,2,,2,,\n1,,3,,3,,\n"),
            ("postcodes.geojson", json.dumps({"features": features}).encode()),
            (
                "recipients.tsv",
                "\n".join(["preamble", "header", *recipient_lines]).encode(),
            ),
        ],
        contributions=with_load_numbers(
            [
                form("1-1", "01100"),
                form("1-2", "01200"),
                form("1-2", "01200"),
                form("2-3", "01200"),
            ]
        ),
        ledger=entries(
            [
                ("Moved,A", "1-1"),
                ("Moved,A", "1-2"),
                ("Moved,A", "1-2"),
                ("Same,A", "2-3"),
            ]
        ),
        **make_registers(Moved=["01100", "01200"], Same=["01400"], Gone=[]),
    )
    assert tuples(assignments.register_update_impact(spark, data_dir)) == [
        ("Gone,A", "left", 0, 0, 0, 0, 0),
        ("Moved,A", "redrawn", 1, 1, 0, 2, 1),
        ("New,A", "joined", 1, 0, 2, 0, 0),
    ]
