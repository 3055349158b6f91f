"""Random test tables with a high rate of edge cases. All names and texts are synthetic."""

import json
from datetime import UTC, datetime
from random import Random

from tests.support import LONG_QUESTION

POSTCODES = [
    "01100",
    "01200",
    "01300",
    "01400",
    "02100",
    "13001",
    "1301",
    "20100",
    "69009",
    "75015",
    "97139",
    "98800",
]
EDGE_CASE_POSTCODES = [
    None,
    "",
    "00000",
    "75",
    "750150",
    "97",
    "971",
    "1100",
    "01 100",
    "01100\n",
    "99999",
    "AB123",
    "０１１００",
]
ANSWERS = [
    *(None, "", " ", "\u00a0\u2028\x1c\x85", "\u200b"),
    *("Oui", "OUI", "non", "Non", "oui ", "non\n", "a", "ß", "ßa", "ÿa"),
    "l’état , c’est 5% .  Et “x^2” &amp;gt; «y» \\ {z}_~#$",
    "cœur à 5€\r\nsuite 😀😀 e\u0301 2019. Fin\x7f\x01",
    "transports impôts services écoles " * 50,
]
TIMES = [
    *(
        None,
        "",
        "14/02/2023",
        "2023-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "2023-02-03",
        "2023-02-03 24:00:00",
    ),
    *(
        "2023-02-03 10:00:00",
        "2023-02-03 10:30:00",
        "2023-02-03T11:00:01Z",
        "2023-02-03 11:29:59",
        "2023-2-3 1:2:3",
    ),
    *("2023-02-05T23:59:59.250+11:00", "2023-02-06 00:10:00", "2023-03-26 02:30:00"),
]
SURNAMES = ["Le Gall", "Le_Gall", "Éric", "d'Œuf", "Zed", "a,b", "Læ-Bas", None]
READERS = [
    "01",
    "20",
    "2A",
    "75",
    "971",
    "01100",
    "75015",
    "99999",
    "",
    ",",
    "Zed,",
    "Zed,Ana",
    "Le_Gall,Ana",
    "x/y,z",
]
TAGS = [None, "", "bus", "Bus", "bus ", "école", "impôt"]
QUESTION_IDS = [None, "q1", "q1", "q2", "q3"]


def generate_edge_case_tables(seed: int, n_rows: int = 900) -> dict[str, list]:
    """Generate all row-based (non-file) tables. Each key column has a hot key covering about a third of the rows."""
    rng = Random(seed)
    choice = rng.choice

    def skewed_choice(values: list) -> object:
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def generate_ids() -> list[int]:
        return rng.sample(range(-n_rows * 20, n_rows * 20), n_rows)

    references = [
        f"{theme}-{number}" for theme in "1234" for number in range(n_rows // 8)
    ]
    references += [None, None, "", "1", "5-1", "x", "４-1", "4é%"] * 3
    authors = [f"u{number}" for number in range(60)] + [None, None, ""]

    def make_response() -> dict | None:
        question = choice(
            [
                None,
                "Pourquoi ?",
                "Si oui, de quelle manière ?",
                "é" * 24,
                "é" * 25,
                LONG_QUESTION,
            ]
        )
        return choice(
            [
                None,
                *[
                    {
                        "question_id": choice(QUESTION_IDS),
                        "question": question,
                        "answer": choice(ANSWERS),
                    }
                ]
                * 9,
            ]
        )

    def make_contribution() -> dict:
        return {
            "contribution_id": skewed_choice(["same", None, *map(str, range(300))]),
            "reference": skewed_choice(references),
            "title": "\n" * 25_000 if rng.random() < 0.02 else choice(ANSWERS),
            "published_at": choice(TIMES),
            "author_id": skewed_choice(authors),
            "author_type": choice([None, "", "Particulier"]),
            "postcode": skewed_choice(["75015", *POSTCODES * 2, *EDGE_CASE_POSTCODES]),
            "responses": (
                None
                if rng.random() < 0.05
                else [make_response() for _ in range(rng.randrange(6))]
            ),
        }

    def make_export_record() -> dict:
        row = make_contribution()
        responses = row["responses"] and [
            item
            and {
                "questionId": item["question_id"],
                "value": {"value": 1},
                "formattedValue": item["answer"],
            }
            for item in row["responses"]
        ]
        return {
            "id": row["contribution_id"],
            "reference": choice([row["reference"], f"2-new{rng.randrange(9)}"]),
            "authorId": choice([row["author_id"], "newcomer"]),
            "authorZipCode": choice([row["postcode"], 75015]),
            "responses": choice(
                [responses, responses, responses, "none", {"questionId": "q1"}]
            ),
        }

    def make_payload() -> str | None:
        value = choice(
            [
                make_export_record(),
                make_export_record(),
                make_export_record(),
                [make_export_record(), 7, make_export_record(), None],
                [],
                "text",
            ]
        )
        text = json.dumps(
            value, indent=choice([None, 1]), ensure_ascii=choice([True, False])
        )
        return choice([*[text] * 8, text[:-2], text + "}", None, ""])

    timestamps = [None, *(datetime(2023, 2, day, tzinfo=UTC) for day in (1, 2, 3))]
    contribution_pool = [make_contribution() for _ in range(n_rows)]
    depts = ["1", "01", "2", "13", "75", "2A", "ZA", "ZN", "971", None]
    districts = ["1", "2", "003", None]
    communes = ["55", "56", "101", "1001", "", None]
    commune_codes = [
        dept + commune
        for dept in ("01", "02", "13", "2A", "97", "98", "71")
        for commune in ("055", "101", "001")
    ]
    return {
        "contributions": [
            choice(contribution_pool) | {"load_no": load_no}
            for load_no in generate_ids()
        ],
        "export_records": [
            (
                row_id,
                "export.json",
                datetime(2023, 2, rng.randint(1, 3), tzinfo=UTC),
                make_payload(),
            )
            for row_id in generate_ids()[:120]
        ],
        "ledger": [
            (
                row_id,
                skewed_choice(["Zed,Ana", *READERS]),
                skewed_choice(references + ["1-none"]),
            )
            for row_id in generate_ids()
        ],
        "annotations": [
            (
                None,
                skewed_choice(references[:40] + [None, "1-none"]),
                choice(QUESTION_IDS),
                choice(TAGS),
                skewed_choice([*range(9), None]),
                choice(
                    [
                        None,
                        0.0,
                        0.5,
                        2.0,
                        -1.0,
                        float("nan"),
                        float("inf"),
                        float("-inf"),
                    ]
                ),
            )
            for _ in range(n_rows)
        ],
        "meeting_docs": [
            (
                skewed_choice(POSTCODES + [None]),
                choice([None, "", "BOURG", "Bourg"]),
                choice([None, "01/03/2023", "02/03/2023"]),
                choice([None, "Mairie"]),
                choice([None, "/a", "/b", "/é"]),
                choice([None, "A"]),
            )
            for _ in range(80)
        ],
        "district_communes": [
            {
                "dept": choice(depts),
                "commune": choice(communes),
                "district": choice(districts),
            }
            for _ in range(120)
        ],
        "postal_communes": [
            (
                choice([*commune_codes, None]),
                choice([None, "BOURG", "AMONT, BAS", "Île"]),
                choice([*POSTCODES, "", None]),
                choice([None, 1.5, -61.25]),
                choice([None, 45.0, 16.5]),
            )
            for _ in range(36)
        ],
        "recipients": [
            (
                choice(["01", "02", "13", "75", "75", "ZA", "ZN", "ZZ", "1", None]),
                choice(["01", "01", "02", "03", "1", None]),
                choice(SURNAMES),
                choice(["Ana", "Jean Éloi", None]),
                choice(["M", "F", "m", None]),
            )
            for _ in range(30)
        ],
        "departments": [
            (
                choice(["01", "2A", "20", "75", "971", None]),
                choice([None, "Val", "Côte_d'Or"]),
            )
            for _ in range(12)
        ],
        "withdrawals": [
            (
                row_id,
                skewed_choice(references[::5] + [None, "1-none"]),
                choice(timestamps),
            )
            for row_id in range(120)
        ],
        "reinstatements": [
            (
                row_id,
                skewed_choice(references[::10] + [None, "1-1"]),
                choice(timestamps),
            )
            for row_id in range(60)
        ],
    }
