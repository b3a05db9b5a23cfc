"""Generate small input tables covering edge cases: ties, nulls, duplicates, unusual spellings and malformed files.

All data is synthetic, and the invalid values are intentional.
"""

import csv
import io
import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from shelfrank.sources.tables import REVIEW_HEADERS, SCHEMAS
from tests.support import make_arrow_table, timestamp_at

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{BYTE ORDER MARK}"

PRODUCTS = [
    *(f"p{index}" for index in range(45)),
    "P1",
    "",
    " p1",
    "é",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
PRODUCT_TYPES = (
    "desk lamp",
    "kettle",
    "headset",
    "backpack",
    "sprinkler",
    "cat fountain",
    "toaster",
)
PADDING = ("", "", "", " ", "\t", "\n", "\r\n", "\x1c", "\x85", NO_BREAK, WIDE_SPACE)
NUMBERS = (
    None,
    "",
    "0",
    "1",
    "-1",
    "-0",
    "-0.9",
    " 2 ",
    "3.",
    ".5",
    "+1",
    "1e2",
    "007",
    "4\n",
    "\t4",
    "٤",
    "TRUE",
    " False",
    "1,204",
    "999999999",
    "1000000000",
    "4.999",
)
SENTENCES = (
    "The {kind} is great.",
    "Not good, not bad!",
    "No... GREAT?",
    "never\nbad",
    "It broke.  Twice.",
    'A "good" {kind}\\',
    "Café au lait, très good.",
    "漢字 and \N{GRINNING FACE} good",
    "e\N{COMBINING ACUTE ACCENT}clair_2½",
    "a,b\r\nc\rd",
    "good2bad",
    "#1 <b>{kind}</b>",
    "Title: {kind} Review: none",
    "N/A",
    "%s {{0}}",
    "'",
    "long " * 260 + "good.",
)
LABELS = (
    "negative",
    "NEUTRAL",
    "Positive",
    "positive",
    "LABEL_0",
    "label_1",
    "LABEL_2",
    "label_3",
    " positive",
    "POS",
    None,
)
POLARITIES = {
    "great": 2,
    "good": 1,
    "bad": -1,
    "broke": -2,
    "très": 1,
    "not": -1,
    "none": 0,
}
SCORES = (
    None,
    math.nan,
    0.0,
    0.1,
    0.3,
    0.5,
    0.5,
    0.7,
    0.9,
    0.9,
    1.0,
    1.5,
    -0.2,
    math.inf,
)


def write_input_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=100,
        )
    return str(folder)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    reviews = _reviews(rng)
    tables = {
        "raw_reviews": reviews,
        "review_files": _files(rng, reviews),
        "sentiment_replies": _make_replies(rng, reviews),
        "review_vectors": [
            {
                "src_pos": row["src_pos"] + (rng.random() < 0.03),
                "embedding": _make_vector(
                    rng, 32, _get_product_type_index(row["product_id"])
                ),
            }
            for row in reviews
            if rng.random() < 0.9
        ],
        "category_vectors": _make_categories(rng),
        "product_listings": [
            {
                "listing_id": row["src_pos"],
                **row,
                "embedding": _make_vector(
                    rng, 24, _get_product_type_index(row["product_id"])
                ),
            }
            for row in reviews[:300]
        ],
        "model_calls": _calls(rng),
        "summary_drafts": _make_drafts(rng),
        "sentiment_words": [
            {"term": term, "polarity": polarity}
            for term, polarity in POLARITIES.items()
        ],
    }
    _add_tied_products(tables)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _get_product_type_index(product_id: str | None) -> int:
    return (
        PRODUCTS.index(product_id) % len(PRODUCT_TYPES) if product_id is not None else 0
    )


def _add_random_padding(rng: random.Random, text: str) -> str:
    return rng.choice(PADDING) + text + rng.choice(PADDING)


def _fields(rng: random.Random) -> dict:
    product_id = rng.choice([PRODUCTS[0]] * 20 + PRODUCTS + [None])
    product_type = PRODUCT_TYPES[_get_product_type_index(product_id)]
    product_index = PRODUCTS.index(product_id or "")
    text = " ".join(rng.sample(SENTENCES, rng.randrange(4))).format(kind=product_type)
    return {
        "product_id": product_id,
        "product_name": rng.choice(
            [f"Small {product_type} {product_index}"] * 6
            + [f"All-New {product_type} Fi-re"] * 6
            + [None, "nan", "NaN", "", " "]
        ),
        "asins": rng.choice(
            [
                None,
                ",",
                f"A{product_index // 2}",
                f"a{product_index}, {_add_random_padding(rng, f'A{(product_index + 1) // 2}' * (product_index < 30))}",
            ]
        ),
        "product_keys": rng.choice(
            [
                None,
                "",
                WIDE_SPACE,
                _add_random_padding(rng, f"{product_type}/{product_index}"),
            ]
        ),
        "image_urls": (
            rng.choice([None, "b.jpg", "B.jpg", ""]) if product_index % 3 else None
        ),
        "source_urls": None,
        "primary_categories": rng.choice(
            [None, "", "Home", "Home", "home", f"Home,{NO_BREAK}Home ,,Toys"]
        ),
        "date_added": rng.choice([None, "", "1"]),
        "date_updated": rng.choice([None, "", "1"]),
        "review_date": rng.choice(
            [
                None,
                "2023-01-31T23:59:59-05:00",
                "2023-02",
                "2022-12x",
                "2023-13-01",
                " 2023-03",
                "x\n2023-04",
            ]
        ),
        "username": rng.choice([None, "", "ann", "Ann", f"user{rng.randrange(99)}"]),
        "review_title": rng.choice(
            [
                None,
                *[
                    _add_random_padding(rng, title)
                    for title in ("", "", "Nice", "NICE", product_type, "?!")
                ]
                * 3,
            ]
        ),
        "review_text": None if rng.random() < 0.04 else _add_random_padding(rng, text),
        "rating": rng.choice(
            NUMBERS if rng.random() < 0.2 else ["1", "2.0", "3", "4", "5", "5.0"]
        ),
        "do_recommend": rng.choice([None, "true", "FALSE", "yes", "2", "-1"]),
        "did_purchase": rng.choice([None, "True ", "false"]),
        "num_helpful": rng.choice(NUMBERS),
    }


def _make_duplicate(rng: random.Random, row: dict) -> dict:
    new_fields = _fields(rng)
    return row | {
        name: new_fields[name]
        for name in rng.sample(["rating", "product_name", "num_helpful", "asins"], 2)
    }


def _reviews(rng: random.Random) -> list[dict]:
    rows = []
    for src_pos in [*rng.sample(range(-300, 6000, 3), 900), 2**40, 2**62]:
        load_index = rng.randrange(5)
        fields = (
            _make_duplicate(rng, rng.choice(rows))
            if rows and rng.random() < 0.2
            else _fields(rng)
        )
        rows.append(
            fields
            | {
                "src_pos": src_pos,
                "src_file": f"load{load_index}.csv",
                "loaded_at": timestamp_at(load_index * 30),
            }
        )
    return rows


def _make_replies(rng: random.Random, reviews: list[dict]) -> list[dict]:
    rows = []
    for reply_id in range(1900):
        review = rng.choice(reviews)
        delay = rng.choice([-1e-9, 0, 0, 0.0004, 1, 24, 24 + 1e-9, 100])
        scores = [
            {"label": rng.choice(LABELS), "score": rng.choice(SCORES)}
            for _ in range(rng.randrange(6))
        ]
        rows.append(
            {
                "reply_id": reply_id,
                "src_pos": review["src_pos"] + (rng.random() < 0.03),
                "scored_at": review["loaded_at"]
                + (timestamp_at(delay) - timestamp_at(0)),
                "scores": rng.choice([scores] * 8 + [None, [None, *scores]]),
            }
        )
    return rows + rng.choices(rows, k=100)


def _make_vector(rng: random.Random, size: int, axis: int) -> list | None:
    vector = [float(index == axis) + rng.gauss(0, 0.2) for index in range(size)]
    tied_vector = [1.0, 1.0] + [0.0] * (size - 2)
    edge_cases = [
        None,
        [],
        vector[1:],
        [*vector, 0.0],
        [0.0] * size,
        [-0.0] * size,
        tied_vector,
        [40 * value for value in vector],
    ]
    edge_cases += [
        [*vector[1:], value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return vector if rng.random() < 0.85 else rng.choice(edge_cases)


def _make_categories(rng: random.Random) -> list[dict]:
    rows = []
    for list_size in (1, 4, 6):
        for axis, name in enumerate(
            ("lamps", "Kitchen", "Écoute", "Bags_1", "Garden", "Pets")[:list_size]
        ):
            embedding = [
                2.0 ** rng.randrange(3) * (index == axis) for index in range(32)
            ]
            rows.append(
                {
                    "entry_id": len(rows),
                    "list_size": list_size,
                    "category": name,
                    "embedding": embedding,
                }
            )
    return [
        *rows,
        {"entry_id": -1, "list_size": 6, "category": "Unusable", "embedding": [1.0]},
    ]


def _add_tied_products(tables: dict[str, list[dict]]) -> None:
    """Add five products tied on perfect reviews, and one with only neutral reviews."""
    for src_pos in range(10_000, 10_030):
        product_index = src_pos % 6
        base_fields = {
            "src_pos": src_pos,
            "src_file": "ties.csv",
            "loaded_at": timestamp_at(0),
            "product_id": f"tie{product_index}",
        }
        text_fields = {
            "product_name": "Tie",
            "review_title": "Same",
            "review_text": f"No. {src_pos}",
        }
        tables["raw_reviews"].append(
            base_fields
            | text_fields
            | {"rating": "999999999" if product_index else "-999999999"}
        )
        tables["review_vectors"].append(
            {"src_pos": src_pos, "embedding": [1.0] + [0.0] * 31}
        )
        scores = [{"label": "positive" if product_index else "neutral", "score": 1.0}]
        tables["sentiment_replies"].append(
            {
                "reply_id": src_pos,
                "src_pos": src_pos,
                "scored_at": timestamp_at(1),
                "scores": scores,
            }
        )


def _calls(rng: random.Random) -> list[dict]:
    topics = (
        "Lamps",
        "lamps",
        "LAMPS.",
        "1. Bags",
        "two  words",
        "Écoute",
        "",
        "a\nb",
        "Pets",
        "Toys",
        "Tools",
    )
    rows = []
    for call_id in range(400):
        run_id = rng.choice([1, 1, 1, 2, 3, 4])
        token_fields = ("input_tokens", "output_tokens", "total_tokens")
        token_usage = {
            name: rng.choice([None, 0, 25, 75, 125, 10**12]) for name in token_fields
        }
        rows.append(
            {
                "call_id": call_id,
                "run_id": run_id,
                "call_stage": rng.choice(
                    ["topics", "topics", "embedding", "merge", "Topics"]
                ),
                "batch_no": rng.choice([*range(1, 12), 65_535, 65_536, 2**31 - 1]),
                "called_at": timestamp_at(rng.choice([0, 0.5, 1 - 1e-9, 1, 2, 500])),
                "reply_text": rng.choice(
                    [
                        None,
                        " , ",
                        *[
                            ",".join(
                                _add_random_padding(rng, topic)
                                for topic in rng.choices(topics, k=6)
                            )
                        ]
                        * 6,
                    ]
                ),
                "token_usage": rng.choice([None, token_usage, token_usage]),
                "error_text": rng.choice(["", "timeout"] + [None] * 4 * (run_id != 4)),
            }
        )
    return rows + rng.choices(rows, k=40)


def _make_drafts(rng: random.Random) -> list[dict]:
    fragments = (
        "s.",
        "é.",
        "Users report",
        "REVIEWERS mention",
        "<b>",
        "<a\nb>",
        "<>",
        "<<i>>",
        ". ,",
        f".{NO_BREAK},,",
        "\n\n",
        "\r",
        "Excellent",
        "great  value",
        "customers love",
        "word " * 49,
        "t. ",
        " ",
    )
    return [
        {
            "draft_id": draft_id,
            "product_id": rng.choice(
                [*PRODUCTS, *(f"unreviewed{index}" for index in range(60))]
            ),
            "drafted_at": timestamp_at(rng.randrange(2)),
            "draft_text": (
                None
                if rng.random() < 0.1
                else "".join(rng.choices(fragments, k=rng.randrange(6)))
            ),
        }
        for draft_id in range(250)
    ]


def _make_csv_text(rng: random.Random, records: list[dict]) -> str:
    optional_columns = [
        name
        for name in REVIEW_HEADERS
        if name.endswith("urls") or name == "did_purchase"
    ]
    omitted_columns = rng.sample(optional_columns, rng.randrange(3))
    columns = [name for name in REVIEW_HEADERS if name not in omitted_columns] + [
        "extra, column"
    ] * rng.randrange(2)
    rng.shuffle(columns)
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", BOM]) + rng.choice(["", line_ending]))
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(REVIEW_HEADERS.get(name, name) for name in columns)
    for record in records:
        values = [
            record.get(name) or rng.choice(["", "", "NULL", "#N/A N/A"])
            for name in columns
        ]
        writer.writerow(
            rng.choice([values] * 12 + [values[:3], [*values, ""], [" "], [""]])
        )
        buffer.write(line_ending * (rng.random() < 0.1))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _files(rng: random.Random, reviews: list[dict]) -> list[dict]:
    new_reviews = [_fields(rng) for _ in range(500)]
    csv_texts = [
        _make_csv_text(
            rng,
            [
                _make_duplicate(rng, row)
                for row in rng.sample(new_reviews + reviews[:100], 80)
            ],
        )
        for _ in range(12)
    ]
    json_records = [
        {
            "id": 7,
            "name": {"a": [1, None]},
            "imageURLs": [],
            "reviews.title": True,
            "reviews.text": "",
            "reviews.rating": "4",
        },
        {
            "id": "N/A",
            "name": None,
            "reviews": {"text": "nested"},
            "reviews.text": ' "é"\n\N{GRINNING FACE}',
            "reviews.rating": 4.5,
        },
        {"reviews.rating": -3, "ID": "other case"},
        {"reviews.rating": True},
        {},
    ]
    paths = [
        "a.csv",
        "a.csv",
        "_hidden.csv",
        ".csv",
        "with space %20 *[x]{y}:é.csv",
        "x" * 300 + ".csv",
        "b.json.csv",
        "c.csv",
    ]
    files = [
        *zip(
            [*paths, "archive/d.csv", "../escape.csv", "e.csv.bak", "F.CSV"], csv_texts
        ),
        ("empty.csv", ""),
        ("mark.csv", BOM),
        ("header.csv", "id,name\r\n"),
        ("cut.csv", csv_texts[0] + '\np1,"cut off'),
        ("good.json", json.dumps(json_records)),
        (
            "archive/indented.json",
            f"\n{json.dumps(json_records, indent=2, ensure_ascii=False)}\n",
        ),
        *(
            (f"odd{index}.json", text)
            for index, text in enumerate(
                [
                    "",
                    "[]",
                    "null",
                    "{}",
                    '[{"id": "a"}',
                    '[{"id": "a"},]',
                    '[{"id": "a"}] x',
                    '[{"id": "a"}][]',
                    '[{"id": "a"}],[]',
                    '[{"id": "a"}, null]',
                    '[{"id": "a"}, 1]',
                    '[{"id": "a"}, []]',
                    "[{'id': 'a'}]",
                ]
            )
        ),
    ]
    file_ids = rng.sample(range(1, 200), len(files))
    return [
        {
            "file_id": file_id,
            "file_path": path,
            "arrived_at": timestamp_at(rng.randrange(9)),
            "file_text": text,
        }
        for file_id, (path, text) in zip(file_ids, files)
    ]
