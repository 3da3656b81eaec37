"""A small synthetic marketplace dataset of mostly edge cases. The corrupted text and files are synthetic too."""

import csv
import io
import itertools
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fakesift.schema import (
    LISTING_TYPES,
    MEASURE_COLUMNS,
    TABLE_SCHEMAS,
    UNLABELLED_TYPES,
    to_ddl,
)
from tests import pictures

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
SCHEMAS = {
    **TABLE_SCHEMAS,
    "train_listings": to_ddl(LISTING_TYPES),
    "test_listings": to_ddl(UNLABELLED_TYPES),
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

NAMES = [
    None,
    "",
    "  ",
    "Sonix TV",
    "СУМКИ для Котон",
    "the",
    "NA",
    "к",
    "Größe 42 İstanbul",
    "soniks<b>pro",
]
NAMES += ["missing"]
BRANDS = [
    None,
    "",
    "***",
    "Sonix",
    "SONIX.",
    "Soniks",
    "Sonyx",
    "Котон",
    "Кoтон",
    "кот",
    "lg",
    "null",
    "a b c d e",
]
CATEGORIES = [
    None,
    "",
    "Сумка",
    "сумка",
    "Сумка ",
    "__MISSING__",
    'TV, "smart"',
    *["Чехол"] * 4,
]
DESCRIPTIONS = [
    *(
        None,
        "",
        "N/A",
        " padded ",
        "x < 5 > y",
        "<> a <b\nclass='x'>и</b> c < d",
        'back\\slash \\" end\\',
    ),
    *(
        "<li><b>Вес</b> 0.5&nbsp;кг<li>для the МФУ",
        "<a href='?a&amp;b'>&#38;&;&lt;",
        "<script>копии</script>",
    ),
    *(
        "Точные КОПИИ и реплики",
        "аналоговый, несовместимый",
        "ко<i>пия кoпия",
        "всё все был",
        'nul\x00"\r\nline\rend',
    ),
    *(
        "emoji 😀 zero\u200bwidth \ufeff \uffff й й",
        "x" * 101 + " " + "ab" * 50,
        "K &K; объём",
    ),
    "сумки для " * 700 + "<" * 3000 + " реплики",
]
RULE_FIELDS = ("ending", "replacement", "min_stem", "frequency")
RULES = [
    ("и", "а", 2, 9),
    ("и", "а", 2, 9),
    ("и", "", 1, 9),
    ("и", "ь", 2, None),
    ("ки", "ка", 3, -1),
]
RULES += [
    ("ки", "к", 4, 99),
    ("ии", "ия", 0, 5),
    ("был", "быть", 0, 1),
    ("И", "я", 0, 99),
    ("ем", "", 1, 1),
]
VALID_NUMBERS = [
    "1.5",
    " 2 ",
    "+3",
    "-.5",
    "4.",
    "1e3",
    "-0.0",
    "0",
    "",
    "NA",
    "nan",
    "#N/A N/A",
]
INVALID_NUMBERS = [
    "1,5",
    "many",
    "1e999",
    "Infinity",
    "1.5d",
    "0x10",
    " ",
    "1 2",
    "--1",
    "1\n",
]


def make_listing(rng: random.Random, listing_id: int, labelled: bool = True) -> dict:
    values = [None, NAN, 0.0, -0.0, 1.0, 2.0, 0.1, 2049.0, 6e-8, rng.uniform(-5, 500)]
    row = {
        "id": listing_id,
        "item_id": rng.choice(
            [7, 7, rng.randint(-2, 30), rng.randint(1, 30), rng.randint(1, 30)]
        ),
        "seller_id": rng.choice(
            [None, 5, 5, 127, rng.randint(1, 9 if labelled else 12)]
        ),
        "resolution": int(rng.random() < 0.3),
        "name_rus": rng.choice(NAMES),
        "brand_name": rng.choice(BRANDS if labelled else [*BRANDS, "Unseen"]),
        "description": DESCRIPTIONS[listing_id % len(DESCRIPTIONS)],
        "commercial_type_name4": rng.choice(
            CATEGORIES if labelled else [*CATEGORIES, "Unseen"]
        ),
        **{name: rng.choice(values) for name in MEASURE_COLUMNS},
        "rating_2_count": 0.1 if labelled else 7.0,
        "gmv_total7": rng.choice([65504.0, 0.1]),
        "gmv_total30": rng.choice([1e39, 1 / 3]),
        "seller_time_alive": rng.choice([None, NAN]) if labelled else 3.0,
    }
    if listing_id % 10 == 0:
        row.update(commercial_type_name4="Free", price_discounted=-1.0)
    return row


def make_csv_export(rng: random.Random, n_records: int, line_terminator: str) -> str:
    records = [list(LISTING_TYPES)]
    for _ in range(n_records):
        fields = [
            *list(make_listing(rng, rng.randint(1, 40)).values())[:8],
            *rng.choices(VALID_NUMBERS, k=37),
        ]
        mutations = [
            (0, ""),
            (1, "1.0"),
            (2, "9" * 19),
            (3, "2"),
            (3, "9" * 12),
            (3, " +1 "),
            (3, "NULL"),
        ]
        if rng.random() < 0.4:
            mutations += [(rng.randint(20, 44), invalid) for invalid in INVALID_NUMBERS]
            position, value = rng.choice(mutations)
            fields[position] = value
        malformed_variants = [
            [fields, fields],
            [fields[:-1]],
            [[*fields, ""]],
            [[], fields],
            [[" "]],
        ]
        records += rng.choice([[fields]] * 8 + malformed_variants)
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return line_terminator.join(lines)


def _make_exports(rng: random.Random) -> list[dict]:
    duplicate = make_csv_export(rng, 40, "\n") + "\n"
    texts = [
        "",
        "\ufeff",
        make_csv_export(rng, 0, "\n"),
        duplicate,
        duplicate,
        make_csv_export(rng, 30, "\n"),
    ]
    texts += [
        "\ufeff" + make_csv_export(rng, 40, "\r\n") + "\r\n\r\n",
        "\n" + make_csv_export(rng, 3, "\n"),
    ]
    return [
        {"file_name": f"export {n}+.csv", "received_at": START_TIME, "csv_text": text}
        for n, text in enumerate(texts)
    ]


def _make_updates(rng: random.Random) -> list[dict]:
    day = timedelta(days=1)
    tick = timedelta(microseconds=1)
    timestamps = [
        START_TIME + offset
        for offset in (-day - tick, -day, -1_500_000 * tick, -tick, 0 * day, 9 * day)
    ]
    updates = [
        {
            "update_id": update_id,
            "updated_at": rng.choice(timestamps),
            **make_listing(rng, rng.randint(30, 50), False),
        }
        for update_id in rng.sample(range(1000), 60)
    ]
    return rng.sample(updates + updates[:15], 75)


def _photos(rng: random.Random) -> list[dict]:
    pixel_rng, files = np.random.default_rng(1), []
    for folder in ("train", "test"):
        sizes = [
            (1, 1),
            (1, 9),
            (9, 1),
            (400, 3),
            (2, 500),
            *[(rng.randint(2, 20), 11) for _ in range(12)],
        ]
        photos = [
            pictures.make_random_photo(pixel_rng, *size, (0, 2, 3, 4, 6)[n % 5])
            for n, size in enumerate(sizes)
        ]
        by_name = {
            f"{item_id}.png": photo for item_id, photo in enumerate(photos, start=-1)
        }
        by_name |= {
            "16.png": None,
            "17.png": b"",
            "18.png": photos[6][:-12],
            "19.png": b"<html>404</html>",
        }
        edge_names = [
            "20.jpg",
            "21.PNG",
            "22.v2.png",
            "023.png",
            "_24.png",
            ".25",
            "26",
            "27.",
            "+28.png",
            " 29.png",
        ]
        by_name |= dict.fromkeys(
            [*edge_names, "7.jpg", ".png", "..png", "999.png", f"{folder}.png"],
            photos[7],
        )
        files += [
            {
                "file_name": n,
                "folder": folder,
                "modified_at": START_TIME,
                "file_bytes": b,
            }
            for n, b in by_name.items()
        ]
    return files


def _make_vocabulary() -> list[dict]:
    letters = "abcdefghijklmnopqrstuvwxyzабвгдеёжзийклмнопрстуфхцчшщыьэюя0123456789"
    pieces = [
        "[UNK]",
        "[SEP]",
        "[PAD]",
        "[CLS]",
        "сум",
        "##ка",
        "son",
        "sonix",
        "##ab",
        "Upper",
        *letters,
    ]
    pieces += [f"##{letter}" for letter in letters]
    embeddings = np.random.default_rng(2).normal(size=(len(pieces), 32)).tolist()
    return [
        {"piece": piece, "token_id": 900 - 3 * n, "embedding": embeddings[n]}
        for n, piece in enumerate(pieces)
    ]


def _make_metric_log(rng: random.Random) -> list[dict]:
    values = [0.25, 0.5, 0.5, 0.75, 1.0, None, NAN, INF]
    log = [
        {
            **{
                "run_id": run_id,
                "epoch": epoch,
                "phase": phase,
                "step": 30 * step,
                "metric": metric,
            },
            **{
                "metric_value": NAN if run_id == 9 else rng.choice(values),
                "n": rng.choice([1, 3, 64]),
            },
            "logged_at": START_TIME + timedelta(hours=attempt),
        }
        for run_id in range(1, 11)
        for epoch in rng.sample(range(1, 30), 14 if run_id in (1, 9) else 5)
        for phase, metric in itertools.product(
            ["train", "valid", "Valid"], ["loss", "f1", "auc"]
        )
        for step in range(rng.randint(0, 3))
        for attempt in range(rng.choice([1, 1, 2]))
    ]
    return rng.sample(log + log[::7], len(log + log[::7]))


def _make_training_runs() -> list[dict]:
    monitors = [
        "min loss/valid",
        "max f1/valid",
        "max auc/valid",
        "off",
        None,
        "min  loss/valid",
        "max ece/valid",
    ]
    return [
        {
            **{
                "run_id": run_id,
                "started_at": START_TIME,
                "epochs": 10,
                "batch_size": 64,
                "logging_step": 100,
            },
            **{
                "learning_rate": [0.1, 0.01][run_id % 2],
                "weight_decay": [None, 0.0, NAN, 0.1][run_id % 4],
            },
            **{
                "monitor": monitor,
                "save_topk": [None, 2, -1, 0][run_id % 4],
                "early_stop": [None, 1, 0][run_id % 3],
            },
        }
        for run_id, monitor in zip(
            [*range(1, 10), 77],
            [*monitors, "min loss/train", *monitors[:2]],
            strict=True,
        )
    ]


def _make_predictions(rng: random.Random) -> list[dict]:
    edge_logits = [
        None,
        NAN,
        INF,
        -INF,
        1000.0,
        -1000.0,
        0.0,
        -0.0,
        0.5,
        -0.5,
        1.5,
        2.5,
    ]
    samplers_by_run = {
        1: lambda label: (
            label,
            rng.choice([*edge_logits, *[rng.gauss(label or 0, 2)] * 20]),
        ),
        2: lambda _: (0, rng.gauss(0, 1)),
        3: lambda _: (1, rng.gauss(1, 1)),
        4: lambda label: (label, -0.25),
        5: lambda _: (None, 1.0),
        6: lambda label: (label, 0.0),
        7: lambda label: (label, rng.choice([0, 0.3, 1000]) * (1 if label else -1)),
        8: lambda label: (label, rng.choice([2.0**63, -(2.0**63), 1e30, 1.0])),
        9: lambda label: (label, rng.gauss(3 if label else -3, 5)),
    }
    rows = []
    for (run_id, sampler), i in itertools.product(
        samplers_by_run.items(), range(1, 90)
    ):
        label, logit = sampler(rng.choice([0, 0, 0, 1, 1, None]))
        metadata = {
            "batch_no": i // 12 * 50 + run_id % 2,
            "scored_at": START_TIME + timedelta(minutes=15 * (i % 11)),
        }
        rows.append(
            {
                "run_id": run_id,
                "id": 2 * i,
                "resolution": label,
                "logit": logit,
                **metadata,
            }
        )
    return rng.sample(rows + rows[::5], len(rows + rows[::5]))


def make_tables() -> dict[str, list[dict]]:
    rng = random.Random(0)
    units = np.random.default_rng(3).normal(0, 0.3, (6, 133)).tolist()
    stop_words = [
        ("для", "ru"),
        ("и", "ru"),
        ("все", "ru"),
        ("быть", "ru"),
        ("a", "ru"),
        ("a", "en"),
        ("the", "en"),
    ]
    parses = [
        ("копии", 2, "копить"),
        ("копии", 1, "копия"),
        ("реплики", 0, "реплика"),
        ("сумки", -1, "сумка"),
    ]
    parses += [("сумка", 5, "сумочка"), ("был", 0, "быть"), ("для", 0, "длить")]
    return {
        "train_listings": [
            make_listing(rng, listing_id)
            for listing_id in rng.sample(range(-5, 127), 130)
        ],
        "test_listings": [
            make_listing(rng, listing_id, labelled=False) for listing_id in range(1, 41)
        ],
        "listing_updates": _make_updates(rng),
        "listing_files": _make_exports(rng),
        "image_files": _photos(rng),
        "stop_words": [
            {"word": word, "lang": lang} for word, lang in [*stop_words, ("it's", "en")]
        ],
        "word_parses": [
            {"token": token, "parse_rank": rank, "lemma": lemma}
            for token, rank, lemma in parses
        ],
        "suffix_rules": [dict(zip(RULE_FIELDS, rule, strict=True)) for rule in RULES],
        "subword_vocab": _make_vocabulary(),
        "head_weights": [
            {"unit_id": n, "weights": unit[2:], "bias": unit[0], "out_weight": unit[1]}
            for n, unit in enumerate(units)
        ],
        "training_runs": _make_training_runs(),
        "batch_metrics": _make_metric_log(rng),
        "run_predictions": _make_predictions(rng),
    }


def write_table(name: str, rows: list[dict], path: Path) -> None:
    columns = [column.replace("`", "").split() for column in SCHEMAS[name].split(", ")]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema({col: ARROW_TYPES[dtype] for col, dtype in columns})
        ),
        path,
    )


def write(folder: Path, **overrides: list[dict]) -> str:
    """Write all tables to ``folder`` as Parquet. ``overrides`` replaces the default rows of the named tables."""
    for name, rows in (make_tables() | overrides).items():
        write_table(name, rows, folder / f"{name}.parquet")
    return str(folder)
