"""A small dataset of edge cases. All its text, including the malformed lines, is synthetic."""

from __future__ import annotations

import gzip
import random
import string
from pathlib import Path

import pyarrow.parquet as pq

from lexitally.sources.tables import SCHEMAS
from tests.support import make_timestamp

_STEMS = "harbour harbor harbours arbour marbour lantern lanthern lanterns meadow medow willow"
_TOKENS = [
    *_STEMS.split(),
    *"nan null true NaN -42 +7 + 3.14 1st 007 ox éa É ÉCOLE école 山 ٢٤٧ 🍂 the The THE and".split(),
    *"king's well-met <i>stress</i> [aside] &amp; “quoted” it’s".split(),
    *[
        "a\vb",
        "c\xa0d",
        "123\N{LINE SEPARATOR}",
        "e\N{COMBINING ACUTE ACCENT}a",
        "x" * 400,
    ],
    *(f"word{letter}{digit}" for letter in "abcdefghijklm" for digit in range(10)),
]
_WEIGHTS = [1 / rank for rank in range(1, len(_TOKENS) + 1)]
_DOCS = [
    "big.txt",
    "a b+c.txt",
    "50%20off.txt",
    "A.TXT",
    "a.txt",
    "it's (1), x=y.txt",
    "tiny.txt",
]


def _random_line(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", "  \t", "...", "12 ox"])
    tokens = rng.choices(_TOKENS, _WEIGHTS, k=rng.randint(1, 12))
    return "".join(
        token + rng.choice([" ", " ", ", ", "\t", "\f", "! ", "\r"]) for token in tokens
    )


def _random_text(rng: random.Random) -> str | None:
    return rng.choice([None, f"{_random_line(rng)}\n{_random_line(rng)}\r\n"])


def generate_edge_case_lines(seed: int = 1) -> list[tuple]:
    """Generate corpus lines with non-contiguous line numbers, skewed towards one document."""
    rng = random.Random(seed)
    line_counts = [500, 40, 40, 30, 30, 20, 2]
    lines = [
        (doc, line_no, _random_line(rng))
        for doc, n_lines in zip(_DOCS, line_counts)
        for line_no in rng.sample(range(1, 60 * n_lines), n_lines)
    ]
    one_line_docs = [
        ("null.txt", 1, None),
        ("wordless.txt", 7, "the 12"),
        ("one.txt", 2**40, "solitary"),
    ]
    return lines + one_line_docs


def _generate_frequency_lines() -> list[tuple]:
    lines_by_file = {
        (1, "corpus", 0): ["5\tnan", "3\tnull", "1\téa"],
        (1, "doc", 0): ["3\ta b.txt nan", "3\ta b.txt null"],
        (1, "doc", 1): ["2\tc.txt nan", "1\tc.txt éa"],
        (2, "corpus", 0): [
            None,
            "",
            "007\tbond",
            *["9\trises"] * 2,
            "-1\tneg",
            "2\tox",
            "1\t-42",
        ],
        (2, "corpus", 1): [
            "1" * 19 + "\tlong",
            "1\ttwo words",
            "1\ta\tb",
            "x\ty",
            "٣\tdigit",
        ],
        (2, "doc", 0): [
            "4\tnameless",
            "4\t word",
            "3\t  word",
            "3\td.txt word ",
            "2\te.txt word",
        ],
        (2, "doc", 1): [f"{300 - i}\tlong.txt word{i}" for i in range(130)],
        (2, "other", 0): ["1\tword"],
    }
    return [
        (*file_key, i * 5_000 + 1, line)
        for file_key, lines in lines_by_file.items()
        for i, line in enumerate(lines)
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(2)
    patterns_by_file = {
        "punctuation.txt": [
            *("\\" + char for char in string.punctuation if char != '"'),
            "",
            None,
        ],
        "markup.txt": [
            "</?[a-z]+>",
            r"(\[[^\]]*\])",
            "(^[a-z]+\t)",
            "[A-Z]{4,}",
            r"\,",
            ",",
            " ",
        ],
        "typography.txt": ["[“”]", "’s", "’", "\xa0"],
    }
    revisions = [
        (
            1,
            "a.txt",
            "put",
            make_timestamp(2),
            make_timestamp(1),
            "newest text\r\nof lantern",
        ),
        (2, "a.txt", "put", make_timestamp(1), make_timestamp(2), "outdated text"),
        (3, "A.TXT", "put", make_timestamp(1), make_timestamp(3), "loses the tie"),
        (4, "A.TXT", "delete", make_timestamp(1), make_timestamp(4), "ignored body"),
        (5, "new.txt", "put", make_timestamp(1), make_timestamp(5), "newcomer " * 500),
        (6, "tiny.txt", "put", make_timestamp(1), make_timestamp(6), None),
        (7, "unknown.txt", "delete", make_timestamp(1), make_timestamp(7), None),
        (8, "big.txt", "touch", make_timestamp(1), make_timestamp(8), None),
        (9, "big.txt", "delete", None, make_timestamp(9), None),
        (10, "big.txt", None, make_timestamp(1), make_timestamp(10), None),
    ]
    stop_words = ["the", "the", None, "", "And", "ox", "007", "nan ", "willow"]
    watch_words = ["Harbour", "harbour", "the", "ox", "", None, "absent", "nan "]
    stored_words = [
        "King",
        "king",
        "king's",
        "the",
        "12",
        "ox",
        "",
        None,
        "well-met",
        "lantern",
    ]
    return {
        "corpus_lines": generate_edge_case_lines(),
        "documents": [
            (key, _random_text(rng), rng.choice(["web", "Web", None]))
            for key in range(60)
        ],
        "work_catalog": [
            ("a b+c.txt", 1, None, "Ash", "verse", 1799),
            ("50%20off.txt", 2, "T", "ash", "prose", 1790),
            ("A.TXT", 3, "T", "Ash", None, None),
            ("a.txt", 5, "T", None, "verse", -15),
            ("wordless.txt", 6, "T", "Birch", "prose", 1500),
            ("lost.txt", 7, "T", "Cedar", "drama", 1600),
        ],
        "input_files": [
            ("a.txt", make_timestamp(0), b"one\n"),
            ("b.gz", make_timestamp(0), gzip.compress(b"two")),
        ],
        "stop_words": list(enumerate(stop_words)),
        "skip_patterns": [
            (file_name, line_no, pattern)
            for file_name, patterns in patterns_by_file.items()
            for line_no, pattern in enumerate(patterns, 1)
        ],
        "watch_words": list(enumerate(watch_words)),
        "line_feed": [],
        "doc_revisions": revisions + revisions[:2],
        "shard_counts": [
            (
                shard,
                rng.choice(["old one.txt", "old.txt", "", None]),
                rng.choice(stored_words),
                rng.choice([1, 1, 7, 2**31 - 1, 0, -5, None]),
            )
            for shard in range(300)
        ],
        "frequency_lines": _generate_frequency_lines(),
    }


def write_collection(frame, folder: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write each table to ``folder`` as Parquet. Tables missing from ``tables`` have no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            frame(tables.get(name, []), schema).toArrow(), folder / f"{name}.parquet"
        )
    return folder
