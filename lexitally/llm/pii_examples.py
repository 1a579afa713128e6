"""A small labelled dataset for bootstrapping a PII tagger. All values are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

# In a template, {d4} expands to 4 characters from alphabet d, and {w3-8} to 3-8 from alphabet w.
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w)(\d+)(?:-(\d+))?\}")
_ALPHABETS = {
    "d": string.digits,
    "w": string.ascii_lowercase,
    "W": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "k": string.ascii_letters + string.digits,
    "K": string.ascii_uppercase + string.digits,
}

# Templates for each kind of PII. Angle brackets delimit the labelled span.
_PII_TEMPLATES = {
    "email": (
        "<{w3-9}@{w3-9}.{w2-3}>",
        "<{w2-9}.{w2-9}@{w3-9}.{w2-7}.{w2-3}>",
        "<{w2-9}.{d1-4}@{w3-9}{d0-1}.{w2-7}.{w2-3}>",
        "<{w3-9} [at] {w3-9} [dot] {w2-3}>",
        "<{w3-9}(at){w3-9}.{w2-3}>",
    ),
    "ip": (
        "<{d1-3}.{d1-3}.{d1-3}.{d1-3}>",
        "<{h4}:{h2-4}:{h4}:{h1-4}:{h4}:{h4}:{h3-4}:{h4}>",
        "<{h4}:{h3-4}::{h4}:{h1-4}>",
    ),
    "card": (
        "<{d15-16}>",
        "<{d4} {d4} {d4} {d4}>",
        "<{d4}-{d4}-{d4}-{d4}>",
        "<{d4} {d6} {d5}>",
    ),
    "phone": (
        "<+{d1-2} ({d3}) {d3}-{d4}>",
        "<+{d2} {d2-3} {d3-4} {d4}>",
        "<+{d10-12}>",
        "<({d3}) {d3}-{d4}>",
        "<{d3}-{d3}-{d4}>",
        "<{d3}.{d3}.{d4}>",
    ),
    "secret": (
        '{w3-8} = "<{h32-64}>"',
        '{W3-8} = "<{H32-64}>"',
        '{w3-6}_{w3-6} = "<{k24-48}>"',
        "<{w2-4}_{k30-40}>",
        "<{W4}{d1}{K15}>",
    ),
}

# Hard negatives: text that resembles PII but is not.
_NON_PII_TEMPLATES = (
    "{d1-4}",
    "{d4} {d4}",
    "{d1-3} {d1-3} {d1-3} {d1-3}",
    "{d5-12}",
    "{d4}-{d2}-{d2}",
    "{d4}-{d4}",
    "{d2-3}-{d2-3}",
    "{d2}.{d2}.{d4}",
    "{d2}/{d2}/{d4}",
    "{d2}:{d2}:{d2}",
    "{d1-2}.{d1-2}",
    "{w0-1}{d1}.{d1-2}.{d1-2}",
    "${d1-3},{d3}.{d2}",
    "+{d1-3}",
    "({d1-4})",
    "[{w2-6}]",
    "{d1-2}%",
    "@{w4-9}",
    "{W1-3}{d1-4}",
    "{W2-4}-{W2-4}",
    "{w3-9}-{w3-9}",
    "{w15-45}",
    "{W15-30}",
    "{w3-8} {h32-64}",
    '{w3-8} = "{w3-12}"',
    "{w1-8} = {d1-5}",
    "{w3-9}_{w3-9}_{w3-9}",
    "{w3-9}.{w2-4}",
    "https://{w3-9}.{w3}/{w3-9}/{d2-6}",
    "|",
)
_PROSE_TEMPLATES = ("{w1-12}",) * 8 + ("{W1}{w0-11}",) * 2 + ("{W1-12}",)
_TRAILING_PUNCTUATION = ("",) * 12 + (
    ",",
    ",",
    ".",
    ".",
    ";",
    ":",
    "!",
    "?",
    "...",
    "!!",
    ")",
)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template) + rng.choice(
        _TRAILING_PUNCTUATION
    )


def _generate_example(rng: random.Random) -> dict:
    positives = [
        (kind, template)
        for kind, templates in _PII_TEMPLATES.items()
        for template in templates
    ]
    negatives = rng.choices(_NON_PII_TEMPLATES, k=rng.randint(0, 2)) + rng.choices(
        _PROSE_TEMPLATES, k=7
    )
    parts = rng.choices(positives, k=rng.randint(0, 2)) + [
        (None, template) for template in negatives
    ]
    rng.shuffle(parts)
    text, spans = "", []
    for kind, template in parts:
        text += _fill_template(template, rng) + " "
        if kind:
            spans.append(
                {"kind": kind, "start": text.index("<"), "end": text.index(">") - 1}
            )
            text = text.replace("<", "").replace(">", "")
    return {"text": text, "spans": spans}


def generate_labelled_examples(
    spark: SparkSession, count: int = 1_500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with labelled PII ``spans``, deterministic per ``seed``.

    The examples cover email addresses, IP addresses, card numbers and phone numbers in various
    formats, plus access keys (kind ``secret``). Add labelled rows from your own corpus to extend
    the tagger's coverage.
    """
    rng = random.Random(seed)
    schema = to_arrow_schema(StructType.fromDDL(f"text string, spans {SPANS_TYPE}"))
    examples = [_generate_example(rng) for _ in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(examples, schema))
