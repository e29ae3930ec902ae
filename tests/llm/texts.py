"""Synthetic test documents and reference implementations of word tokenization."""

import random
import re
import string

from tests.helpers import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa ti vo be da fi gu ho je é ñ".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS",
    "It's what they'll say: 'quoted', isn't it?!'s\n\n\n  we've 12,345.6 o'clock  ",
    "İstanbul STRAßE ΣΟΦΟΣ café ﬁn 日本語のテキスト 😀👍🏽 ²³ ٣",
    "no break space\x85next\x1cline\x00nul�",
    "before<|endoftext|>after <|endoftext|> <|startoftext|><|endof",
    "same line\nsame line\n \n \nsame line\r\n#*$%&|<> same line",
    "x" * 5000,
    "-" * 3000 + " " * 2000 + "語" * 1500,
]


def generate_text(seed, n_words):
    """Generate deterministic synthetic text with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows():
    """Return (doc_id, text) edge cases, including long texts, duplicate texts and rows, and a null id."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2, 80),
        generate_text(2, 80),
    ]
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (None, generate_text(3, 60))]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame with extra columns to expose name collisions in operators."""
    conflicting_columns = (
        "found score row key word digest size node n_words held_out origin component_id"
    )
    extra_exprs = (f"'mine' AS {name}" for name in conflicting_columns.split())
    return (
        make_df(spark, "doc_id long, text string", rows)
        .repartition(3)
        .selectExpr("*", *extra_exprs)
    )


def lowercase_ascii(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def split_on_whitespace(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
