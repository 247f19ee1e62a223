"""Small test corpora. All words, names and numbers are synthetic."""

import os
import random
import re

import pytest

from bronzegate.llm.queries import resolve_tokenizer_file
from tests.helpers import frame

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Extra columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "text_hash",
    "host",
    "size",
    "item",
    "kept",
    "removed",
    "count",
    "taken",
    "left",
    "_lookup_0",
    "a.b",
]


def require_vocabulary_path(filename):
    """Return the path of a vocabulary file, or skip the calling test module if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "TOKENIZER_DIR doesn't name the vocabularies", allow_module_level=True
        )
    return resolve_tokenizer_file(filename)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, words_per_line=None):
    """Generate a deterministic sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuvéñü", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    step = words_per_line or num_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, None, (*source, "web")[0], None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return frame(spark, full_rows, DOCS_SCHEMA)


def add_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def make_edge_case_rows():
    """Return rows covering nulls in each field, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, None, None),
        (2, "", "web"),
        (3, " \t\n\r\v\f", "web"),
        (None, generate_text("no id", 80, 20), "web"),
        (4, generate_text("repeated", 70, 10), None),
        (4, generate_text("repeated", 70, 10), None),
        (5, generate_text("one text", 60), "web"),
        (5, generate_text("another text", 65), "web"),
        (6, generate_text("long", 30_000, 3_000), "books"),
        (7, "Ünïcode 😀 naïve\x1c  text's 123 中文\r\n", "web"),
    ]


def find_connected_components(num_nodes, has_edge):
    """Label each node with the smallest node in its connected component, using brute-force pairwise comparison."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def is_jaccard_similar(left, right, threshold_percent):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def edited(text, num_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)
