"""Helpers for building small test corpora with edge-case rows. All text is synthetic."""

import random
import re
import zlib

from pyspark.sql.functions import lit

from stallbook.schemas import INT, LONG, TEXT, schema_of
from tests.support import create_df

DOCUMENTS_SCHEMA = schema_of(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
LABELS_SCHEMA = schema_of(doc_id=LONG, toxic=INT)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key doc row row_id count tag step part word score ids kept n_words owner found licenses
    sequence_id offset rank shard vector entry segment participant toxic
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Five words make one Shingle",
    "five  words\nmake one\tshingle ",
    "Ünïcode É é İ ß 🎡 未設定 no break   \x85 \x1c nul\x00byte",
]


def split_words(text):
    """Lowercase `text` and split on ASCII whitespace. Lowercasing bytes affects only A to Z."""
    return re.findall("[^ \t-\r]+", (text or "").encode().lower().decode())


def prose(seed, length):
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
    )


def rude(seed, length, endings=("ish", "ed", "ery", "ful", "s", "oid")):
    """Generate random text with three inflections of a synthetic toxic word inserted."""
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), f"zwygg{rng.choice(endings)}")
    return " ".join(words)


def is_held_out(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds == 0


def edge_case_rows(*texts):
    """Return (id, text) rows for `texts`, edge cases, a very long text, a duplicate and null ids."""
    records = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, prose("long", 30_000), prose("twice", 60)])
    )
    return [*records, records[-1], (None, prose("nameless", 60)), (None, None)]


def documents(spark, records):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    padded_records = [
        (doc_id, text, None, *(rest or [None]), None) for doc_id, text, *rest in records
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, padded_records).coalesce(3)


def with_clashes(table):
    extra_columns = (
        lit("theirs").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in table.columns
    )
    return table.select("*", *extra_columns)
