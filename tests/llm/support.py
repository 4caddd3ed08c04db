"""Small synthetic corpora for testing the corpus operators."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba de ki lo mu na pe ri so tu vé ßa ñi".split()
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "row_key score count size key words spans train group node tokens fingerprint path values doc start".split()


def generate_text(seed, n_words, syllables=SYLLABLES):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text, seed, n_edits):
    """Return the text with ``n_edits`` words replaced by unique words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


# Nulls, blanks, duplicate rows, one id with two texts, non-Latin scripts, and very long texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (None, generate_text("no id", 60)),
    (None, None),
    (9005, generate_text("twice", 60)),
    (9005, generate_text("twice", 60)),
    (9006, generate_text("first of two", 40)),
    (9006, generate_text("second of two", 40)),
    (
        -9007,
        "İstanbul ΟΔΟΣ é 日本語のテキスト 🙂🙂 a b c\x00d\x1ce\x85f <|endoftext|> ~ it's 12,5%",
    ),
    (2**62, generate_text("long", 30_000)),
    (9008, "z" * 3_000),
]


def documents(spark, rows, extra_schema=""):
    """Build a DataFrame of ``(doc_id, text, ...)`` rows, with added columns to test for name collisions."""
    return make_df(
        spark, f"doc_id BIGINT, text STRING{extra_schema}", rows
    ).withColumns({name: lit("x") for name in COLLIDING_COLUMN_NAMES})


def load_sample_rows(data_root, table="documents", columns=("doc_id", "text")):
    """Load a sample table at the smallest scale factor as a list of tuples."""
    arrow_table = pq.read_table(
        data_root / "sf0.001" / f"{table}.parquet", columns=[*columns]
    )
    return list(zip(*arrow_table.to_pydict().values()))
