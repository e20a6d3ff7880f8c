"""Small test corpora. All texts are synthetic, including the garbled ones."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

_SYLLABLES = (
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "zu",
    "é",
    "ñ",
    "the",
    "on",
)


def words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_edge_case_docs() -> list[Doc]:
    """Build documents with null, empty, blank and very long texts, mixed whitespace, and null/duplicate/extreme ids."""
    duplicate_text = generate_text(60, 901)
    mixed_text = "É É é \u00a0 \u2003x\u3000 y\x85 z \x1c \x00 中文 😀"
    mixed_text += " it's  we'll\n\n\n  1234 <|endoftext|> a<|endoftext|>b "
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, ""),
        (9005, "word"),
        (9006, "WORD"),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_text(40, 902)),
        (None, duplicate_text),
        (None, generate_text(30, 903)),
        (None, generate_text(30, 903)),
        (None, None),
        (-(2**62), mixed_text),
        (2**62, generate_text(220_000, 904)),
        (9008, "a" * 30_000),
        (9009, "la " * 3_000),
        (9010, "one line\n \none line\n \n\nother\none line\r\none line"),
    ]


def create_docs_df(
    spark: SparkSession, docs: list[Doc], *conflicting_cols: str
) -> DataFrame:
    """Create a documents DataFrame with a dummy column for each name in ``conflicting_cols``."""
    df = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(3)
    return df.withColumns({name: lit("mine") for name in conflicting_cols})


def load_docs(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
