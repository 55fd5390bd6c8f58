"""Small test corpora and reference implementations. All texts, including the low-quality ones, are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Syllables of three synthetic languages.
SYLLABLES = {
    "north": "ka ri to mu sen vo lit ja nok pe",
    "south": "bra che dou fè gia qua xo zé wy hö",
    "east": "да ре мо ку ли ша ны бе го ту",
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted found found_ text_hash row part guest held own next rank kept component component_id n_words "
    "n_removed n_lines n_shingles n_tokens spans numbers site line draw quality place size token key lang_pred "
    "sequence_id offset is_query position"
).split()

EDGE_CASE_TEXTS = [None, "", " \t\r\n\v\f", "one", "Été ÉTÉ 病床 🙂 x", "a\x00b \x1c c"]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def generate_words(seed: object, count: int, language: str = "north") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language].split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int, language: str = "north") -> str:
    """Generate ``count`` words of text, with eight words per sentence and three sentences per line."""
    tokens = generate_words(seed, count, language)
    sentences = [
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(seed: int, count: int) -> str:
    text = prose(seed, count)
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        re.sub(r"\S+", words(text)[0], text),
    ][seed % 3]


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    tokens = words(text)
    for i in random.Random(str(seed)).sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    return make_df(
        spark,
        rows,
        ", ".join(
            ["doc_id bigint", *(f"{name} string" for name in ("text", *extra_columns))]
        ),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, "odd.name")}
    )


def assert_conflicting_columns_preserved(rows: list, *output_columns: str) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged, ignoring ``output_columns``."""
    assert {
        row[name]
        for row in rows
        for name in {*CONFLICTING_COLUMNS, "odd.name"} - set(output_columns)
    } == {"mine"}
