"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
import zlib
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.support import make_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

SYLLABLES = {
    "en": "th er in on an re ed nd ha at ing ly wh ou st".split(),
    "de": "sch ung keit ü ß ver ge ein ach pf tz lich ä ö ber".split(),
    "ru": "ст но то на ен ов ни ра во ко щи жё ль ый пр".split(),
}

# Edge cases for word splitting, line splitting and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords \n",
    "no break and em space\u0085next \x00 nul\x1f",
    "ÉCOLE École école İ ß 😀😀 日本語のテキスト",
    "it's   they'll \n\n ... 3.14, 1,000. <|endoftext|> a.b,c   x  \n",
    "x" * 3000 + " " + "x" * 2999 + "y",
    "same " * 400,
    "a line\r\n\na line\r\na line\n \n \n#*$%&|<>",
]


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences and lines of synthetic words."""
    rng = random.Random(seed)
    words, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator[0] == "."
    return "".join(words).rstrip()


def junk(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate low-quality text: all caps, symbol-heavy, or pipe-separated like a menu bar."""
    corrupt = (lambda w: w.upper() + "!!", lambda w: w + "###", lambda w: w + " |")[
        seed % 3
    ]
    return " ".join(map(corrupt, prose(seed, n_words, lang).split()))


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Build rows with edge-case and very long texts, nulls, a duplicate row and a duplicate id."""
    rows = [(first_id + i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (first_id + 50, prose(-1, 70), None, None)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 50, prose(9002, 80), "en", None),
        (first_id + 51, prose(9003, 30_000), "en", "web"),
        (None, prose(9004, 60), None, "web"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal ones, plus a dotted name and a map."""
    extra_columns = {
        name: lit("mine") for name in ("row", "key", "_salt", "a.b", *names)
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def run_reference_sql(query: str, **tables: DataFrame) -> list[tuple]:
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return sort_rows(conn.sql(query).fetchall())


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Tokenize the whole text in a single call and append the end-of-text token id."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def crc32(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))
