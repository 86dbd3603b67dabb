"""Text matching and formatting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    expr,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sql_string(text: str | None) -> str:
    """Format text as a hex-encoded SQL constant that needs no escaping under any parser settings."""
    return (
        "CAST(NULL AS STRING)"
        if text is None
        else f"CAST(X'{text.encode().hex()}' AS STRING)"
    )


def string_array(values: Iterable[str | None]) -> Column:
    """Build an array literal of strings with one ``expr`` call, regardless of length."""
    return expr(f"CAST(array({', '.join(map(sql_string, values))}) AS ARRAY<STRING>)")


def contains_any(column: str, phrases: Iterable[str]) -> Column:
    """Check whether a string column contains any of the phrases, ignoring word boundaries."""
    predicates = [f"contains(`{column}`, {sql_string(phrase)})" for phrase in phrases]
    return expr(" OR ".join(predicates) or "false")


def distinct_words(text: Column) -> Column:
    """Tokenize text into distinct lowercase words made of ASCII letters."""
    normalized = lower(regexp_replace(text, "[^A-Za-z]+", " "))
    return array_except(split(normalized, " "), array(lit("")))


def title_case(text: Column) -> Column:
    """Convert text to title case. Unlike ``initcap``, treat any non-letter as a word boundary."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)

    def capitalize(token: Column) -> Column:
        return when(token.rlike(r"\p{L}"), initcap(token)).otherwise(token)

    return array_join(transform(tokens, capitalize), "")
