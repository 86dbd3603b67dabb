"""Parse and validate CSV click exports, where each file has its own header."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from cohortlens.sources.schemas import CLICKS
from cohortlens.spec import KEY

OK = "ok"


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _fields(line: Column) -> Column:
    """Split a CSV line. Exports quote only whole fields, and no field contains a comma or quote."""
    return split(replace(line, lit('"')), ",")


def _extract_data_lines(exports_df: DataFrame) -> DataFrame:
    """Return one row per data line, with its header's field count and column positions."""
    text = regexp_replace("csv_text", "\\A\ufeff", "")
    lines = col("lines")
    files_df = exports_df.select(
        "file_id", array_remove(split(text, "\r?\n"), "").alias("lines")
    )
    with_positions_df = files_df.withColumn("header", _fields(get(lines, 0))).select(
        "file_id",
        "lines",
        size("header").alias("width"),
        *(
            array_position("header", name).cast("int").alias(f"{name}_at")
            for name in CLICKS
        ),
    )
    data_lines = F.slice(lines, 2, size(lines))
    return with_positions_df.withColumn("raw_line", explode(data_lines)).drop("lines")


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Parse each data line into ``file_id``, ``status``, the typed click columns and ``raw_line``.

    The status is the first validation error, or 'ok'. Valid lines keep only their parsed values,
    and invalid lines only their raw text.
    """
    string_cols = {
        name: nullif(get("fields", col(f"{name}_at") - 1), lit("")) for name in CLICKS
    }
    numeric_cols = {
        f"{name}_number": when(
            col(name).rlike(r"\A-?[0-9]+\z"), col(name).try_cast(dtype)
        )
        for name, dtype in CLICKS.items()
        if dtype != "string"
    }
    typed_cols = {
        name: col(name if dtype == "string" else f"{name}_number")
        for name, dtype in CLICKS.items()
    }
    status = (
        when(_any_of(col(f"{name}_at") == 0 for name in CLICKS), "missing_column")
        .when(size("fields") != col("width"), "field_count")
        .when(_any_of(map(isnull, KEY)), "missing_key")
        .when(
            _any_of(isnotnull(name) & typed_cols[name].isNull() for name in CLICKS),
            "bad_number",
        )
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    return (
        _extract_data_lines(exports_df)
        .withColumn("fields", _fields(col("raw_line")))
        .withColumns(string_cols)
        .withColumns(numeric_cols)
        .withColumn("status", status)
        .select(
            "file_id",
            "status",
            *(when(is_valid, value).alias(name) for name, value in typed_cols.items()),
            when(~is_valid, col("raw_line")).alias("raw_line"),
        )
    )
