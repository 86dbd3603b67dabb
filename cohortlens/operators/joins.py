"""Helpers for joining large tables with small ones while avoiding skew and unneeded shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from cohortlens.execution import estimate_size_bytes
from cohortlens.sources import storage
from cohortlens.sources.tables import RawTables

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_IDS = 1_000_000
LOOKUP_SALT_BUCKETS = 32


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join a large or streaming fact table with a lookup table.

    The lookup is broadcast if its files fit in ``max_broadcast_bytes``, which avoids shuffling the
    facts. Otherwise the join is salted: the lookup is replicated across a fixed number of buckets,
    and the facts are salted by partition ID and the ``spread_by`` columns (default: all columns).
    """
    if estimate_size_bytes(lookup) <= max_broadcast_bytes:
        return facts.join(broadcast(lookup), key, how)
    row_hash = F.hash(spark_partition_id(), *(spread_by or facts.columns))
    salt = pmod(row_hash, lit(LOOKUP_SALT_BUCKETS))
    all_salts = explode(sequence(lit(0), lit(LOOKUP_SALT_BUCKETS - 1)))
    salted_lookup = lookup.withColumn("_salt", all_salts)
    return (
        facts.withColumn("_salt", salt)
        .join(salted_lookup, [key, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_students(raw: RawTables, students: DataFrame) -> RawTables:
    """Filter the student tables to ``students`` if there are few enough IDs to broadcast.

    This is only an optimization. Callers must still filter their downstream results.
    """
    student_ids = students.select("id_student").distinct()
    if student_ids.count() > MAX_BROADCAST_IDS:
        return raw

    def filter_students(df: DataFrame) -> DataFrame:
        return df.join(broadcast(student_ids), "id_student", "left_semi")

    return raw._replace(
        student_info=filter_students(raw.student_info),
        student_vle=filter_students(raw.student_vle),
        student_assessment=filter_students(raw.student_assessment),
    )


def restrict_to_sample(raw: RawTables, sample: DataFrame) -> RawTables:
    """Replace ``student_info`` with a sample of it and prefilter the activity tables."""
    sample = storage.checkpoint(sample)
    return prefilter_by_students(raw, sample)._replace(student_info=sample)


def build_presentation_filter(enrollments: DataFrame) -> Column:
    """Build a range predicate that covers all presentations in ``enrollments``.

    New rows nearly always belong to active presentations, so a merge can skip the completed ones.
    """
    presentation = col("code_presentation")
    return presentation.between(
        *enrollments.agg(F.min(presentation), F.max(presentation)).first()
    )
