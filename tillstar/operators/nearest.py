"""Match spellings to their closest reference name by exact Levenshtein distance.

Names that share a prefix or suffix with a spelling give an upper bound on its minimum distance.
Edit distance is at least the difference in length, so only names whose length differs by no more
than that bound are candidates. Both steps are equi-joins, and the second never prunes a best or
tied match. The join keys are skewed (few distinct lengths, some very common affixes), so spellings
are salted into buckets (``lot``) and the names are replicated to every bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    right,
    sequence,
    struct,
    upper,
)

from tillstar.session import materialize

_AFFIX_LENGTH = 3
_NUM_BUCKETS = 16


def find_closest_names(spellings: DataFrame, names: DataFrame) -> DataFrame:
    """Return each ``spelling`` with its closest ``name`` and their edit ``distance``.

    Both inputs must have a single column. Names are uppercased for comparison, and ties go to the
    name that sorts first. Nulls are dropped.
    """
    salt = pmod(F.hash("spelling"), lit(_NUM_BUCKETS))
    spellings = spellings.toDF("spelling").dropna().withColumn("lot", salt)
    all_salts = explode(sequence(lit(0), lit(_NUM_BUCKETS - 1))).alias("lot")
    names = (
        names.toDF("name")
        .dropna()
        .select("name", upper("name").alias("folded"), all_salts)
    )
    names = materialize(names, "names")
    distance = levenshtein("spelling", "folded").alias("distance")
    upper_bounds = (
        spellings.withColumn("end", _explode_affixes("spelling"))
        .join(
            names.withColumn("end", _explode_affixes("folded")), ["end", "lot"], "left"
        )
        .groupBy("spelling", "lot")
        .agg(F.min(distance).alias("guess"))
    )
    max_name_length = names.select(F.max(length("folded"))).first()[0] or 0
    spelling_length = length("spelling")
    # greatest and least skip nulls, so a spelling with no upper bound is tried at every length.
    candidate_lengths = sequence(
        greatest(spelling_length - col("guess"), lit(0)),
        least(spelling_length + col("guess"), lit(max_name_length)),
    )
    return (
        upper_bounds.select(
            "spelling", "lot", explode(candidate_lengths).alias("length")
        )
        .join(names.withColumn("length", length("folded")), ["length", "lot"])
        .groupBy("spelling")
        .agg(F.min(struct(distance, "name")).alias("best"))
        .select("spelling", "best.name", "best.distance")
    )


def _explode_affixes(column: str) -> Column:
    return explode(
        array(left(column, lit(_AFFIX_LENGTH)), right(column, lit(_AFFIX_LENGTH)))
    )
