"""Mistyped street names within a postcode, which split the history of a property."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _spellings(streets: DataFrame) -> DataFrame:
    """Each street as it is (``place`` 0) and without each of its characters that is no digit."""
    place = F.explode(F.sequence(F.lit(0), F.length("street")))
    return (streets.select("*", place.alias("place"))
            .select("*", F.expr("if(place = 0, street, concat(left(street, place - 1), substring(street, place + 1)))").alias("rest"),
                    F.expr("if(place = 0, '', substring(street, place, 1))").alias("removed"),
                    F.expr("substring(street, place + 1, 1)").alias("next"))
            .where("removed not rlike '[0-9]'"))


def correct_streets(lines: DataFrame) -> DataFrame:
    """For each mistyped street of a postcode, the more frequent spelling to use instead.

    ``lines`` has ``postcode`` and ``street`` for every sale; rows without either are left out. Two
    streets are a slip apart if one character was added, left out or replaced, or two neighbours
    were swapped, none of them a digit, as '1 ROW' and '2 ROW' are two streets. Of the streets
    on more lines that are a slip apart the most frequent is named, then the first by code point.

    Streets meet where they agree after losing a character, so no two unlike ones are compared.
    """
    counted = lines.where("postcode is not null and street is not null").groupBy("postcode", "street").agg(F.count("*").alias("lines"))
    seen = _spellings(counted)
    other = seen.select("postcode", "rest", *(F.col(c).alias(f"correct_{c}") for c in ("street", "lines", "place", "removed", "next")))
    place, correct_place = F.col("place"), F.col("correct_place")
    one_whole = (place == 0) != (correct_place == 0)
    replaced = (place == correct_place) & (place > 0)
    between = F.when(place < correct_place, F.col("next")).otherwise(F.col("correct_next"))
    swapped = (F.least(place, correct_place) > 0) & (F.abs(place - correct_place) == 1) & (F.col("removed") == F.col("correct_removed")) & ~between.rlike("[0-9]")
    best = F.min(F.struct((-F.col("correct_lines")).alias("less"), "correct_street"))
    return (seen.join(other, ["postcode", "rest"]).where((F.col("correct_lines") > F.col("lines")) & (one_whole | replaced | swapped))
            .groupBy("postcode", "street", "lines").agg(best.alias("best"))
            .select("postcode", "street", "lines", "best.correct_street", (-F.col("best.less")).alias("correct_lines")))
