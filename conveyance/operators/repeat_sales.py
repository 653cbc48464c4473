"""A house price index from properties that sold more than once.

Comparing each property with itself keeps changes in what sells out of the index. Every two
successive priced years of a property form a pair; the yearly log levels of an area are the
least-squares fit to its pairs' log price ratios.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHOLE_COUNTRY = "All"
ADDRESS = ("paon", "saon", "street", "postcode")


def price_pairs(staged: DataFrame) -> DataFrame:
    """``area``, ``start``, ``end`` and ``ratio`` (log) of each pair of successive priced years.

    A property's price in a year is the median of its distinct prices, so repeated lines change
    nothing. The median and the window see one property only.
    """
    priced = (staged.where("paon is not null and postcode is not null and date_of_transfer is not null and price_paid > 0")
              .select(*ADDRESS, F.year("date_of_transfer").alias("year"), F.col("price_paid").cast("double").alias("price"))
              .distinct())
    yearly = priced.groupBy(*ADDRESS, "year").agg(F.median("price").alias("price"))
    own = Window.partitionBy(*ADDRESS).orderBy("year")
    return (yearly.withColumns({"start": F.lag("year").over(own), "ratio": F.log("price") - F.log(F.lag("price").over(own))})
            .where("start is not null")
            .select(F.nullif(F.regexp_extract("postcode", "^[A-Z]+", 0), F.lit("")).alias("area"), "start",
                    F.col("year").alias("end"), "ratio"))


def _fit(sums: pd.DataFrame) -> pd.DataFrame:
    """Solve one area's normal equations; there is a row for each two years, so at most a few thousand."""
    years = np.unique(sums[["start", "end"]])
    place = {year: k for k, year in enumerate(years)}
    a, b = sums["start"].map(place).to_numpy(), sums["end"].map(place).to_numpy()
    n, total = sums["n"].to_numpy(float), sums["total"].to_numpy(float)
    matrix, right = np.zeros((len(years), len(years))), np.zeros(len(years))
    np.add.at(matrix, (a, a), n)
    np.add.at(matrix, (b, b), n)
    np.add.at(matrix, (a, b), -n)
    np.add.at(matrix, (b, a), -n)
    np.add.at(right, b, total)
    np.add.at(right, a, -total)
    linked = np.zeros(len(years), bool)
    linked[0] = True
    while (more := linked | (matrix[linked] != 0).any(axis=0)).sum() > linked.sum():
        linked = more
    level = np.full(len(years), np.nan)
    level[0] = 0.0
    free = np.flatnonzero(linked)[1:]
    level[free] = np.linalg.solve(matrix[np.ix_(free, free)], right[free])
    return pd.DataFrame({"area": sums["area"].iloc[0], "year": years.astype("int32"),
                         "pairs": np.diag(matrix).astype("int64"), "index_value": 100 * np.exp(level)})


def repeat_sales_index(staged: DataFrame) -> DataFrame:
    """``area``, ``year``, ``pairs`` and ``index_value`` (100 in the area's first year) for each postcode
    area and for all together. A year that no chain of pairs links to the first has no value."""
    pairs = price_pairs(staged)
    areas = F.explode(F.array_compact(F.array("area", F.lit(WHOLE_COUNTRY)))).alias("area")
    sums = (pairs.select(areas, "start", "end", "ratio").groupBy("area", "start", "end")
            .agg(F.count("*").alias("n"), F.sum("ratio").alias("total")))
    fitted = sums.groupBy("area").applyInPandas(_fit, "area string, year int, pairs long, index_value double")
    return fitted.withColumn("index_value", F.when(~F.isnan("index_value"), F.col("index_value")))
