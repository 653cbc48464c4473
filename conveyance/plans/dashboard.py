"""All dashboard figures for one county as one long-form table.

The figures share one market slice. It is written to the shared folder once and every
figure is computed from there, so the sales are joined a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance import workspace
from conveyance.operators import analytics

DASHBOARD_COLUMNS = ("figure", "rank", "item", "value", "sales_count", "date_of_transfer",
                     "town_city", "county", "property_type")


def _shape(df: DataFrame, figure: str, rank=None, item=None, value=None, count=None,
           date=None, place=(None, None, None)) -> DataFrame:
    def lit_or(c, typ):
        return (c if c is not None else F.lit(None)).cast(typ)
    return df.select(F.lit(figure).alias("figure"), lit_or(rank, "int").alias("rank"),
                     lit_or(item, "string").alias("item"), lit_or(value, "double").alias("value"),
                     lit_or(count, "long").alias("sales_count"),
                     lit_or(date, "date").alias("date_of_transfer"),
                     *[lit_or(c, "string").alias(n) for c, n in zip(place, DASHBOARD_COLUMNS[-3:])])


def market_dashboard(star: DataFrame, county: str | None = None) -> DataFrame:
    """Headline figures, monthly trend, type shares, top towns and preview rows."""
    path = workspace.fresh_path(star.sparkSession, "market-slice")
    once = analytics.market_slice(star, county)
    once.write.parquet(path)
    slice_ = star.sparkSession.read.schema(once.schema).parquet(path)
    kpis = analytics.market_kpis(slice_)
    parts = [
        _shape(kpis, "kpi", item=F.lit("median_price"), value=F.col("median_price"),
               count=F.col("sales_count")),
        _shape(kpis, "kpi", item=F.lit("max_price"), value=F.col("max_price"),
               count=F.col("sales_count")),
        _shape(analytics.monthly_median(slice_), "monthly_median", item=F.col("month"),
               value=F.col("median_price")),
        _shape(analytics.type_distribution(slice_), "type_share", item=F.col("property_type"),
               value=F.col("share"), count=F.col("sales_count")),
        _shape(analytics.top_towns(slice_), "top_town", rank=F.col("rank"),
               item=F.col("town_city"), value=F.col("median_price"), count=F.col("sales_count")),
        _shape(analytics.preview_rows(slice_), "preview", item=F.col("transaction_sk"),
               value=F.col("price_paid"), date=F.col("date_of_transfer"),
               place=(F.col("town_city"), F.col("county"), F.col("property_type"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
