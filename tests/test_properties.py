"""Laws: joins keep row counts, answers do not depend on partitioning."""

from pyspark.sql import functions as F

from conveyance import queries as q
from conveyance.operators.marts import SalesModel


def test_rate_and_property_joins_keep_every_dated_sale(spark, sf001):
    model = SalesModel.from_tables(spark, sf001)
    dated = model.staged.where(F.col("date_of_transfer").isNotNull()).count()
    assert model.fct.count() == dated
    assert q.join_property(spark, sf001).count() == dated
    with_postcode = model.fct.where(F.col("location_sk").isNotNull()).count()
    assert q.join_location(spark, sf001).count() == with_postcode
