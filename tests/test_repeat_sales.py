import math

from conveyance.operators.repeat_sales import repeat_sales_index


def test_index_of_a_few_properties(spark):
    """Made-up sales: two properties double from 2000 to 2002, one falls in another area."""
    rows = [("1", None, "A ST", "QA1 1AA", "2000-05-01", 100), ("1", None, "A ST", "QA1 1AA", "2001-05-01", 150),
            ("1", None, "A ST", "QA1 1AA", "2001-05-01", 150), ("1", None, "A ST", "QA1 1AA", "2002-05-01", 200),
            ("2", "F", "A ST", "QA1 1AA", "2000-01-01", 50), ("2", "F", "A ST", "QA1 1AA", "2002-01-01", 100),
            ("3", None, None, "QB1 1AA", "2005-01-01", 80), ("3", None, None, "QB1 1AA", "2006-01-01", 40),
            ("4", None, "A ST", "QA1 1AA", "2000-01-01", 70), ("5", None, "A ST", None, "2000-01-01", 70),
            ("6", None, "B ST", "QA1 1AA", "2000-01-01", 0), ("6", None, "B ST", "QA1 1AA", "2001-01-01", 10)]
    staged = spark.createDataFrame(rows, "paon string, saon string, street string, postcode string, d string, price_paid int")
    out = {(r["area"], r["year"]): (r["pairs"], r["index_value"])
           for r in repeat_sales_index(staged.withColumn("date_of_transfer", staged["d"].cast("date"))).collect()}
    assert {k: n for k, (n, _) in out.items()} == {
        ("QA", 2000): 2, ("QA", 2001): 2, ("QA", 2002): 2, ("QB", 2005): 1, ("QB", 2006): 1,
        ("All", 2000): 2, ("All", 2001): 2, ("All", 2002): 2, ("All", 2005): 1, ("All", 2006): 1}
    for key, value in {("QA", 2000): 100, ("QA", 2001): 150, ("QA", 2002): 200, ("QB", 2006): 50, ("All", 2002): 200}.items():
        assert math.isclose(out[key][1], value)
    assert out[("All", 2005)][1] is None and out[("All", 2006)][1] is None
