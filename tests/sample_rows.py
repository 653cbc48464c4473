"""Small hand-made inputs shaped like the landed tables (all values made up)."""

from conveyance.sources.tables import SALES_SOURCE_COLUMNS

SALES_SCHEMA = ", ".join(f"{c} string" for c in (*SALES_SOURCE_COLUMNS, "source_file"))
RATES_SCHEMA = "date string, iumabedr string"

# Three sales made up for the tests, as a yearly file lists them.
THREE_SALES = [
    ("{SALE-ONE}", "310000", "2021-02-09 00:00", "QA3 4ZX", "D", "N", "F", "THE OLD MILL", "", "WILLOW BANK", "",
     "ALDERFORD", "EASTMERE", "NORTHSHIRE", "A", "A", "pp-2021.csv"),
    ("{SALE-TWO}", "190000", "2021-05-27 00:00", "QB12 7TT", "F", "Y", "L", "7", "UNIT 2", "QUAY ROAD", "", "ALDERFORD",
     "EASTMERE", "NORTHSHIRE", "A", "A", "pp-2021.csv"),
    ("{SALE-THREE}", "222000", "2021-11-30 00:00", "QC5 9LM", "S", "N", "F", "88", "", "MOOR LANE", "", "BRACKENHAM",
     "WESTMERE", "SOUTHSHIRE", "A", "A", "pp-2021.csv"),
]

THREE_RATES = [("04 Jan 2021", "2.50"), ("11 Mar 2021", "2.50"), ("18 Oct 2021", "3.00")]


def sales_df(spark, rows=THREE_SALES):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def rates_df(spark, rows=THREE_RATES):
    return spark.createDataFrame(rows, RATES_SCHEMA)


def sale(tid, price, date, postcode, ptype="T", old_new="N", duration="F", paon="1", saon=None,
         street="HIGH STREET", town="TOWN", county="COUNTY", source_file="pp-2024.csv",
         status="A", locality=None, district="DISTRICT"):
    return (tid, price, date, postcode, ptype, old_new, duration, paon, saon, street, locality,
            town, district, county, "A", status, source_file)
