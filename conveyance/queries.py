"""Named queries over a folder of landed tables: ``fn(spark, data_dir) -> DataFrame``.

Each function reads the tables it needs from ``data_dir`` (one Parquet file per
table), applies the library's operators with their default parameters and returns
a lazy DataFrame. They are the catalogue of what the library answers; the
operators they call take explicit parameters for other uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.operators import analytics, marts, staging
from conveyance.operators.marts import SalesModel
from conveyance.sources import tables

# Run time used by queries that stamp lineage or versions, fixed so that results
# are reproducible; jobs take the real run time as a parameter.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 6, 0, 0)
DEFAULT_BATCH_ID = staging.batch_id_for(DEFAULT_RUN_TS)


def _model(spark: SparkSession, data_dir: str) -> SalesModel:
    return SalesModel.from_tables(spark, data_dir)


# ---------------------------------------------------------------------------
# Staging


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines as typed, cleaned, decoded rows with a hashed transaction key."""
    return _model(spark, data_dir).staged


def stage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank-rate lines parsed, incomplete ones dropped, as percent and fraction decimals."""
    return _model(spark, data_dir).staged_rates


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales line's type, new-build and tenure codes as labels and a boolean."""
    raw = tables.transfer_records(spark, data_dir)
    return staging.decode_codes(raw).select(
        "transaction_id", F.col("property_type_label").alias("property_type"),
        "is_new_build", "estate_type")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales line's address text trimmed, blanks as NULL, postcode upper-cased."""
    raw = tables.transfer_records(spark, data_dir)
    return staging.clean_address(raw).select(
        "transaction_id", "paon", "saon", "street", "locality", "town_city", "district",
        "county", "postcode")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales line's price text beside its whole-number value (NULL when unreadable)."""
    raw = tables.transfer_records(spark, data_dir)
    return staging.coerce_price(raw.withColumn("price_text", F.col("price_paid"))).select(
        "transaction_id", "price_text", "price_paid")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales line's transaction key (hash of its id) and location key (hash of its postcode)."""
    raw = tables.transfer_records(spark, data_dir)
    keyed = staging.with_sale_keys(staging.clean_address(raw))
    return keyed.select("transaction_id", F.md5("transaction_id").alias("transaction_sk"),
                        "location_sk")


def property_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales line's property key: the hash of its cleaned address parts."""
    raw = tables.transfer_records(spark, data_dir)
    keyed = staging.with_sale_keys(staging.clean_address(raw))
    return keyed.select("transaction_id", "property_nk")


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines stamped with ingestion time, source file and batch id."""
    raw = tables.transfer_records(spark, data_dir)
    stamped = staging.add_lineage(raw, DEFAULT_RUN_TS, DEFAULT_BATCH_ID)
    return stamped.select("transaction_id", "source_file", "_ingested_at", "_source_file",
                          "_batch_id")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank-rate lines with a usable date and rate."""
    obs = tables.bank_rate_obs(spark, data_dir)
    return staging.drop_incomplete(staging.parse_bank_rates(obs))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales that have a sale date (the rows the fact keeps)."""
    staged = _model(spark, data_dir).staged
    return analytics.filter_not_null(staged, "date_of_transfer").select(
        "transaction_sk", "postcode", "date_of_transfer")


def filter_ilike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales whose property type matches 'd' (a code standing for Detached)."""
    staged = analytics.with_outward_code(_model(spark, data_dir).staged)
    return analytics.filter_ilike(staged, "property_type", "d").select(
        "transaction_sk", "county", "outward_code", "property_type")


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales dated in 2024."""
    staged = _model(spark, data_dir).staged
    return analytics.filter_year(staged, 2024).select("transaction_sk", "date_of_transfer")


def filter_optional_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged new-build sales in any county."""
    staged = _model(spark, data_dir).staged
    return analytics.filter_optional_equals(staged, county=None, is_new_build=True).select(
        "transaction_sk", "county", "is_new_build")


# ---------------------------------------------------------------------------
# Marts and joins


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension: each distinct place tuple seen with a postcode."""
    return marts.build_dim_location(_model(spark, data_dir).staged)


def location_per_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One location per postcode, from its latest sale."""
    return _model(spark, data_dir).locations


def latest_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's latest sale as its current state."""
    return _model(spark, data_dir).properties


def build_fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact: dated sales with location and property keys and the rate at sale."""
    return _model(spark, data_dir).fct


def asof_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated sale with the bank rate in force on its date."""
    from conveyance.operators import temporal
    m = _model(spark, data_dir)
    dated = m.staged.where(F.col("date_of_transfer").isNotNull()).select(
        "transaction_sk", "date_of_transfer")
    return temporal.asof_by_day(dated, "date_of_transfer", m.staged_rates, "rate_date",
                                "rate_value_decimal")


def join_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated sales joined to one location per postcode."""
    m = _model(spark, data_dir)
    return m.fct.select("transaction_sk", "location_sk").join(
        m.locations, "location_sk", "inner").select(
        "transaction_sk", "location_sk", "postcode", "outward_code", "town_city", "locality",
        "district", "county")


def join_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated sales joined to their property's current version."""
    m = _model(spark, data_dir)
    return m.fct.select("transaction_sk", "property_nk").join(
        m.properties, "property_nk", "inner").select(
        "transaction_sk", "property_nk", "property_type", "is_new_build", "estate_type")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calendar with one row per day from the first to the last sale."""
    return marts.date_dimension(_model(spark, data_dir).staged)


# ---------------------------------------------------------------------------
# Market figures


def market_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rows projected to county, town, type, price and date, for all counties."""
    return analytics.market_slice(_model(spark, data_dir).star)


def market_slice_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 200,000 arbitrary rows of the market slice."""
    return analytics.market_slice_capped(analytics.market_slice(_model(spark, data_dir).star))


def median_price_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price and number of sales across all counties in 2024."""
    return analytics.median_price_query(_model(spark, data_dir).star, "%", 2024)


def county_year_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price and sales for every county, year and type, and for all types."""
    return analytics.county_year_medians(_model(spark, data_dir).star)


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """National median price, number of sales and highest price."""
    return analytics.market_kpis(analytics.market_slice(_model(spark, data_dir).star))


def monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """National median price per month, in month order."""
    return analytics.monthly_median(analytics.market_slice(_model(spark, data_dir).star))


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and share of sales per property type, largest first."""
    return analytics.type_distribution(analytics.market_slice(_model(spark, data_dir).star))


def town_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price and number of priced sales per town."""
    return analytics.town_performance(analytics.market_slice(_model(spark, data_dir).star))


def top_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten towns with the highest median price."""
    return analytics.top_towns(analytics.market_slice(_model(spark, data_dir).star))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 most recent sales of the market slice."""
    return analytics.preview_rows(analytics.market_slice(_model(spark, data_dir).star))


def county_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted distinct counties of the location dimension."""
    return analytics.county_list(marts.build_dim_location(_model(spark, data_dir).staged))


def sales_by_rate_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and median price for each period one bank rate was in force."""
    m = _model(spark, data_dir)
    return analytics.sales_by_rate_regime(m.fct, m.staged_rates)


def monthly_median_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and median price beside the headline index value."""
    m = _model(spark, data_dir)
    return analytics.monthly_median_with_index(analytics.market_slice(m.star),
                                               tables.price_index_obs(spark, data_dir))


def approx_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per county and year (rank error within 1%)."""
    return analytics.approx_median_price(_model(spark, data_dir).star)


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct properties sold per county (within 5%)."""
    return analytics.approx_distinct_properties(_model(spark, data_dir).keyed)


# ---------------------------------------------------------------------------
# Valuation


def _busiest(star: DataFrame):
    from conveyance.operators import valuation
    return valuation.busiest_segment(star).first()


def current_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bank rate at the newest rate date."""
    from conveyance.operators import valuation
    return valuation.current_rate(_model(spark, data_dir).staged_rates)


def recent_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest segment's 50 latest sales (the segment is found by Spark)."""
    from conveyance.operators import valuation
    star = _model(spark, data_dir).star
    seg = _busiest(star)
    return valuation.recent_comparables(star, seg["outward_code"], seg["property_type"],
                                        seg["is_new_build"])


def comparable_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and mean rate at sale of the busiest segment's 50 latest sales."""
    from conveyance.operators import valuation
    star = _model(spark, data_dir).star
    seg = _busiest(star)
    return valuation.comparable_averages(valuation.recent_comparables(
        star, seg["outward_code"], seg["property_type"], seg["is_new_build"]))


def segment_comparable_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base price and past rate from the 50 latest sales of every segment."""
    from conveyance.operators import valuation
    return valuation.segment_comparable_bases(_model(spark, data_dir).star)


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rate-adjusted price estimate for every valuation request."""
    from conveyance.operators import valuation
    m = _model(spark, data_dir)
    return valuation.estimate_prices(tables.valuation_requests(spark, data_dir),
                                     valuation.segment_comparable_bases(m.star),
                                     valuation.current_rate(m.staged_rates))


# ---------------------------------------------------------------------------
# Quality


def _stamped_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from conveyance.plans import ingest
    return ingest.stamp_sales_lines(tables.transfer_records(spark, data_dir),
                                    DEFAULT_RUN_TS, DEFAULT_BATCH_ID)


def _kept_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    from conveyance.plans import ingest
    return ingest.prepare_bank_rate(tables.bank_rate_obs(spark, data_dir), DEFAULT_RUN_TS,
                                    DEFAULT_BATCH_ID)


def _sales_metrics(spark, data_dir):
    from conveyance.operators import quality
    return quality.sales_file_metrics(_stamped_sales(spark, data_dir))


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty checks for each sales file, the rates and each index dataset."""
    from conveyance.operators import quality
    return (quality.check_non_empty_sales(_sales_metrics(spark, data_dir))
            .unionByName(quality.check_non_empty_rates(
                quality.rates_metrics(_kept_rates(spark, data_dir))))
            .unionByName(quality.check_non_empty_index(
                quality.index_metrics(tables.price_index_obs(spark, data_dir)))))


def check_column_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-count check of each stamped sales file (19 expected)."""
    from conveyance.operators import quality
    return quality.check_column_count(_sales_metrics(spark, data_dir))


def check_null_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value fractions of id, price, date and postcode per sales file."""
    from conveyance.operators import quality
    return quality.check_null_fraction(_sales_metrics(spark, data_dir))


def check_median_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible-median warning check per sales file."""
    from conveyance.operators import quality
    return quality.check_median_range(_sales_metrics(spark, data_dir))


def check_no_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-missing-rate check of the kept rate lines."""
    from conveyance.operators import quality
    return quality.check_no_nulls(quality.rates_metrics(_kept_rates(spark, data_dir)))


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates within 0 to 20 percent check."""
    from conveyance.operators import quality
    return quality.check_value_range(quality.rates_metrics(_kept_rates(spark, data_dir)))


def check_expected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected index columns present, per index dataset (warnings)."""
    from conveyance.operators import quality
    return quality.check_expected_columns(
        quality.index_metrics(tables.price_index_obs(spark, data_dir)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness tests of staged transaction keys and rate dates."""
    from conveyance.operators import quality
    m = _model(spark, data_dir)
    return quality.check_unique(m.staged, m.staged_rates)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null tests of the required staged columns."""
    from conveyance.operators import quality
    m = _model(spark, data_dir)
    return quality.check_not_null(m.staged, m.staged_rates)


def run_staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven staging data tests with failures and status."""
    from conveyance.operators import quality
    m = _model(spark, data_dir)
    return quality.run_staging_tests(m.staged, m.staged_rates)


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail verdict of each yearly sales file from its checks."""
    from conveyance.operators import quality
    return quality.validate_sales(_sales_metrics(spark, data_dir)).verdicts


def validate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail verdict of the rate load."""
    from conveyance.operators import quality
    return quality.validate_rates(quality.rates_metrics(_kept_rates(spark, data_dir))).verdicts


def validate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of each index dataset load (missing columns only warn)."""
    from conveyance.operators import quality
    return quality.validate_index(quality.index_metrics(tables.price_index_obs(spark, data_dir))).verdicts


# ---------------------------------------------------------------------------
# Masking (shown for the masked tier, the one that transforms every column)

MASKING_ROLE = "ANALYST"


def mask_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register's house, flat and street as the ANALYST tier sees them."""
    from conveyance.operators import masking
    return masking.mask_address(tables.property_register(spark, data_dir), MASKING_ROLE)


def mask_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register's postcodes as the ANALYST tier sees them."""
    from conveyance.operators import masking
    return masking.mask_postcode(tables.property_register(spark, data_dir), MASKING_ROLE)


def masked_property_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property register as the ANALYST tier sees it."""
    from conveyance.operators import masking
    return masking.masked_property_view(tables.property_register(spark, data_dir), MASKING_ROLE)


# ---------------------------------------------------------------------------
# Catalogue, ingestion and the raw zone (jobs write under the shared folder)


def resolve_dataset_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index dataset's latest CSV address, or why it cannot be resolved."""
    from conveyance.sources import catalogue
    return catalogue.resolve_dataset_links(tables.dataset_docs(spark, data_dir),
                                           tables.version_docs(spark, data_dir))


def ingest_sales_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the 2024 sales file as raw partition year=2024 and returns it."""
    from conveyance import workspace
    from conveyance.plans import ingest
    result = ingest.ingest_sales_year(
        spark, tables.transfer_records(spark, data_dir), 2024,
        workspace.fresh_path(spark, "raw-sales"), DEFAULT_RUN_TS, DEFAULT_BATCH_ID)
    return result.data


def ingest_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first load of 2022-2025, then a catch-up run asking for 2024-2026: the
    second run skips the landed years and reports the missing file as failed."""
    from conveyance import workspace
    from conveyance.plans import ingest
    lines = tables.transfer_records(spark, data_dir)
    root = workspace.fresh_path(spark, "raw-sales")
    ingest.ingest_sales_incremental(spark, lines, [2022, 2023, 2024, 2025], root,
                                    DEFAULT_RUN_TS, DEFAULT_BATCH_ID)
    later = DEFAULT_RUN_TS + dt.timedelta(days=31)
    return ingest.ingest_sales_incremental(spark, lines, [2024, 2025, 2026], root, later,
                                           staging.batch_id_for(later)).status


def ingest_bank_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the raw rate partition with the whole history and returns it."""
    from conveyance import workspace
    from conveyance.plans import ingest
    result = ingest.ingest_bank_rate(spark, tables.bank_rate_obs(spark, data_dir),
                                     workspace.fresh_path(spark, "raw-rates"),
                                     DEFAULT_RUN_TS, DEFAULT_BATCH_ID)
    return result.data


def ingest_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the headline index dataset's rows and returns them."""
    from conveyance import workspace
    from conveyance.plans import ingest
    result = ingest.ingest_price_index(
        spark, tables.dataset_docs(spark, data_dir), tables.version_docs(spark, data_dir),
        tables.price_index_obs(spark, data_dir), "cpx01",
        workspace.fresh_path(spark, "raw-index"), DEFAULT_RUN_TS, DEFAULT_BATCH_ID)
    if result.error:
        raise RuntimeError(f"index link resolution failed: {result.error}")
    return result.data


def replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloads the rate dataset's one partition and reports rows written."""
    from conveyance import workspace
    from conveyance.plans import ingest
    prepared = ingest.prepare_bank_rate(tables.bank_rate_obs(spark, data_dir),
                                        DEFAULT_RUN_TS, DEFAULT_BATCH_ID)
    return ingest.replace_load(spark, prepared, workspace.fresh_path(spark, "raw-rates"),
                               "rates")


def load_landing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends every stamped sales line to a typed landing table and returns it."""
    from conveyance import workspace
    from conveyance.sources import landing
    raw = tables.transfer_records(spark, data_dir)
    stamped = staging.add_lineage(raw, DEFAULT_RUN_TS, DEFAULT_BATCH_ID)
    load_ts = DEFAULT_RUN_TS + dt.timedelta(hours=1)
    path = workspace.fresh_path(spark, "landing-sales")
    landing.load_landing_table(stamped, path, load_ts)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Transform, history and refresh


def materialize_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes staging views and mart tables and reports their row counts."""
    from conveyance import workspace
    from conveyance.plans import transform
    return transform.materialize_models(spark, _model(spark, data_dir),
                                        workspace.fresh_path(spark, "marts"))


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the transform and reports each node's status and rows."""
    from conveyance import workspace
    from conveyance.plans import transform
    return transform.build_marts(spark, _model(spark, data_dir),
                                 workspace.fresh_path(spark, "marts"), DEFAULT_RUN_TS)


def store_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the run's checks to a quality-results table and returns them."""
    from conveyance import workspace
    from conveyance.plans import transform
    checks = transform.all_quality_checks(_model(spark, data_dir),
                                          _stamped_sales(spark, data_dir),
                                          _kept_rates(spark, data_dir),
                                          tables.price_index_obs(spark, data_dir))
    return transform.store_quality_results(checks, workspace.fresh_path(spark, "quality"),
                                           DEFAULT_RUN_TS, DEFAULT_BATCH_ID)


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly run: three ingests, then the transform; status per task."""
    from conveyance import workspace
    from conveyance.plans import refresh
    return refresh.monthly_refresh(
        spark, tables.transfer_records(spark, data_dir), tables.bank_rate_obs(spark, data_dir),
        tables.dataset_docs(spark, data_dir), tables.version_docs(spark, data_dir),
        tables.price_index_obs(spark, data_dir), workspace.fresh_path(spark, "refresh"),
        DEFAULT_RUN_TS, DEFAULT_BATCH_ID)


def merge_split_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address with one common key for all spellings of its property."""
    from conveyance.operators import addresses
    return addresses.merge_split_properties(_model(spark, data_dir).staged)


def rate_sensitivity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far estimates from earlier comparables lie from actual prices, by year and type."""
    from conveyance.operators import backtest
    m = _model(spark, data_dir)
    return backtest.rate_sensitivity_backtest(m.staged, m.staged_rates)


def market_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every national dashboard figure as one long-form table."""
    from conveyance.plans import dashboard
    return dashboard.market_dashboard(_model(spark, data_dir).star)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price index per postcode area from properties that sold more than once."""
    from conveyance.operators import repeat_sales
    return repeat_sales.repeat_sales_index(_model(spark, data_dir).staged)


def enrich_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location with the latest house price figure of its outward code, else the national one."""
    return marts.enrich_locations(_model(spark, data_dir).locations, tables.area_index_obs(spark, data_dir),
                                  tables.price_index_obs(spark, data_dir))


def learned_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model on all priced sales and score every valuation request."""
    from conveyance.operators import model as price_model
    from conveyance.operators import valuation
    m = _model(spark, data_dir)
    fitted = price_model.train_price_model(m.star)
    now = valuation.current_rate(m.staged_rates).select("rate_value_decimal").scalar()
    return price_model.predict_requests(fitted, tables.valuation_requests(spark, data_dir), now)


def price_trend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of the median price in every outward code."""
    return analytics.price_trend_by_area(_model(spark, data_dir).star)


def find_reissued_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that a yearly file delivers again after an earlier file, and whether they changed."""
    from conveyance.operators import reissues
    return reissues.reissued_sales(tables.transfer_records(spark, data_dir))


def value_thin_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate for every valuation request, borrowing from the wider market where sales are few."""
    from conveyance.operators import thin_markets, valuation
    m = _model(spark, data_dir)
    return thin_markets.value_thin_markets(tables.valuation_requests(spark, data_dir), thin_markets.pooled_sales(m.staged, m.staged_rates),
                                           valuation.current_rate(m.staged_rates))


def rolling_area_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price of the past twelve months for every month, district, county and the country,
    from monthly summaries that are stored first."""
    from conveyance import workspace
    from conveyance.plans import summaries
    from conveyance.sources import lake
    root = workspace.fresh_path(spark, "monthly-summaries")
    lake.publish_table(summaries.monthly_summaries(_model(spark, data_dir).staged), root)
    return summaries.rolling_medians(lake.read_published(spark, root))


def complete_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales reported so far for each county and month, and how many late registrations will make of them."""
    from conveyance.operators import late_sales
    return late_sales.expected_sales(tables.transfer_updates(spark, data_dir))


def anonymised_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales published with places that at least ten properties share; the rest is withheld and counted."""
    from conveyance import workspace
    from conveyance.plans import open_extract
    extract, _ = open_extract.publish_extract(_model(spark, data_dir).staged, workspace.fresh_path(spark, "open-extract"))
    return extract
