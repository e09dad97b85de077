"""Lake jobs over a root holding the ``change_feed`` table (records of the change topics).

The scheduled run is one Spark job chain: stage, transform, check, export. Each layer is written with
a full overwrite, so a rerun on the same raw layer rebuilds the same layers; a failed quality rule
stops the run before the export, leaving the warehouse table as it was (``run_lake`` then raises,
the report-returning jobs return the report); any other error propagates.

The warehouse connection comes from the session: ``spark.lakekit.warehouse.url`` and optionally
``.user``, ``.password`` and ``.driver``. When no URL is set, an embedded Derby database inside the
run's folder is used (local sessions only: it lives in the driver's JVM).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit import session
from lakekit.operators import quality
from lakekit.plans import audit, cdc, history
from lakekit.sources import files, warehouse
from lakekit.sources.tables import table

WAREHOUSE_CONF = "spark.lakekit.warehouse"
CUSTOMER_TABLE = "customer_dimension"
PRODUCT_TABLE = "product_dimension"
HISTORY_TABLE = "customer_history"
REQUIRED_CUSTOMER_COLUMNS = ("first_name", "last_name", "email")

# Jobs that return a quality report and export nothing when one of its rules fails.
GATED = ("lake_daily_run", "multi_table_quality_gate")


def warehouse_target(spark: SparkSession, folder: str) -> tuple[str, dict]:
    """JDBC URL and connection properties of the warehouse for this session."""
    url = spark.conf.get(f"{WAREHOUSE_CONF}.url", None)
    props = {}
    for k in ("user", "password", "driver"):
        v = spark.conf.get(f"{WAREHOUSE_CONF}.{k}", None)
        if v:
            props[k] = v
    if url:
        return url, props
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {WAREHOUSE_CONF}.url: an embedded database is only reachable in local mode")
    local = folder.removeprefix("file:")
    return warehouse.derby_url(local), {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


# ---------------------------------------------------------------- pipeline steps


def stage_table(spark: SparkSession, layout: cdc.LakeLayout, spec: cdc.TableSpec) -> str:
    """Stage a table's landed changes into Parquet (full reload). Returns the staging path."""
    staged = cdc.stage(spark, layout.raw_topic(spec.topic), spec.row_schema)
    files.write_parquet(staged, layout.staging(spec.name))
    return layout.staging(spec.name)


def transform_table(spark: SparkSession, layout: cdc.LakeLayout, spec: cdc.TableSpec) -> str:
    """Build the processing layer from staging (full overwrite). Returns the processing path."""
    changes = files.read_parquet(spark, layout.staging(spec.name))
    files.write_parquet(cdc.processing(changes, spec), layout.processing(spec.name))
    return layout.processing(spec.name)


def check_table(spark: SparkSession, layout: cdc.LakeLayout, spec: cdc.TableSpec) -> DataFrame:
    """The quality report of a table's processing layer (not empty, unique id, and no NULL e-mail for customers)."""
    snap = files.read_parquet(spark, layout.processing(spec.name))
    not_null = ("email",) if "email" in spec.row_fields else ()
    return quality.quality_report(snap, key="id", not_null=not_null, table_name=spec.name)


def export_table(spark: SparkSession, layout: cdc.LakeLayout, spec: cdc.TableSpec, url: str, props: dict, table_name: str) -> None:
    """Replace the warehouse dimension of a table with its processing layer."""
    snap = files.read_parquet(spark, layout.processing(spec.name))
    warehouse.replace_table(cdc.dimension(snap, spec), url, table_name, props)


def run_lake(
    spark: SparkSession,
    layout: cdc.LakeLayout,
    specs: list[tuple[cdc.TableSpec, str]],
    url: str | None = None,
    props: dict | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Stage and transform every table, check them all with one gate, then export every dimension.

    The gate writes one small report for all tables under ``reports/quality`` and returns it read
    back. If any rule fails, no table is exported; with ``raise_on_failure`` (the default, for
    schedulers that must fail the run) every failure is raised in one ``QualityGateError``.
    Without ``url``, the session's warehouse is looked up once the gate has passed: a blocked run needs none.
    """
    session.use_utc(spark)
    for spec, _ in specs:
        stage_table(spark, layout, spec)
        transform_table(spark, layout, spec)
    reports = [check_table(spark, layout, spec) for spec, _ in specs]
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    files.write_parquet(report, layout.report("quality"))
    report = files.read_parquet(spark, layout.report("quality"))
    failed = quality.failures(report)
    if failed:
        if raise_on_failure:
            raise quality.QualityGateError(failed)
        return report
    if url is None:
        url, props = warehouse_target(spark, layout.root)
    for spec, table_name in specs:
        export_table(spark, layout, spec, url, props, table_name)
    return report


# ---------------------------------------------------------------- jobs over a root


def _records(spark: SparkSession, root: str) -> DataFrame:
    session.use_utc(spark)
    return table(spark, root, "change_feed")


def _landed_lake(spark: SparkSession, root: str, name: str, *specs: cdc.TableSpec) -> cdc.LakeLayout:
    """A new lake with the topics of the given tables (customers by default) landed."""
    layout = cdc.LakeLayout(session.run_folder(spark, name))
    topics = [spec.topic for spec in specs or [cdc.CUSTOMERS]]
    cdc.land_raw(_records(spark, root).where(F.col("topic").isin(topics)), layout.raw)
    return layout


def _lazy_changes(spark: SparkSession, root: str, spec: cdc.TableSpec = cdc.CUSTOMERS) -> DataFrame:
    return cdc.parse_records(_records(spark, root), spec)


def _lazy_processing(spark: SparkSession, root: str) -> DataFrame:
    return cdc.processing(_lazy_changes(spark, root), cdc.CUSTOMERS)


def cdc_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current customer rows with deletes applied, text uncleaned."""
    return cdc.snapshot(_lazy_changes(spark, root), cdc.CUSTOMERS, "apply")


def cdc_last_known_image(spark: SparkSession, root: str) -> DataFrame:
    """Newest non-delete image per customer: deleted customers keep their last image."""
    return cdc.snapshot(_lazy_changes(spark, root), cdc.CUSTOMERS, "ignore")


def cdc_stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Land the change records, stage the customer changes to Parquet, return the staging layer."""
    layout = _landed_lake(spark, root, "stage-customers")
    return files.read_parquet(spark, stage_table(spark, layout, cdc.CUSTOMERS))


def cdc_customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Land, stage and transform customers; return the processing layer read back."""
    layout = _landed_lake(spark, root, "customer-snapshot")
    stage_table(spark, layout, cdc.CUSTOMERS)
    return files.read_parquet(spark, transform_table(spark, layout, cdc.CUSTOMERS))


def customer_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Land, stage, transform and export customers; return the warehouse table read back."""
    layout = _landed_lake(spark, root, "customer-dimension")
    url, props = warehouse_target(spark, layout.root)
    stage_table(spark, layout, cdc.CUSTOMERS)
    transform_table(spark, layout, cdc.CUSTOMERS)
    export_table(spark, layout, cdc.CUSTOMERS, url, props, CUSTOMER_TABLE)
    return warehouse.read_table(spark, url, CUSTOMER_TABLE, props, partition_column=cdc.CUSTOMERS.key_name)


def history_of_portions(spark: SparkSession, portions: list[DataFrame]) -> DataFrame:
    """Load portions of change records one after the other into a new history; return the warehouse table read back."""
    session.use_utc(spark)
    layout = cdc.LakeLayout(session.run_folder(spark, "customer-history"))
    url, props = warehouse_target(spark, layout.root)
    for records in portions:
        history.load_history(spark, layout, cdc.parse_records(records, cdc.CUSTOMERS), url, props, HISTORY_TABLE)
    return warehouse.read_table(spark, url, HISTORY_TABLE, props, partition_column="customer_id")


def customer_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every customer with the period in which it was valid, from the warehouse."""
    return history_of_portions(spark, [_records(spark, root)])


def customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse customers per month of their latest change, read back from the warehouse."""
    return cdc.customers_by_month(customer_dimension_load(spark, root))


def lake_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled run for customers: stage, transform, check, export. Returns the quality report;
    when a rule fails the export is skipped and the report shows which (``run_lake`` raises instead)."""
    layout = _landed_lake(spark, root, "daily-run")
    report = run_lake(spark, layout, [(cdc.CUSTOMERS, CUSTOMER_TABLE)], raise_on_failure=False)
    return report.drop("table_name")


def products_cdc_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The same lake flow for products; returns the warehouse product table read back."""
    layout = _landed_lake(spark, root, "product-dimension", cdc.PRODUCTS)
    url, props = warehouse_target(spark, layout.root)
    stage_table(spark, layout, cdc.PRODUCTS)
    transform_table(spark, layout, cdc.PRODUCTS)
    export_table(spark, layout, cdc.PRODUCTS, url, props, PRODUCT_TABLE)
    return warehouse.read_table(spark, url, PRODUCT_TABLE, props, partition_column=cdc.PRODUCTS.key_name)


def multi_table_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Customers and products processed, one shared gate, then both exports; returns the report.
    When any rule fails neither table is exported."""
    layout = _landed_lake(spark, root, "multi-table", cdc.CUSTOMERS, cdc.PRODUCTS)
    specs = [(cdc.CUSTOMERS, CUSTOMER_TABLE), (cdc.PRODUCTS, PRODUCT_TABLE)]
    report = run_lake(spark, layout, specs, raise_on_failure=False)
    return report.select(F.col("table_name"), "rule", "observed", "passed")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The three customer checks on the processing snapshot, as a report (never raises)."""
    return quality.quality_report(_lazy_processing(spark, root), key="id", not_null=("email",))


def completeness_check(spark: SparkSession, root: str) -> DataFrame:
    """Per required customer column, rows where the value is NULL or empty."""
    return quality.completeness(_lazy_processing(spark, root), REQUIRED_CUSTOMER_COLUMNS)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the customer staging layer beside rows of the processing layer."""
    changes = _lazy_changes(spark, root)
    return quality.layer_row_counts({"staging": changes, "processing": cdc.processing(changes, cdc.CUSTOMERS)})


def customers_by_last_op(spark: SparkSession, root: str) -> DataFrame:
    """Processing-layer customers per operation of their latest change."""
    return cdc.customers_by_last_op(_lazy_processing(spark, root))


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Processing-layer customers per e-mail domain."""
    return cdc.email_domain_counts(_lazy_processing(spark, root))


def duplicate_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Current customers grouped into persons by shared e-mail addresses and phone numbers."""
    return cdc.duplicate_accounts(_lazy_changes(spark, root))


def change_capture_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per change topic and day, how long records took from capture to the broker."""
    return cdc.capture_lag(_records(spark, root))


def change_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Every value that changes to customers and products set, altered or removed."""
    return audit.audit_trail(_records(spark, root), {spec.topic: spec.name for spec in (cdc.CUSTOMERS, cdc.PRODUCTS)})


def change_feed_loss_check(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition, whether changes are missing from the feed."""
    return audit.loss_check(_records(spark, root))
