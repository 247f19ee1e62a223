"""Data quality checks on the stored tables: key uniqueness, referential integrity, date gaps, lineage and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring

from bronzegate.declarations import Declaration
from bronzegate.functions.text import parse_day
from bronzegate.operators import quality
from bronzegate.operators.identity import resolve_identities, resolve_reporting_lines
from bronzegate.operators.joins import union_all
from bronzegate.queries.inputs import STORED_TABLES, Inputs
from bronzegate.trade import BUYERS, DOCS, EMP, OUTLETS, PRODUCTS, SALES, SALES_TOTALS


def _union_findings_by_table(findings: dict[Declaration, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select(lit(f"stored_{table.name}").alias("table_name"), "*")
        for table, df in findings.items()
    ]
    return union_all(tagged_dfs)


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored table's key uniqueness, which the loaders assume but don't enforce."""
    inputs = Inputs(spark, data_dir)
    return _union_findings_by_table(
        {
            table: quality.profile_key_uniqueness(inputs.stored(table), table.key)
            for table in STORED_TABLES
        }
    )


def find_broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in sales: buyers, products, sales reps, documents or outlets that were never loaded."""
    inputs = Inputs(spark, data_dir)
    dimensions = {
        table.key[0]: inputs.stored(table) for table in (BUYERS, PRODUCTS, EMP, DOCS)
    }
    dimensions["outletref"] = inputs.outlet_snapshots().rows
    return quality.find_orphan_foreign_keys(inputs.stored(SALES), "day", dimensions)


def check_lines_against_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose separately loaded lines and header don't match, or where either is missing."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.stored(SALES)
    headers = inputs.stored(DOCS)
    return quality.reconcile_lines_with_headers(
        lines, headers, "docref", ["day", "buyerid", "doctypeid"]
    )


def find_docs_in_several_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents stored in multiple day partitions because a reload changed their date and left the old rows."""
    read_stored = Inputs(spark, data_dir).stored
    return _union_findings_by_table(
        {
            table: quality.find_keys_in_multiple_days(
                read_stored(table), "docref", "day"
            )
            for table in (SALES, DOCS)
        }
    )


def find_missing_buyer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each distributor's stored sales. A gap means data loss if the source has rows in it."""
    inputs = Inputs(spark, data_dir)
    return quality.find_date_gaps(
        inputs.source_sales(), inputs.stored(SALES), "buyerid", "day"
    )


def partition_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs wrote each sales and documents day partition and when, to reveal mixed or missing lineage."""
    read_stored = Inputs(spark, data_dir).stored
    return _union_findings_by_table(
        {
            table: quality.summarise_partition_lineage(read_stored(table), "day")
            for table in (SALES, DOCS)
        }
    )


def profile_outlet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every outlet snapshot, to detect degrading source quality."""
    return quality.profile_columns(
        Inputs(spark, data_dir).outlet_snapshots().rows, ["run_id"], OUTLETS.columns
    )


def sales_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals of the stored sales by month, buyer region and brand, with all subtotals, for sign-off."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.stored(SALES).withColumn(
        "sale_month", substring(parse_day("day").cast("string"), 1, 7)
    )
    sales = quality.add_dimension_attribute(
        sales, inputs.stored(BUYERS), "buyerid", "buyerregion"
    )
    sales = quality.add_dimension_attribute(
        sales, inputs.stored(PRODUCTS), "productid", "brand"
    )
    return quality.control_totals(
        sales, ["sale_month", "buyerregion", "brand"], "docref", SALES_TOTALS
    )


def outlet_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the latest outlets into connected components linked by a shared shop ID or company registration number."""
    outlets = Inputs(spark, data_dir).outlet_snapshots().last()
    return resolve_identities(outlets, "outletref", ["outletuniqueref", "edrpou"])


def supervisor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each sales rep's supervisor chain to its end, to reveal unknown names, ambiguous names and cycles."""
    reporting_lines = resolve_reporting_lines(
        Inputs(spark, data_dir).stored(EMP), "empref", "salerepname", "supervisorname"
    )
    return reporting_lines.withColumnRenamed("last", "last_empref")
