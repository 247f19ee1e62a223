"""Schemas for the trade lakehouse: seven distributor report tables, three CRM entities and five exports."""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    TimestampType,
)

from bronzegate.declarations import Declaration, Entity, optional_field, required_field

ID = LongType()
COUNT_TYPE = IntegerType()
MONEY_TYPE = DecimalType(38, 3)
MEASURE_TYPE = DecimalType(38, 2)

SALES = Declaration(
    "sales",
    (
        required_field("day"),
        optional_field("buyerid", ID),
        optional_field("outletref"),
        optional_field("docref"),
        optional_field("productid", ID),
        optional_field("doctypeid", ID),
        optional_field("empref"),
        optional_field("qty", COUNT_TYPE),
        optional_field("sum", MONEY_TYPE),
    ),
    key=("buyerid", "outletref", "docref", "productid", "doctypeid", "empref"),
    day_column="day",
)

# Maps each sales control total to the column it sums.
SALES_TOTALS = {"qty": "qty", "amount": "sum"}

STOCKS = Declaration(
    "stocks",
    (
        required_field("day"),
        optional_field("buyerid", ID),
        optional_field("productid", ID),
        optional_field("qty", COUNT_TYPE),
        optional_field("sum", MONEY_TYPE),
        optional_field("liters", MEASURE_TYPE),
        optional_field("promoid", ID),
    ),
    key=("day", "buyerid", "productid"),
    day_column="day",
)

DOCS = Declaration(
    "docs",
    (
        required_field("docref"),
        optional_field("buyerid", ID),
        required_field("day"),
        optional_field("docno"),
        optional_field("doctypeid", ID),
        optional_field("doctypename"),
    ),
    key=("docref",),
    day_column="day",
)

EMP = Declaration(
    "emp",
    (
        required_field("empref"),
        optional_field("buyerid", ID),
        required_field("salerepname"),
        optional_field("supervisorname"),
        optional_field("salereptype"),
    ),
    key=("empref",),
)

BUYERS = Declaration(
    "buyers",
    (
        required_field("buyerid", ID),
        optional_field("buyername"),
        optional_field("buyerstoragename"),
        optional_field("activity"),
        optional_field("country"),
        optional_field("closingdate"),
        optional_field("curname"),
        optional_field("curnumber"),
        optional_field("pricecurnumber"),
        optional_field("tmid", ID),
        optional_field("dmid", ID),
        optional_field("svid", ID),
        optional_field("geoid"),
        optional_field("channel"),
        optional_field("buyerregion"),
        optional_field("balance"),
        optional_field("representation"),
        optional_field("tm"),
        optional_field("dm"),
        optional_field("sv"),
        optional_field("region"),
        optional_field("city"),
    ),
    key=("buyerid",),
)

OUTLETS = Declaration(
    "outlets",
    (
        required_field("outletref"),
        optional_field("outletuniqueref"),
        optional_field("buyerid", ID),
        optional_field("outletname"),
        optional_field("outletaddress"),
        optional_field("clientname"),
        optional_field("custchain"),
        optional_field("categoryid", ID),
        optional_field("edrpou"),
        optional_field("region"),
        optional_field("area"),
        optional_field("city"),
        optional_field("categorytt"),
        optional_field("chainname"),
    ),
    key=("outletref",),
)

PRODUCTS = Declaration(
    "products",
    (
        required_field("productid", ID),
        optional_field("erpcode"),
        optional_field("picture"),
        optional_field("productname"),
        optional_field("productnamefull"),
        optional_field("ean"),
        optional_field("category"),
        optional_field("subcategory"),
        optional_field("brand"),
        optional_field("weight", MEASURE_TYPE),
        optional_field("package"),
        optional_field("sortorder", MEASURE_TYPE),
        optional_field("units"),
        optional_field("vat", DecimalType(38, 1)),
        optional_field("skuba"),
        optional_field("shelflife"),
        optional_field("productgroup"),
        optional_field("productsubgroup"),
        optional_field("qtybox", COUNT_TYPE),
        optional_field("qtypack", COUNT_TYPE),
        optional_field("qtyset", COUNT_TYPE),
        optional_field("brandid", ID),
        optional_field("volume", COUNT_TYPE),
        optional_field("activity"),
        optional_field("country"),
        optional_field("color"),
        optional_field("brandname"),
    ),
    key=("productid",),
)

TABLES = (SALES, STOCKS, DOCS, EMP, BUYERS, OUTLETS, PRODUCTS)

# Report service routes, in nightly load order.
ROUTES = (SALES, STOCKS, DOCS, EMP, PRODUCTS)

TERRITORY = Entity(
    "Territory",
    path=("value",),
    fields=(
        required_field("Id"),
        optional_field("Name"),
        optional_field("ParentId"),
        optional_field("IsActive", BooleanType()),
    ),
    key=("Id",),
)

CONTACT = Entity(
    "Contact",
    path=("d", "results"),
    fields=(
        required_field("Id"),
        required_field("FullName"),
        optional_field("City"),
        optional_field("Visits", COUNT_TYPE),
        optional_field("ModifiedOn", TimestampType()),
    ),
    key=("Id",),
)

SALES_PLAN = Entity(
    "SalesPlan",
    path=("result", "data", "rows"),
    fields=(
        required_field("OwnerId"),
        required_field("Period", DateType()),
        optional_field("Amount", DecimalType(18, 2)),
        optional_field("Units", COUNT_TYPE),
    ),
    key=("OwnerId", "Period"),
)

ENTITIES = (TERRITORY, CONTACT, SALES_PLAN)

# The same entities, grouped into one schema per owning team.
ENTITIES_BY_SCHEMA = (
    replace(TERRITORY, schema_name="field", name="zones", landed_as=TERRITORY.name),
    replace(CONTACT, schema_name="field", name="records", landed_as=CONTACT.name),
    replace(
        SALES_PLAN, schema_name="planning", name="records", landed_as=SALES_PLAN.name
    ),
)

# Key columns of each entity exported as CSV for validation.
EXPORT_KEYS = {
    "buyers": BUYERS.key,
    "emp": EMP.key,
    "products": PRODUCTS.key,
    "stocks": STOCKS.key,
    "owners": ("Name",),
}
