"""Canonical sales vocabulary and table schemas.

The heading spellings themselves are data (the ``field_vocabulary`` table);
this module fixes the canonical field names, their kinds and roles, the
display labels and the column layout of the normalised sales table, so that
every DataFrame built from it has one stable schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical fields in vocabulary order, with their value kind.
TEXT, MONEY, NUMBER, DATE = "text", "money", "number", "date"

FIELD_KINDS: dict[str, str] = {
    "date": DATE, "invoice": TEXT, "customer": TEXT, "customer_name": TEXT,
    "material": TEXT, "product": TEXT, "description": TEXT, "quantity": NUMBER,
    "gross": MONEY, "net": MONEY, "discount_source": MONEY, "division": TEXT,
    "division_text": TEXT, "plant": TEXT, "plant_name": TEXT, "office": TEXT,
    "group": TEXT, "district": TEXT, "city": TEXT, "ship_city": TEXT,
    "customer_group": TEXT, "brand": TEXT, "therapy": TEXT, "therapy1": TEXT,
    "product_group": TEXT, "classification": TEXT, "mother_brand": TEXT,
    "portfolio": TEXT, "material_group": TEXT, "manufacturing": TEXT,
    "storage": TEXT, "transporter": TEXT, "payment": TEXT, "batch": TEXT,
    "delivery_document": TEXT, "mrp": NUMBER, "rate_before": NUMBER,
    "rate_after": NUMBER, "discount_rate": NUMBER, "cgst": MONEY, "sgst": MONEY,
    "igst": MONEY, "utgst": MONEY, "cgst_rate": NUMBER, "sgst_rate": NUMBER,
    "igst_rate": NUMBER, "utgst_rate": NUMBER, "po_date": DATE,
    "order_date": DATE, "delivery_date": DATE, "lr_date": DATE,
    "mfg_date": DATE, "expiry_date": DATE, "source_year": TEXT,
    "source_month": TEXT, "item_category": TEXT, "gross_tax": MONEY,
}
FIELDS = list(FIELD_KINDS)

TEXT_FIELDS = [f for f, k in FIELD_KINDS.items() if k == TEXT]
MONEY_FIELDS = [f for f, k in FIELD_KINDS.items() if k == MONEY]
NUMBER_FIELDS = [f for f, k in FIELD_KINDS.items() if k == NUMBER]
DATE_FIELDS = [f for f, k in FIELD_KINDS.items() if k == DATE]

# Money fields in the order the amount parser reports them.
MONEY_ORDER = ["gross", "net", "discount_source", "cgst", "sgst", "igst", "utgst", "gross_tax"]
# Numeric (non-money) fields in parser order.
NUMBER_ORDER = ["quantity", "mrp", "rate_before", "rate_after", "discount_rate",
                "cgst_rate", "sgst_rate", "igst_rate", "utgst_rate"]
# Date fields in parser order.
DATE_ORDER = ["date", "po_date", "order_date", "delivery_date", "lr_date", "mfg_date", "expiry_date"]

# Fields a sheet must carry to be imported, in reporting order, with the
# preferred heading used in messages.
REQUIRED = ["date", "invoice", "customer", "material", "quantity", "gross", "net"]
REQUIRED_LABELS = {
    "date": "Invoice Date", "invoice": "Invoice Number", "customer": "Payer",
    "material": "Material", "quantity": "Quantity", "gross": "Sale Value",
    "net": "Net Amount",
}
# Fields whose absence from a workbook is reported.
RECOMMENDED = ["customer_name", "brand", "therapy", "division", "plant",
               "discount_source", "cgst", "sgst", "igst", "utgst"]

# The 24 text dimensions a dashboard can filter and rank by, plus the three
# calendar ones derived from the invoice date.
TEXT_DIMENSIONS = [
    "division", "therapy", "brand", "plant", "district", "customer",
    "customer_name", "product", "material", "classification", "manufacturing",
    "storage", "office", "group", "customer_group", "transporter", "payment",
    "city", "ship_city", "portfolio", "therapy1", "material_group",
    "mother_brand", "plant_name",
]
DIMENSIONS = ["fiscal_year", "year", "month"] + TEXT_DIMENSIONS

# Dimensions ranked on the dashboard pages, in page order.
RANKED_DIMENSIONS = [
    "therapy", "division", "brand", "customer_name", "classification",
    "portfolio", "product", "mother_brand", "material", "therapy1",
    "material_group", "customer_group", "plant_name", "district", "city",
    "office", "group", "ship_city", "manufacturing", "transporter", "storage",
    "payment",
]

# Ranked dimensions per dashboard page and the page's ranking depth.
PAGE_DIMENSIONS = {
    "overview": ["therapy", "division", "brand", "customer_name"],
    "trends": [],
    "products": ["therapy", "brand", "classification", "portfolio", "product",
                 "mother_brand", "material", "therapy1", "material_group"],
    "customers": ["customer_name", "customer_group"],
    "geography": ["plant_name", "district", "city", "office", "group", "ship_city"],
    "commercial": ["brand", "customer_name", "therapy", "plant_name"],
    "supply-chain": ["manufacturing", "transporter", "storage"],
    "pharma-risk": ["storage", "brand"],
    "tax": ["payment", "plant_name"],
}
DEEP_PAGES = ("products", "customers", "commercial")
PAGES = list(PAGE_DIMENSIONS) + ["explorer"]
ANALYTIC_PAGES = list(PAGE_DIMENSIONS)


def page_depth(page: str) -> int:
    """Ranking depth of a page: 100 members on the deep pages, else 15."""
    return 100 if page in DEEP_PAGES else 15


# Material master attributes that must agree across the data set.
MASTER_ATTRIBUTES = ["product", "product_group", "therapy", "classification",
                     "brand", "mother_brand", "manufacturing", "storage"]

# Day intervals: name -> (later date, earlier date).
INTERVALS = {
    "po_days": ("date", "po_date"),
    "delivery_days": ("delivery_date", "order_date"),
    "lr_days": ("lr_date", "date"),
    "age_days": ("date", "mfg_date"),
    "shelf_days": ("expiry_date", "date"),
}
INTERVAL_ORDER = ["po_days", "delivery_days", "lr_days", "shelf_days", "age_days"]

CALENDAR_COLUMNS = ["year", "fiscal_year", "month", "month_number", "period",
                    "quarter", "fiscal_quarter"]

LINEAGE_COLUMNS = ["row_id", "file_id", "sheet_id", "sheet_index", "sheet_name", "row_number"]

DEFAULT_SHELF_THRESHOLDS = (180, 365, 548)


def field_type(field: str) -> T.DataType:
    kind = FIELD_KINDS[field]
    if kind == MONEY:
        return T.LongType()
    if kind == NUMBER:
        return T.DoubleType()
    if kind == DATE:
        return T.TimestampNTZType()
    return T.StringType()


# Column layout of the normalised sales table S.
SALES_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()),
     T.StructField("sheet_id", T.LongType()),
     T.StructField("sheet_index", T.IntegerType()),
     T.StructField("sheet_name", T.StringType()),
     T.StructField("row_number", T.IntegerType())]
    + [T.StructField(f, field_type(f)) for f in FIELDS]
    + [T.StructField("year", T.StringType()),
       T.StructField("fiscal_year", T.StringType()),
       T.StructField("month", T.StringType()),
       T.StructField("month_number", T.IntegerType()),
       T.StructField("period", T.StringType()),
       T.StructField("quarter", T.StringType()),
       T.StructField("fiscal_quarter", T.StringType())]
    + [T.StructField(k, T.DoubleType()) for k in INTERVALS]
    + [T.StructField("discount", T.LongType()),
       T.StructField("tax", T.LongType()),
       T.StructField("extra", T.ArrayType(T.StructType([
           T.StructField("name", T.StringType()),
           T.StructField("value", T.StringType())]))),
       T.StructField("file_id", T.LongType())]
)
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]
