"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FEED_FIELDS = {
    "sku": TEXT,
    "brand": TEXT,
    "season": TEXT,
    "season_group": TEXT,
    "publishing_date": TEXT,
    "available_qty": LONG,
    "eur_cost_price": DOUBLE,
    "net_whs_value": DOUBLE,
    "pb_row1": DOUBLE,
    "pb_im": DOUBLE,
    "pb_ce": DOUBLE,
    "pb_xsln1": DOUBLE,
    "pb_gb": DOUBLE,
    "private_high": TEXT,
    "private_medium": TEXT,
    "public_high": TEXT,
    "public_medium": TEXT,
    "online_com": TEXT,
    "online_im": TEXT,
}
_PRODUCT_FIELDS = {**_FEED_FIELDS, "subcat": TEXT, "subcat_merch": TEXT}

SCHEMAS = {
    "products": _build_schema(**_PRODUCT_FIELDS),
    "carryover": _build_schema(
        **_FEED_FIELDS,
        co_status=TEXT,
        last_season=TEXT,
        received_lm=LONG,
        returned_lm=LONG,
        sold_lm=LONG,
        avg_ops_date=TEXT,
    ),
    "export_lines": _build_schema(
        file_id=LONG, export_date=DATE, line_no=INT, line=TEXT
    ),
    "product_changes": _build_schema(
        change_id=LONG, changed_at=TIMESTAMP, op=TEXT, **_PRODUCT_FIELDS
    ),
    "pricebooks": _build_schema(book=TEXT, sku=TEXT, amount=DOUBLE),
    "price_archive": _build_schema(
        sku=TEXT,
        calc_date=DATE,
        pb_im_arc=DOUBLE,
        pb_ce_arc=DOUBLE,
        pb_xsln1_arc=DOUBLE,
    ),
    "stock_moves": _build_schema(
        move_id=LONG,
        sku=TEXT,
        kind=TEXT,
        channel=TEXT,
        qty=LONG,
        unit_price=DOUBLE,
        sale_id=LONG,
        moved_at=TIMESTAMP,
        booked_at=TIMESTAMP,
    ),
    "promos": _build_schema(
        sku=TEXT, max_disc_b2b=DOUBLE, max_disc_private=DOUBLE, chameleon_flag=BOOLEAN
    ),
    "promo_exclusions": _build_schema(sku=TEXT),
    "brand_exclusions": _build_schema(brand=TEXT, season_rank=INT, tier=INT),
    "variable_costs": _build_schema(price_column=TEXT, total=DOUBLE),
    "protected_subcats": _build_schema(brand_subcat=TEXT, protected=BOOLEAN),
}

FEEDS = ("products", "carryover")

# The key column of each lookup table.
LOOKUP_KEYS = {
    "brand_exclusions": "brand",
    "promos": "sku",
    "promo_exclusions": "sku",
    "variable_costs": "price_column",
    "protected_subcats": "brand_subcat",
}

# The feeds store these dates as strings, but DateType is also accepted.
_TEXT_DATE_COLUMNS = ("publishing_date", "avg_ops_date")


def conform_to_schema(df: DataFrame, table: str, keep_nan: bool = False) -> DataFrame:
    """Select the columns in the schema of ``table`` by name and cast them to the declared types.

    NaN becomes null unless ``keep_nan`` is set. Spark orders NaN above every number, so it would
    pass threshold checks that a missing value must fail. Timestamps without a time zone are
    treated as UTC.

    Raises ``SchemaError`` listing every column that is missing or has an incompatible type.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors, select_exprs = [], []
    for field in SCHEMAS[table]:
        name = field.name
        expected_type = field.dataType.simpleString()
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not _is_allowed_cast(actual_types[name], field):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type}"
            )
        elif field.dataType == DOUBLE and not keep_nan:
            select_exprs.append(f"nanvl(CAST({name} AS double), NULL) AS {name}")
        elif isinstance(actual_types[name], TimestampNTZType):
            select_exprs.append(f"CAST(concat({name}, 'Z') AS timestamp) AS {name}")
        else:
            select_exprs.append(f"CAST({name} AS {expected_type}) AS {name}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def _is_allowed_cast(actual_type: DataType, field: StructField) -> bool:
    if actual_type == field.dataType or isinstance(actual_type, NullType):
        return True
    if field.dataType == DOUBLE:
        return isinstance(actual_type, NumericType)
    if isinstance(field.dataType, IntegralType):
        return isinstance(actual_type, IntegralType)
    if field.dataType == TIMESTAMP:
        return isinstance(actual_type, TimestampNTZType)
    return actual_type == DATE and field.name in _TEXT_DATE_COLUMNS
