"""Declared schemas of the inputs.  Reading with a schema avoids inference and
fixes column types across drops that differ in layout."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _I, _B, _DT = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


POS_RECORDS = _struct(
    ("file_name", _S),
    ("line_no", _L),
    ("day_text", _S),
    ("sku", _L),
    ("store_type", _S),
    ("credit_units", _L),
    ("cash_units", _L),
    ("credit_amount", _D),
    ("cash_amount", _D),
    ("credit_with_tax", _D),
    ("cash_with_tax", _D),
    ("credit_cost", _D),
    ("cash_cost", _D),
    ("credit_price", _D),
    ("cash_price", _D),
    ("credit_list", _D),
    ("cash_list", _D),
    ("contribution", _D),
    ("margin_pct", _D),
    ("financed_total", _D),
    ("rival_online_price", _S),
    ("own_online_price", _S),
    ("rival_subscription", _S),
    ("own_subscription", _S),
)

PRODUCTS = _struct(("sku", _L), ("model", _S), ("brand", _S), ("description", _S), ("intro_price", _D))

PRICE_LIST = _struct(
    ("sheet_row", _L),
    ("sku_number", _L),
    ("status", _S),
    ("list_price", _D),
    ("cash_offer_price", _D),
    ("credit_offer_price", _D),
    ("unit_cost", _D),
    ("target_margin", _D),
)

HOLIDAYS = _struct(("ds", _DT), ("is_holiday", _B), ("holiday_name", _S))
PROMOTIONS = _struct(("ds", _DT), ("promotion", _S))
PRICING_PERIODS = _struct(("period_start", _DT), ("period_end", _DT), ("label_day", _DT))
PRODUCT_REQUESTS = _struct(("request_id", _S))

CURVE_POINTS = _struct(
    ("model_name", _S),
    ("decision_date", _DT),
    ("sku_text", _S),
    ("option", _I),
    ("credit_price", _D),
    ("cash_price", _D),
    ("demand", _D),
    ("revenue", _D),
    ("actual_units", _D),
    ("cost", _D),
)

PRICE_SHEETS = _struct(
    ("decision_date", _DT),
    ("sku", _L),
    ("credit_price", _L),
    ("cash_price", _L),
    ("credit_list", _L),
    ("cash_list", _L),
    ("price_source", _S),
)

BY_NAME = {
    "pos_records": POS_RECORDS,
    "products": PRODUCTS,
    "price_list": PRICE_LIST,
    "holidays": HOLIDAYS,
    "promotions": PROMOTIONS,
    "pricing_periods": PRICING_PERIODS,
    "product_requests": PRODUCT_REQUESTS,
    "curve_points": CURVE_POINTS,
    "price_sheets": PRICE_SHEETS,
}
