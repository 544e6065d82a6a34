"""Declared schemas of every table the engine reads or writes.

Tables are read with these schemas instead of inference, so a file with an
unexpected layout fails at the scan instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()
DATE = T.DateType()

# Location hierarchy, coarse to fine.
LOCATION_COLUMNS = ("division", "area", "group_region", "region", "country")
# Product hierarchy, coarse to fine, followed by the item itself.
PRODUCT_HIERARCHY = ("sector", "business_unit", "franchise", "product_line", "level5", "level6", "level7")
PRODUCT_COLUMNS = ("catalog_number",) + PRODUCT_HIERARCHY
# The eight quantity measures that unit conversion scales.
QUANTITY_MEASURES = (
    "actual", "df_l2", "df_l1", "df_l0", "stat_l2", "df_fcst", "stat_fcst", "stat_prelim",
)
# The eleven measures in warehouse order.
DEMAND_MEASURES = (
    "asp", "actual", "actual_value", "df_l2", "df_l1", "df_l0", "stat_l2",
    "df_fcst", "stat_fcst", "stat_prelim", "df_fcst_value",
)
# Warehouse fact measure names, in the same order as DEMAND_MEASURES.
FACT_MEASURES = (
    "l0_asp", "act_orders", "act_orders_val", "l2_df", "l1_df", "l0_df", "l2_stat",
    "fcst_df", "fcst_stat", "fcst_stat_prelim", "fcst_df_val",
)

DEMAND_DESCRIPTIVE = ("dataset",) + LOCATION_COLUMNS + PRODUCT_COLUMNS


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEMAND_RAW = _struct(
    [(c, S) for c in DEMAND_DESCRIPTIVE]
    + [("sales_date", TS), ("uom", D)]
    + [(m, D) for m in DEMAND_MEASURES]
)

# Conformed demand: ``sales_date`` normalised to ``month``.
DEMAND = _struct(
    [(c, S) for c in DEMAND_DESCRIPTIVE]
    + [("month", DATE), ("uom", D)]
    + [(m, D) for m in DEMAND_MEASURES]
)
DEMAND_COLUMNS = tuple(f.name for f in DEMAND.fields)

SALES_FACT = _struct(
    [("item_key", L), ("location_key", L), ("matrix_key", L), ("sales_date", TS)]
    + [(m, D) for m in FACT_MEASURES]
)

PRODUCT_DIM = _struct(
    [("item_key", L), ("item_id", S), ("gim_item_id", S)]
    + [(c, S) for c in PRODUCT_COLUMNS]
    + [("uom", D)]
)

LOCATION_DIM = _struct([("location_key", L)] + [(c, S) for c in LOCATION_COLUMNS])

MATRIX_DIM = _struct([("matrix_key", L), ("item_key", L), ("location_key", L), ("created_at", TS)])

PORTFOLIOS = _struct(
    [
        ("portfolio_id", S), ("dataset", S), ("location_level", S), ("location_values", S),
        ("product_level", S), ("product_values", S), ("convert_uom", I), ("report_level", S),
        ("planner", S), ("modeller", S),
    ]
)

HISTORY = _struct(
    [
        ("portfolio_id", S), ("month", DATE), ("report_key", S), ("brand", S), ("level7", S),
        ("actual", D), ("df_l2", D), ("stat_l2", D), ("df_fcst", D), ("stat_fcst", D),
        ("df_abs_err", D), ("stat_abs_err", D), ("df_acc", D), ("stat_acc", D), ("fva", D),
        ("segment", S), ("fcst_change", D), ("df_err_inc", D), ("written_at", TS),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY.fields)

# What each report run found in a portfolio's scope.
SCOPE_SNAPSHOTS = _struct([("portfolio_id", S), ("report_month", DATE), ("report_key", S), ("level5", S), ("level6", S)])

USAGE_EVENTS = _struct(
    [
        ("event_id", L), ("event_type", S), ("catalog_number", S), ("title", S), ("section", S),
        ("x", I), ("created_at", TS), ("received_at", TS),
    ]
)

USAGE_LOG = _struct(
    [("event_id", L), ("type", S), ("catalog_number", S), ("title", S), ("section", S), ("created_at", TS)]
)
