"""Report-ready datasets: drill-down trends, the growth tree, report documents and mail records.

Everything here is keyed by ``portfolio_id`` and built from the analysis
plan; report documents and mails are rows, one per portfolio, so writing or
sending them never passes through the Spark driver.
"""

from __future__ import annotations

from typing import Dict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.expr import format_pct, format_qty, null_if_blank, period_label, report_month, short_label
from demandlens.operators.common import PID

# Report tables, their display columns and how each is formatted: percentages
# ("pct"), whole quantities ("qty") or text as is (None).
REPORT_TABLES = {
    "growth": ("growth_shifts", [("brand", None), ("year", None), ("volume", "qty"), ("yoy", "pct")]),
    "FVA": ("negative_fva_items", [("brand", None), ("level7", None), ("report_key", None), ("df_acc_3m", "pct"),
                                    ("stat_acc_3m", "pct"), ("fva_3m", "pct"), ("df_err_share", "pct")]),
    "negBias": ("negative_bias_items", [("brand", None), ("level7", None), ("report_key", None),
                                        ("df_bias_3m", "pct"), ("df_err_share", "pct")]),
    "posBias": ("positive_bias_items", [("brand", None), ("level7", None), ("report_key", None),
                                        ("df_bias_3m", "pct"), ("df_err_share", "pct")]),
    "errInc": ("error_increase_items", [("brand", None), ("report_key", None), ("level7", None),
                                        ("err_prev", "qty"), ("err_last", "qty")]),
    "errCont": ("error_contributors", [("brand", None), ("report_key", None), ("level7", None), ("df_acc", "pct"),
                                       ("df_bias_3m", "pct"), ("fva_3m", "pct"), ("orders_share", "pct"),
                                       ("df_err_share", "pct")]),
    "fidelity": ("fidelity_items", [("report_key", None), ("level7", None)] + [(f"m{i}", "qty") for i in range(7)]),
}

CHART_TABLES = ("growth_brands", "negative_fva_brands", "negative_bias_brands", "positive_bias_brands",
                "error_heavy_brands")


def trend_series(panel: DataFrame, as_of) -> DataFrame:
    """Each panel item's monthly drill-down lines.

    Actual orders for every month, both current forecasts for months after
    the report month, both lag-2 forecasts up to and including it (the report
    is dated within the report month, which therefore counts as past).
    """
    future = F.col("month") > F.lit(report_month(as_of))
    return panel.select(
        PID, "report_key", "month", "actual",
        F.when(future, F.col("df_fcst")).alias("df_fcst"),
        F.when(future, F.col("stat_fcst")).alias("stat_fcst"),
        F.when(~future, F.col("df_l2")).alias("df_l2"),
        F.when(~future, F.col("stat_l2")).alias("stat_l2"),
    )


def growth_tree(growth_shifts: DataFrame) -> DataFrame:
    """Each growth-shift brand with its yearly growth and, nested, its yearly volume; matched by brand."""
    pair = lambda v: F.struct(F.col("year").cast("int").alias("year"), F.col(v).alias("value"))
    g = growth_shifts.groupBy(PID, "brand").agg(
        F.min("brand_rank").alias("brand_rank"),
        F.array_sort(F.collect_list(pair("yoy"))).alias("growth"),
        F.array_sort(F.collect_list(pair("volume"))).alias("volume"),
    )
    return g.select(PID, "brand", "brand_rank", "growth", "volume")


def _formatted(col: str, kind) -> Column:
    if kind == "pct":
        return format_pct(col).alias(col)
    if kind == "qty":
        return format_qty(col).alias(col)
    return F.col(col).cast("string").alias(col)


def formatted_records(table: DataFrame, columns, order: str = "rank") -> DataFrame:
    """One row per portfolio: the table's rows as an ordered array of formatted records."""
    rec = F.struct(*[_formatted(c, k) for c, k in columns])
    return table.groupBy(PID).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), rec.alias("r")))),
                    lambda x: x["r"]).alias("rows")
    )


def report_payload(portfolios: DataFrame, tables: Dict[str, DataFrame], panel: DataFrame, as_of,
                   brand_levels: DataFrame) -> DataFrame:
    """One report document per portfolio: header fields, the seven formatted tables with their
    column lists, and the drill-down trend rows."""
    docs = portfolios.select(
        PID,
        F.col("location_values").alias("location"),
        F.col("product_values").alias("product"),
        F.lit(report_month(as_of)).alias("report_month"),
        period_label(F.lit(report_month(as_of))).alias("period"),
        F.coalesce(null_if_blank("report_level"), F.lit("catalog_number")).alias("report_level"),
    ).join(brand_levels.select(PID, "brand_level"), PID, "left")
    for section, (name, cols) in REPORT_TABLES.items():
        order = "brand_rank" if name == "growth_shifts" else "rank"
        t = tables[name]
        if name == "growth_shifts":
            t = t.withColumn("brand_rank", F.col("brand_rank") * 10000 + F.col("year"))
        recs = formatted_records(t, cols, order).withColumnRenamed("rows", section)
        docs = docs.join(recs, PID, "left")
    trend = trend_series(panel, as_of)
    trend_rows = trend.groupBy(PID).agg(
        F.array_sort(F.collect_list(F.struct("report_key", "month", "actual", "df_fcst", "stat_fcst",
                                             "df_l2", "stat_l2"))).alias("trend")
    )
    docs = docs.join(trend_rows, PID, "left")
    columns = F.create_map(*[x for s, (_, cols) in REPORT_TABLES.items()
                             for x in (F.lit(s), F.array(*[F.lit(c) for c, _ in cols]))])
    return docs.withColumn("columns", columns)


def mail_outbox(portfolios: DataFrame, charts: Dict[str, DataFrame], as_of, subject_prefix: str = "Demand review") -> DataFrame:
    """One mail record per portfolio: recipients, subject, attachment name and the five chart datasets.

    Nothing is sent; a mail step reads these rows.
    """
    period = period_label(F.lit(report_month(as_of)))
    short_loc = short_label("location_values")
    short_prod = short_label("product_values")
    out = portfolios.select(
        PID,
        null_if_blank("planner").alias("mail_to"),
        null_if_blank("modeller").alias("mail_cc"),
        period.alias("period"),
        F.concat(F.lit(subject_prefix), F.lit("-["), F.col("location_values"), F.lit(" "), short_prod,
                 F.lit("]-"), period).alias("subject"),
        F.concat(short_loc, F.lit("-"), short_prod).alias("report_name"),
    )
    for name in CHART_TABLES:
        t = charts[name]
        cols = [c for c in t.columns if c != PID]
        data = t.groupBy(PID).agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))
        none = F.array().cast(data.schema[name].dataType)
        out = out.join(data, PID, "left").withColumn(name, F.coalesce(name, none))
    return out


def _report_sql():
    from demandlens.functions import sqltext as _q
    from demandlens.operators.brands import BRAND_CTES

    m0 = _q.month(0)
    trend = (
        f"WITH {BRAND_CTES} SELECT portfolio_id, report_key, month, actual, "
        f"CASE WHEN month > {m0} THEN df_fcst END AS df_fcst, CASE WHEN month > {m0} THEN stat_fcst END AS stat_fcst, "
        f"CASE WHEN month <= {m0} THEN df_l2 END AS df_l2, CASE WHEN month <= {m0} THEN stat_l2 END AS stat_l2 FROM panel"
    )

    def short(c):
        return (f"CASE WHEN length({c}) > 55 THEN array_to_string(list_slice(string_split({c}, ','), 1, 4), ',') "
                f"ELSE {c} END")

    period = f"strftime({m0}, '%b-%y')"
    mail = (
        "SELECT portfolio_id, nullif(planner, '') AS mail_to, nullif(modeller, '') AS mail_cc, "
        f"{period} AS period, 'Demand review-[' || location_values || ' ' || {short('product_values')} || ']-' || "
        f"{period} AS subject, {short('location_values')} || '-' || {short('product_values')} AS report_name "
        "FROM portfolios"
    )
    return trend, mail


TREND_SERIES_SQL, MAIL_OUTBOX_SQL = _report_sql()
