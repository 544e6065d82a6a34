"""The monthly review end to end: documents, mail records and history for every usable portfolio."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators.attention import ITEM_SECTIONS
from demandlens.operators.common import PID
from demandlens.operators.quality import portfolio_validate
from demandlens.plans import report
from demandlens.plans.analysis import PortfolioAnalysis
from demandlens.sources import sinks, stores
from demandlens.sources.workspace import staged

# Result column of each item section.
COUNTS = {"FVA": "fva", "negBias": "neg_bias", "posBias": "pos_bias", "errInc": "err_inc", "errCont": "err_cont",
          "fidelity": "fidelity"}


def monthly_review(spark: SparkSession, a: PortfolioAnalysis, raw_demand: DataFrame, out: str, history: str) -> DataFrame:
    """Scores every usable portfolio, writes its results and accounts for each portfolio in one row.

    A portfolio with problems is set aside, and what is stored for it stays.
    Documents (``out/reports``), mail records (``out/mail``) and the M-1
    history slices are replaced per portfolio, so running again, also after a
    stop, leaves the same files.  Nothing is sent.
    """
    checked = staged(portfolio_validate(a.portfolios, raw_demand, a.item_sums), "checked-portfolios")
    usable = a.portfolios.join(checked.filter("valid"), PID, "left_semi")
    run = a.at(a.as_of, usable).write_shared()
    tables = run.insight_tables()
    documents = report.report_payload(usable, tables, run.panel, run.as_of, run.brand_levels)
    sinks.write_documents(documents, f"{out}/reports")
    sinks.write_documents(report.mail_outbox(usable, tables, run.as_of), f"{out}/mail")
    rows = stores.history_rows(run.panel, run.as_of, _dt.datetime.now().replace(microsecond=0))
    stores.upsert_history(spark, history, rows, usable, run.as_of)

    results = {"history_rows": rows, "growth": tables["growth_shifts"].select(PID, "brand").distinct()}
    results |= {COUNTS[section]: tables[name] for section, name in ITEM_SECTIONS.items()}
    named = [df.select(PID, F.lit(name).alias("result")) for name, df in results.items()]
    counts = reduce(DataFrame.unionByName, named).groupBy(PID).pivot("result", list(results)).count()
    return checked.join(counts, PID, "left").select(
        PID, "problems", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in results]
    )
