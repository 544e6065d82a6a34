"""The monthly data load: every demand dataset refreshed from the warehouse, and the stored rollup with it."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions import sqltext as _q
from demandlens.functions.expr import add_months, report_month
from demandlens.operators.common import PID
from demandlens.operators.extract import DEMAND_EXTRACT_SQL, demand_extract
from demandlens.operators.scope import SCOPE_CTES, SCOPED_CTE
from demandlens.sources import rollup_store
from demandlens.sources.schemas import DEMAND_COLUMNS
from demandlens.sources.stores import changed_partitions, path_exists, read_demand_store, write_changed
from demandlens.sources.workspace import staged


def build_rollup(spark: SparkSession, demand_store: str, store: str, portfolios: DataFrame) -> None:
    """Builds the stored rollup from the whole demand store; a stopped build goes on with the months still open."""
    if not path_exists(spark, f"{store}/ledger"):
        months = [r[0] for r in read_demand_store(spark, demand_store).select("month").distinct().collect()]
        rollup_store.mark_months(spark, store, months, "open")
    rollup_store.update_rollup(spark, demand_store, store, portfolios)


def extract_datasets(star: Sequence[DataFrame], franchises: DataFrame, after) -> DataFrame:
    """Fresh rows after month ``after`` for each dataset's ``franchises`` (dataset, franchise), in one pass over the facts."""
    rows = demand_extract(*star, dataset="", first_month=add_months(after, 1)).drop("dataset")
    return rows.join(franchises, "franchise").select(*DEMAND_COLUMNS)


def _month_totals(sums: DataFrame, after, side: str) -> DataFrame:
    """Items (NULL being one) and volumes per portfolio and month later than ``after``."""
    return sums.filter(F.col("month") > F.lit(after)).groupBy(PID, "month").agg(
        F.count_distinct(F.struct("report_key")).alias(f"items_{side}"),
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{m}_{side}") for m in ("actual", "df_fcst")],
    )


def monthly_refresh(
    spark: SparkSession, demand_store: str, store: str, star: Sequence[DataFrame], portfolios: DataFrame, as_of, run: str
) -> DataFrame:
    """Refreshes all stored datasets and their rollup; returns what changed per portfolio and month after M-2.

    Months through M-2 stay as stored.  Later months of each dataset are extracted
    again for the franchises it holds; only partitions whose rows differ are
    replaced, and only rollup months with such rows are summed again.

    ``run`` is a folder for this refresh.  The state before it is written there
    first, so a run that was stopped can be started again with the same folder and
    still reports the whole change.
    """
    after = add_months(report_month(as_of), -2)
    if not path_exists(spark, f"{run}/before/_SUCCESS"):
        held = read_demand_store(spark, demand_store).select("dataset", "franchise").filter("franchise is not null").distinct()
        held.write.mode("overwrite").parquet(f"{run}/franchises")
        totals = _month_totals(rollup_store.read_item_sums(spark, store), after, "before")
        totals.write.mode("overwrite").parquet(f"{run}/before")
    franchises = spark.read.parquet(f"{run}/franchises")
    fresh = staged(extract_datasets(star, franchises, after), "fresh-demand")
    changed = staged(changed_partitions(spark, demand_store, fresh, franchises.select("dataset").distinct(), after), "changed-partitions")
    months = [r[0] for r in changed.select("month").distinct().collect()]
    if months:
        rollup_store.mark_months(spark, store, months, "open")
        write_changed(spark, demand_store, fresh, changed)
    rollup_store.update_rollup(spark, demand_store, store, portfolios)
    before = spark.read.parquet(f"{run}/before")
    now = _month_totals(rollup_store.read_item_sums(spark, store), after, "after")
    both = before.join(now, [PID, "month"], "full")
    names = [f"{c}_{side}" for c in ("items", "actual", "df_fcst") for side in ("before", "after")]
    return both.select(PID, "month", *[F.coalesce(c, F.lit(0)).cast(both.schema[c].dataType).alias(c) for c in names])


# Reference SQL (DuckDB) for the tests: scope before and after replacing the later months of every dataset.
_AFTER = SCOPED_CTE.replace("scoped AS", "scoped_after AS").replace("FROM conformed", "FROM refreshed")
_TOTALS = (
    "SELECT portfolio_id, month, count(DISTINCT report_key) + CAST(bool_or(report_key IS NULL) AS BIGINT) AS items, "
    f"coalesce(sum(actual), 0) AS actual, coalesce(sum(df_fcst), 0) AS df_fcst FROM {{}} WHERE month > {_q.month(-2)} GROUP BY ALL"
)
MONTHLY_REFRESH_SQL = (
    f"WITH {SCOPE_CTES}, held AS (SELECT DISTINCT dataset, franchise FROM conformed WHERE franchise IS NOT NULL), "
    f"fresh AS (SELECT h.dataset, e.* EXCLUDE (dataset) FROM ({DEMAND_EXTRACT_SQL}) e JOIN held h ON e.franchise = h.franchise), "
    f"refreshed AS (SELECT * FROM conformed WHERE month <= {_q.month(-2)} OR dataset NOT IN (SELECT dataset FROM held) "
    f"UNION ALL BY NAME SELECT * FROM fresh WHERE month > {_q.month(-2)}), {_AFTER}, "
    f"b AS ({_TOTALS.format('scoped')}), a AS ({_TOTALS.format('scoped_after')}) "
    "SELECT portfolio_id, month, "
    + ", ".join(f"coalesce({s}.{c}, 0) AS {c}_{n}" for c in ("items", "actual", "df_fcst") for s, n in (("b", "before"), ("a", "after")))
    + " FROM b FULL JOIN a USING (portfolio_id, month)"
)
