"""One lazily built plan of every portfolio result, keyed by ``portfolio_id``.

``PortfolioAnalysis`` wires the operators together in the order the report
needs them::

    demand x portfolios -> scope -> brand level -> rollup (blended)
    rollup -> fidelity -> fidelity list
    rollup -> brand growth -> growth shifts, growth chart
    rollup -> top items -> forecast errors -> scored panel -> item lists, trends, history
    forecast errors -> brand accuracy -> scorecard -> brand charts
                                      -> contribution -> error-heavy chart

Every attribute is a DataFrame built on first use.  The item sums are written to the
shared folder when first needed, so each analysis scans and shuffles demand once;
all else is lazy.  ``write_shared()`` also writes the rollup, the forecast errors and
the panel, for runs that read them many times.
"""

from __future__ import annotations

from functools import cached_property
from typing import Optional, Sequence, Tuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import brands, insights, metrics, rollup, scope
from demandlens.operators.rollup import DEFAULT_AS_OF
from demandlens.sources.stores import read_demand_store
from demandlens.sources.tables import read_demand, read_portfolios, table_path
from demandlens.sources.workspace import staged


class PortfolioAnalysis:
    def __init__(
        self,
        demand: DataFrame,
        portfolios: DataFrame,
        as_of=DEFAULT_AS_OF,
        top_n: int = 900,
        override_pairs: Sequence[Tuple[str, str]] = (),
        product_levels: Optional[Sequence[str]] = None,
    ):
        self.demand = demand
        self.portfolios = portfolios
        self.as_of = as_of
        self.top_n = top_n
        self.override_pairs = tuple(override_pairs)
        self.product_levels = product_levels

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kw) -> "PortfolioAnalysis":
        """Reads ``demand`` and ``portfolios`` from a folder of Parquet tables."""
        return cls(
            read_demand(spark, table_path(tables_dir, "demand")),
            read_portfolios(spark, table_path(tables_dir, "portfolios")),
            **kw,
        )

    @classmethod
    def from_store(cls, spark: SparkSession, store: str, portfolios: DataFrame, **kw) -> "PortfolioAnalysis":
        """Reads the partitioned demand store, and of it only the datasets that ``portfolios`` name."""
        names = [r[0] for r in portfolios.select("dataset").distinct().collect()]  # one per dataset
        return cls(read_demand_store(spark, store).filter(F.col("dataset").isin(names)), portfolios, **kw)

    @cached_property
    def scoped(self) -> DataFrame:
        return scope.portfolio_scope(self.demand, self.portfolios, self.product_levels)

    def at(self, as_of, portfolios: Optional[DataFrame] = None) -> "PortfolioAnalysis":
        """The analysis at another report month, or of only some ``portfolios``, over the same written sums."""
        other = PortfolioAnalysis(self.demand, self.portfolios if portfolios is None else portfolios, as_of,
                                  self.top_n, self.override_pairs, self.product_levels)
        for name in ("item_sums", "rollup_sums"):
            sums = getattr(self, name)
            other.__dict__[name] = sums if portfolios is None else sums.join(portfolios, "portfolio_id", "left_semi")
        return other

    @cached_property
    def item_sums(self) -> DataFrame:
        """Scoped rows summed per item, month and both candidate brand levels."""
        return staged(rollup.scoped_item_sums(self.demand, self.portfolios, self.override_pairs), "item-sums")

    @cached_property
    def brand_levels(self) -> DataFrame:
        return scope.choose_brand_level(self.item_sums)

    @cached_property
    def rollup_sums(self) -> DataFrame:
        """The rollup without what depends on the report month."""
        return rollup.rollup_sums(self.item_sums)

    @cached_property
    def rollup(self) -> DataFrame:
        return rollup.with_blended(self.rollup_sums, self.as_of)

    @cached_property
    def top(self) -> DataFrame:
        return rollup.top_items(self.rollup, self.as_of, self.top_n)

    @cached_property
    def depth(self) -> DataFrame:
        return rollup.history_depth(self.rollup, self.as_of)

    @cached_property
    def errors(self) -> DataFrame:
        return metrics.forecast_errors(self.rollup, self.top, self.as_of)

    @cached_property
    def panel_base(self) -> DataFrame:
        return metrics.item_month(self.errors)

    @cached_property
    def panel(self) -> DataFrame:
        return metrics.scored_panel(self.errors, self.as_of)

    @cached_property
    def fidelity(self) -> DataFrame:
        return metrics.fidelity_scores(self.rollup, self.as_of)

    @cached_property
    def growth(self) -> DataFrame:
        return brands.brand_growth(self.rollup)

    @cached_property
    def brand_acc(self) -> DataFrame:
        return brands.brand_accuracy(self.errors)

    @cached_property
    def scorecard(self) -> DataFrame:
        return brands.brand_scorecard(self.brand_acc, self.as_of)

    @cached_property
    def contribution(self) -> DataFrame:
        return brands.brand_contribution(self.brand_acc, self.as_of)

    @cached_property
    def growth_shifts(self) -> DataFrame:
        return insights.growth_shifts(self.growth, self.depth, self.as_of)

    def write_shared(self) -> "PortfolioAnalysis":
        """Writes the rollup, forecast errors and scored panel, which most results read, and reads them from there."""
        self.__dict__["rollup_sums"] = staged(self.rollup_sums, "item-rollup")
        self.__dict__["errors"] = staged(self.errors, "forecast-errors")
        self.__dict__["panel"] = staged(self.panel, "scored-panel")
        return self

    def insight_tables(self) -> dict:
        """Every item table and brand chart dataset of the report, by name."""
        a = self.as_of
        return {
            "growth_shifts": self.growth_shifts,
            "negative_fva_items": insights.negative_fva_items(self.panel, a),
            "negative_bias_items": insights.negative_bias_items(self.panel, a),
            "positive_bias_items": insights.positive_bias_items(self.panel, a),
            "error_increase_items": insights.error_increase_items(self.panel, a),
            "error_contributors": insights.error_contributors(self.panel, a),
            "fidelity_items": insights.fidelity_items(self.fidelity, a),
            "growth_brands": insights.growth_brands(self.growth, a),
            "negative_fva_brands": insights.negative_fva_brands(self.scorecard),
            "negative_bias_brands": insights.negative_bias_brands(self.scorecard),
            "positive_bias_brands": insights.positive_bias_brands(self.scorecard),
            "error_heavy_brands": insights.error_heavy_brands(self.contribution),
        }


def insights_long(tables: dict) -> "DataFrame":
    """Every insight table in one long DataFrame: ``(portfolio_id, insight, rank, record)``.

    ``record`` is the row as JSON with NULL fields kept, so tables of
    different shapes share one schema.
    """
    out = None
    for name, df in tables.items():
        rank = "brand_rank" if "brand_rank" in df.columns else "rank"
        cols = [c for c in df.columns if c != "portfolio_id"]
        part = df.select(
            "portfolio_id",
            F.lit(name).alias("insight"),
            F.col(rank).cast("int").alias("rank"),
            F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def write_insights(spark: SparkSession, tables: dict, path: str) -> DataFrame:
    """Writes every insight table under ``path`` (one folder per table) and reads them back as one table.

    Each table is its own small job over the written rollup and
    panel; the written folders cut the lineage, and a rerun replaces the same
    folders.  Planning twelve small jobs is much cheaper than adaptively
    re-planning one union of all of them.
    """
    for name, df in tables.items():
        insights_long({name: df}).drop("insight").write.mode("overwrite").parquet(f"{path}/insight={name}")
    schema = "portfolio_id string, rank int, record string, insight string"
    return spark.read.schema(schema).parquet(path).select("portfolio_id", "insight", "rank", "record")
