"""A metrics model: named dimensions and metrics over the star schema.

The model declares tables, their keys, the many-to-one relationships from the fact to
the dimensions, and which columns are dimensions, facts and metrics, each with a
description.  :meth:`MetricsModel.query` answers a request by name: it joins only the
dimension tables that the requested dimensions and filters need (a left join per
relationship, so every fact counts), filters, groups and aggregates.  Descriptions are
carried as column metadata (``comment``).  Unknown names are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Relationship:
    """``from_table.from_key`` refers many-to-one to ``to_table.to_key``."""

    from_table: str
    from_key: str
    to_table: str
    to_key: str


@dataclass(frozen=True)
class Dimension:
    name: str
    table: str
    column: str
    description: str


@dataclass(frozen=True)
class Metric:
    name: str
    description: str
    expression: callable  # builds the aggregate Column from the fact columns


@dataclass
class MetricsModel:
    fact_table: str
    tables: dict[str, DataFrame]
    relationships: list[Relationship]
    dimensions: dict[str, Dimension]
    metrics: dict[str, Metric]
    facts: dict[str, str] = field(default_factory=dict)  # fact name -> description

    def _path_to(self, table: str) -> list[Relationship]:
        """Relationships to follow from the fact table to ``table``."""
        if table == self.fact_table:
            return []
        for r in self.relationships:
            if r.to_table == table:
                return self._path_to(r.from_table) + [r]
        raise ValueError(f"table {table!r} is not reachable from {self.fact_table!r}")

    def query(self, dimensions: list[str], metrics: list[str], where: Column | None = None,
              where_dimensions: list[str] = (), having: Column | None = None,
              order_by: list[Column] | None = None, limit: int | None = None) -> DataFrame:
        unknown = [d for d in [*dimensions, *where_dimensions] if d not in self.dimensions]
        unknown += [m for m in metrics if m not in self.metrics]
        if unknown:
            raise ValueError(f"unknown dimension or metric name(s): {unknown}")
        needed: list[Relationship] = []
        for d in [*dimensions, *where_dimensions]:
            for r in self._path_to(self.dimensions[d].table):
                if r not in needed:
                    needed.append(r)
        df = self.tables[self.fact_table]
        for r in needed:
            target = self.tables[r.to_table]
            keep = [r.to_key] + [
                self.dimensions[d].column for d in [*dimensions, *where_dimensions]
                if self.dimensions[d].table == r.to_table
            ] + [x.from_key for x in needed if x.from_table == r.to_table]
            target = target.select(*dict.fromkeys(keep))
            if r.from_key != r.to_key:
                target = target.withColumnRenamed(r.to_key, r.from_key)
            df = df.join(target, r.from_key, "left")
        rename = {self.dimensions[d].column: d for d in [*dimensions, *where_dimensions]}
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k != v})
        if where is not None:
            df = df.where(where)
        out = df.groupBy(*dimensions).agg(*[
            self.metrics[m].expression().alias(m, metadata={"comment": self.metrics[m].description})
            for m in metrics
        ])
        out = out.select(
            *[F.col(d).alias(d, metadata={"comment": self.dimensions[d].description}) for d in dimensions],
            *metrics,
        )
        if having is not None:
            out = out.where(having)
        if order_by:
            out = out.orderBy(*order_by)
        if limit is not None:
            out = out.limit(limit)
        return out


def review_model(fact: DataFrame, dim_wine: DataFrame, dim_region: DataFrame,
                 dim_country: DataFrame, dim_taster: DataFrame) -> MetricsModel:
    """The review metrics model over the star schema tables."""
    dims = [
        Dimension("variety", "dim_wine", "variety", "Product category (grape variety)."),
        Dimension("winery", "dim_wine", "winery", "Supplier that made the product."),
        Dimension("designation", "dim_wine", "designation", "Product line or vineyard name."),
        Dimension("country_name", "dim_country", "country_name", "Country of origin."),
        Dimension("province", "dim_region", "province", "Province or state of origin."),
        Dimension("region_1", "dim_region", "region_1", "Primary wine-growing area."),
        Dimension("region_2", "dim_region", "region_2", "Secondary growing area, where given."),
    ]
    mets = [
        Metric("avg_points", "Mean quality score (80-100) over reviews with a score.",
               lambda: F.avg("points")),
        Metric("avg_price", "Mean unit price over reviews with a price.", lambda: F.avg("price")),
        Metric("review_count", "Number of reviews.", lambda: F.count(F.lit(1))),
    ]
    return MetricsModel(
        fact_table="fact_wine_review",
        tables={
            "fact_wine_review": fact, "dim_wine": dim_wine, "dim_region": dim_region,
            "dim_country": dim_country, "dim_taster": dim_taster,
        },
        relationships=[
            Relationship("fact_wine_review", "wine_key", "dim_wine", "wine_key"),
            Relationship("fact_wine_review", "taster_key", "dim_taster", "taster_key"),
            Relationship("fact_wine_review", "region_key", "dim_region", "region_key"),
            Relationship("dim_region", "country_key", "dim_country", "country_key"),
        ],
        dimensions={d.name: d for d in dims},
        metrics={m.name: m for m in mets},
        facts={"price": "Unit price in whole currency units.", "points": "Quality score."},
    )


def with_position(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Number an already limited result 1..n in the given order."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
