"""Estimate per-customer effects with partial pooling by region.

Each customer's effect is shrunk towards the regional effect, less so as its history grows. A
customer's weight in the regional estimate never exceeds one, regardless of its row count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StringType

from tallyfence.operators.joins import lookup
from tallyfence.operators.transactions import with_region
from tallyfence.schemas import UNKNOWN, build_schema
from tallyfence.storage.commits import Commit, CommitFolder

_CUSTOMERS_SCHEMA = build_schema(
    customer_id=LongType(),
    residual_sum=DoubleType(),
    evidence=DoubleType(),
    region=StringType(),
)
_REGIONS_SCHEMA = build_schema(region=StringType(), region_effect=DoubleType())


@dataclass(frozen=True)
class CustomerEffects:
    """Fitted effects. A customer's history gets 50% weight when ``evidence`` equals ``prior``."""

    customers: DataFrame
    regions: DataFrame
    prior: float

    @classmethod
    def fit(
        cls, commit: Commit, residuals_df: DataFrame, customers: DataFrame, prior: float
    ) -> "CustomerEffects":
        """Fit effects from the ``residual`` and ``weight`` columns and write them to ``commit``.

        Rows are pre-aggregated by customer to avoid a transaction-level join with ``customers``.
        """
        totals_df = (
            residuals_df.dropna(subset=["customer_id"])
            .groupBy("customer_id")
            .agg(
                F.sum("residual").alias("residual_sum"),
                F.sum("weight").alias("evidence"),
            )
        )
        customer_effects = commit.write(
            "customer_effects", with_region(totals_df, customers, history=customers)
        )
        total_weight = col("evidence") + prior
        pooled_effect = F.sum(col("residual_sum") / total_weight) / (
            F.sum(col("evidence") / total_weight) + 1
        )
        region_effects = customer_effects.groupBy("region").agg(
            pooled_effect.alias("region_effect")
        )
        return cls(
            customer_effects, commit.write("region_effects", region_effects), prior
        )

    @classmethod
    def load(cls, model_folder: CommitFolder, prior: float) -> "CustomerEffects":
        """Load the most recently fitted effects."""
        customer_effects = model_folder.read_latest(
            "customer_effects", _CUSTOMERS_SCHEMA
        )
        return cls(
            customer_effects,
            model_folder.read_latest("region_effects", _REGIONS_SCHEMA),
            prior,
        )

    def attach_to(self, df: DataFrame, customers: DataFrame | None = None) -> DataFrame:
        """Add the columns required by :meth:`effect`, using zero for unseen customers and regions.

        Regions come from ``customers`` if provided, otherwise from the training data.
        """
        joined_df = lookup(df, self.customers, ["customer_id"])
        if customers is not None:
            joined_df = with_region(joined_df.drop("region"), customers, history=df)
        enriched_df = lookup(
            joined_df.fillna(UNKNOWN, ["region"]), self.regions, ["region"]
        )
        return enriched_df.fillna(0.0, ["residual_sum", "evidence", "region_effect"])

    def effect(
        self, held_out_residual: Column | float = 0.0, held_out_weight: float = 0.0
    ) -> Column:
        """Return a row's effect. Pass a training row's residual and weight for leave-one-out."""
        residual_sum = (
            col("residual_sum") - held_out_residual + self.prior * col("region_effect")
        )
        return residual_sum / (col("evidence") - held_out_weight + self.prior)
