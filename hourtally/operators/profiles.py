"""Load-test user profiles and purchase rates observed in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """(user_id, scale, usable): scale is the mean seconds between purchases.

    usable is true when scale is present, finite and positive; large values
    are not capped.
    """
    scale = F.col("user_info.scale")
    usable = (scale.isNotNull() & ~F.isnan(scale) & (scale > 0) & (scale < float("inf")))
    return profiles.select("user_id", scale.alias("scale"), F.coalesce(usable, F.lit(False)).alias("usable"))


def estimate_scale(tx: DataFrame) -> DataFrame:
    """Observed mean gap per user: (last - first) / (n - 1) over n >= 2 timed purchases.

    This is the maximum-likelihood estimate of an exponential mean gap.
    """
    return (tx.where(F.col("ts_s").isNotNull())
            .groupBy("user_id")
            .agg(F.count("*").alias("purchases"), F.min("ts_s").alias("_lo"), F.max("ts_s").alias("_hi"))
            .where(F.col("purchases") >= 2)
            .select("user_id", "purchases",
                    ((F.col("_hi") - F.col("_lo")).cast("double") / (F.col("purchases") - 1)).alias("observed_scale")))


def compare_rates(profiles: DataFrame, tx: DataFrame) -> DataFrame:
    """Configured against observed mean gap, for users with a usable profile and an estimate."""
    prof = flatten_profiles(profiles).where("usable").select("user_id", F.col("scale").alias("profile_scale"))
    obs = estimate_scale(tx).select("user_id", "observed_scale")
    return (prof.join(obs, "user_id")
            .select("user_id", "profile_scale", "observed_scale",
                    (F.col("observed_scale") / F.col("profile_scale")).alias("ratio")))
