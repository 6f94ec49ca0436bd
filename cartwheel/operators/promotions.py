"""How much more customers order when they use a promotion."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import calendar_date

#: Redrawn samples behind the interval of an effect.
DRAWS = 1000


def promotion_gains(ledger: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``OrderID, CampaignType, gain`` of every order with a promotion (see ``facts.order_ledger``).

    ``gain`` is the value of the order's lines above the mean of the customer's own orders without a
    promotion in the same month; NULL if there are none.
    """
    orders = ledger.select(
        "OrderID", "CustomerID", "PromoID", F.trunc(calendar_date("OrderDate"), "month").alias("month"),
        F.coalesce("lines_subtotal", F.lit(0)).cast("double").alias("value"),
    ).where("CustomerID is not null and month is not null")
    usual = orders.where("PromoID is null").groupBy("CustomerID", "month").agg(F.avg("value").alias("usual"))
    types = campaigns.groupBy("PromoID").agg(F.min("CampaignType").alias("CampaignType"))
    used = orders.where("PromoID is not null").join(types, "PromoID", "left").join(usual, ["CustomerID", "month"], "left")
    return used.select("OrderID", "CampaignType", (F.col("value") - F.col("usual")).alias("gain"))


def promotion_effect(gains: DataFrame) -> DataFrame:
    """``CampaignType, promoted, matched, effect, effect_low, effect_high``: the mean gain with its 95 % interval.

    The interval comes from redrawn samples.  How often a sample has an order is a random
    number that depends on the order's ID and the sample alone, so tasks add up their own sums and
    the same input gives the same bounds.
    """
    def redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for seed, kind, gain in zip(batch["seed"], batch["CampaignType"], batch["gain"]):
                times = np.random.default_rng(seed).poisson(1.0, DRAWS)
                sums[kind] = sums.get(kind, 0) + np.stack([times * gain, times])
        for kind, (total, size) in sums.items():
            yield pd.DataFrame({"CampaignType": [kind] * DRAWS, "draw": np.arange(DRAWS), "total": total, "size": size})

    seed = F.pmod(F.xxhash64("OrderID"), F.lit(2**62)).alias("seed")
    drawn = gains.where("gain is not null").select(seed, "CampaignType", "gain").mapInPandas(
        redraw, "CampaignType string, draw int, total double, size double").groupBy("CampaignType", "draw").agg(
        F.try_divide(F.sum("total"), F.sum("size")).alias("mean"))
    bounds = drawn.groupBy("CampaignType").agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    counts = gains.groupBy("CampaignType").agg(
        F.count(F.lit(1)).alias("promoted"), F.count("gain").alias("matched"), F.avg("gain").alias("effect"))
    return counts.alias("c").join(bounds.alias("b"), F.col("c.CampaignType").eqNullSafe(F.col("b.CampaignType")), "left").select(
        "c.CampaignType", "promoted", "matched", "effect", F.col("bounds")[0].alias("effect_low"), F.col("bounds")[1].alias("effect_high"))
