"""How far each station's recent inputs have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import KEY

BINS, LEAST_SHARE = 10, 0.0001


def feature_drift(rows: DataFrame, features: list[str]) -> DataFrame:
    """Means, missing shares and population stability index of each feature, training against holdout rows.

    The training values' deciles cut a feature into bins, and missing values are a
    bin of their own.  Stations without training rows have no result.
    """
    long = rows.select(KEY, "part", *[F.col(f).cast("double").alias(f) for f in features]).unpivot([KEY, "part"], features, "feature", "value")
    own = [KEY, "feature"]
    known = long.where((F.col("part") == "train") & F.col("value").isNotNull())
    position, n = F.row_number().over(Window.partitionBy(*own).orderBy("value")), F.count(F.lit(1)).over(Window.partitionBy(*own))
    # Decile k ends at position ceil(k * n / 10); whole numbers tell whether some k from 1 to 9 ends here.
    decile = F.floor((F.col("position") - 1) * BINS / F.col("n")) + 1
    cuts = known.select(*own, "value", position.alias("position"), n.alias("n")).where(
        (decile < BINS) & (decile * F.col("n") <= F.col("position") * BINS)).groupBy(*own).agg(F.collect_set("value").alias("cuts"))
    binned = long.join(cuts, own, "left").withColumn("bin", F.when(F.col("value").isNotNull(), F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda c: c < F.col("value")))))
    train, test = F.col("part") == "train", F.col("part") == "test"
    bins = binned.groupBy(*own, "bin").agg(
        *[F.count_if(side).alias(name) for name, side in (("train", train), ("test", test))],
        *[F.sum(F.when(side, F.col("value"))).alias(f"{name}_sum") for name, side in (("train", train), ("test", test))])
    whole = Window.partitionBy(*own)
    shares = bins.withColumns({f"{side}_share": F.try_divide(F.col(side), F.sum(side).over(whole)) for side in ("train", "test")})
    s, t = (F.greatest(F.coalesce(f"{side}_share", F.lit(0.0)), F.lit(LEAST_SHARE)) for side in ("train", "test"))
    missing = F.col("bin").isNull()

    def mean(side: str):
        return F.try_divide(F.sum(f"{side}_sum"), F.sum(F.when(~missing, F.col(side)))).alias(f"{side}_mean")

    def missing_share(side: str):
        return F.try_divide(F.sum(F.when(missing, F.col(side)).otherwise(0)), F.sum(side)).alias(f"{side}_missing")

    found = shares.groupBy(*own).agg(mean("train"), mean("test"), missing_share("train"), missing_share("test"), F.sum((t - s) * F.log(t / s)).alias("psi"), F.sum("train").alias("n"))
    return found.where(F.col("n") > 0).drop("n")
