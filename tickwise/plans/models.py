"""Models fitted on the price history: clustering, trend lines, classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import change
from tickwise.operators.cleaning import clean_prices
from tickwise.session import checkpoint_dir


def _assign(centres: list[list[float]]):
    """Index of the nearest centre by squared distance, lowest index on ties."""
    dists = []
    for c in centres:
        d = None
        for i, v in enumerate(c):
            term = (F.col("x")[i] - F.lit(float(v))) * (F.col("x")[i] - F.lit(float(v)))
            d = term if d is None else d + term
        dists.append(d)
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def kmeans_lloyd(points: DataFrame, id_cols: list[str], feature_cols: list[str],
                 k: int = 8, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means with deterministic initial centres.

    Initial centres are the first k points by ``id_cols``; clusters are
    numbered by initial centre.  Each round is one distributed aggregation
    that assigns every point under the current centres and, in the same
    pass, counts points whose assignment changed since the previous
    centres; only k (count, sums) rows reach the driver.  An empty cluster
    keeps its centre.  Stops when no assignment changes or after
    ``max_rounds`` rounds.  The points are checkpointed once so rounds do
    not recompute their lineage.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    pts = points.select(*id_cols, F.array(*[F.col(c).cast("double") for c in feature_cols])
                        .alias("x")).checkpoint(eager=True)
    init = pts.orderBy(*id_cols).limit(k).collect()
    if len(init) < k:
        w = Window.orderBy(*id_cols)
        return pts.select(*id_cols, (F.row_number().over(w) - 1).cast("int").alias("cluster"))
    centres = [list(r["x"]) for r in init]
    dim = len(feature_cols)
    previous = None
    final = centres
    for _ in range(max_rounds):
        cur = _assign(centres)
        prev = _assign(previous) if previous is not None else F.lit(-1)
        stats = (pts.select(cur.alias("c"), prev.alias("p"), "x")
                 .groupBy("c")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("c") != F.col("p")).alias("changed"),
                      *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(dim)])
                 .collect())
        final = centres
        changed = sum(r["changed"] for r in stats)
        if previous is not None and changed == 0:
            break
        moved = [list(c) for c in centres]
        for r in stats:
            moved[r["c"]] = [r[f"s{i}"] / r["n"] for i in range(dim)]
        previous, centres = centres, moved
    return pts.select(*id_cols, _assign(final).alias("cluster"))


def linear_trend(df: DataFrame, group: str, x: str, y: str, predict_at: float) -> DataFrame:
    """Ordinary least squares of y on x per group, from streaming moments.

    covar_pop / var_pop are computed with numerically stable merges, in one
    aggregation; NULL slope and intercept for groups with fewer than two x.
    """
    g = df.groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")).alias("_cxy"),
        F.var_pop(F.col(x).cast("double")).alias("_vx"),
        F.avg(F.col(x).cast("double")).alias("_mx"),
        F.avg(F.col(y).cast("double")).alias("_my"))
    slope = F.when(F.col("n") >= 2, F.col("_cxy") / F.col("_vx"))
    return (g.withColumn("slope", slope)
            .withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
            .select(group, "n", "slope", "intercept",
                    (F.col("intercept") + F.col("slope") * F.lit(float(predict_at)))
                    .alias("forecast")))


def yearly_features(prices: DataFrame) -> DataFrame:
    """Per (ticker, year): features from the year's bars and the label
    'close rose over the next calendar year'.

    Features: the year's percent change, its high-low range relative to
    the last close, log mean volume, trading days and the previous calendar
    year's change (0 without one).  Lag/lead run in a window per ticker,
    whose partitions hold at most one row per year.
    """
    p = clean_prices(prices).withColumn("year", F.year("date").cast("int"))
    bars = (p.groupBy("ticker", "year")
            .agg(F.min_by("close", "date").alias("first_close"),
                 F.max_by("close", "date").alias("last_close"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.avg("volume").alias("avg_volume"),
                 F.count(F.lit(1)).alias("days")))
    w = Window.partitionBy("ticker").orderBy("year")
    f = (bars.withColumn("ret", change("first_close", "last_close"))
         .withColumn("range", F.try_divide(F.col("high") - F.col("low"), F.col("last_close")))
         .withColumn("log_volume", F.log1p(F.greatest(F.col("avg_volume"), F.lit(0.0))))
         .withColumn("prev_ret", F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("ret").over(w)))
         .withColumn("next_year", F.lead("year").over(w))
         .withColumn("next_ret", F.lead("ret").over(w)))
    return (f.where((F.col("next_year") == F.col("year") + 1) & F.col("next_ret").isNotNull()
                    & F.col("ret").isNotNull())
            .select("ticker", "year", "ret", "range", "log_volume",
                    F.col("days").cast("double").alias("days"),
                    F.coalesce("prev_ret", F.lit(0.0)).alias("prev_ret"),
                    (F.col("next_ret") > 0).cast("double").alias("label")))


FEATURES = ["ret", "range", "log_volume", "days", "prev_ret"]


def up_year_classifier(prices: DataFrame, holdout_from: int = 2012) -> DataFrame:
    """Logistic regression predicting whether a ticker's close rises over
    the next calendar year; trained on years before ``holdout_from`` and
    scored on the held-out later years.

    Returns one row per held-out (ticker, year): the true label, the
    predicted label and the predicted probability of a rise.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = yearly_features(prices)
    data = data.na.fill(0.0, FEATURES)
    train = data.where(F.col("year") < holdout_from)
    test = data.where(F.col("year") >= holdout_from)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(train)
    scored = model.transform(test)
    return scored.select("ticker", "year", F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability"))
