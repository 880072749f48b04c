"""Training data, the repeatable stratified split, and the boosted-tree fraud model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.money import round_cents
from cardwatch.operators.scoring import with_model_fallback

# Bits of the row hash that name a split bucket.  Buckets are counted per class;
# only the one bucket that straddles the cut is ranked row by row.
SPLIT_BUCKET_BITS = 20

# Boosted-tree settings: 100 trees of depth 5, learning rate 0.1, log loss, seed 42,
# positives weighted 15.  256 bins keep rare high amounts separable.
GBT_PARAMS = dict(maxIter=100, maxDepth=5, stepSize=0.1, lossType="logistic", seed=42, maxBins=256)
POSITIVE_WEIGHT = 15.0

# Larger tables are merged before they are fitted: rows with the same bins become one weighted row.
MERGE_ROWS = 1_000_000
BINNED = ("amount", "tx_count_10m", "tx_sum_10m")


def training_table(featured: DataFrame) -> DataFrame:
    """Labelled rows from served features and producer labels (NULL labels dropped).

    The label is 1 for any producer fraud type other than 'none'; the job's own
    flag is never used as a label.
    """
    return featured.where(F.col("fraud_type").isNotNull()).select(
        "arrival_seq",
        round_cents(F.col("amount")).alias("amount"),
        F.col("tx_count_10m"),
        round_cents(F.col("tx_sum_10m")).alias("tx_sum_10m"),
        F.col("impossible_travel"),
        F.when(F.col("fraud_type") == "none", 0).otherwise(1).cast("long").alias("is_fraud"),
    )


def rounded_rows(rows: DataFrame) -> DataFrame:
    """Training rows with money rounded to cents."""
    return rows.select(
        *[
            round_cents(F.col(c)).alias(c) if c in ("amount", "tx_sum_10m") else F.col(c)
            for c in rows.columns
        ]
    )


def stratified_split(
    rows: DataFrame, id_col: str, label_col: str = "is_fraud", test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' or 'test'): exactly round(test_share * n) rows of each class in test.

    Rows are ordered within their class by a seeded 64-bit hash of the id; the
    first rows in that order are the test rows.  The order is never materialised:
    rows are counted per (class, top bits of the hash), cumulative counts over
    those buckets find the cut, and only the bucket holding the cut is ranked.
    The split depends on the seed and ids alone, not on partitioning or order.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    keyed = rows.select("*", h.alias("_h"), F.shiftrightunsigned(h, 64 - SPLIT_BUCKET_BITS).alias("_b"))
    buckets = keyed.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    by_class = Window.partitionBy(label_col)
    before = by_class.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_n").over(by_class)
    want = F.round(F.lit(test_share).cast("decimal(10,6)") * total, 0).cast("long")
    # One row for each class: the bucket in which its test rows end, and how many it gives.
    before_bucket = F.coalesce(F.sum("_n").over(before), F.lit(0))
    cuts = (
        buckets.select(label_col, "_b", "_n", before_bucket.alias("_before"), want.alias("_want"))
        .where((F.col("_before") <= F.col("_want")) & (F.col("_want") < F.col("_before") + F.col("_n")))
        .select(
            F.col(label_col).alias("_label"), F.col("_b").alias("_cut"), (F.col("_want") - F.col("_before")).alias("_take")
        )
    )
    joined = keyed.join(F.broadcast(cuts), F.col(label_col).eqNullSafe(F.col("_label")), "left")
    side = F.when(F.col("_cut").isNull() | (F.col("_b") < F.col("_cut")), "test").otherwise("train")
    at_cut = F.coalesce(F.col("_b") == F.col("_cut"), F.lit(False))
    whole = joined.where(~at_cut).select(*rows.columns, side.alias("split"))
    ranked = joined.where(at_cut).select(
        "*",
        F.row_number().over(Window.partitionBy(label_col, "_b").orderBy("_h", id_col)).alias("_r"),
    )
    edge = ranked.select(
        *rows.columns,
        F.when(F.col("_r") <= F.col("_take"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )
    return whole.unionByName(edge)


def class_balance(split: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    """Rows, positives and positive share of each split."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(label_col) == 1, 1)).alias("positives"),
    ).select("split", "rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_share"))


def fraud_pipeline(columns=config.FEATURE_COLUMNS) -> Pipeline:
    """Feature assembly (in the serving order) and the weighted boosted-tree classifier."""
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="_label", weightCol="_weight", **GBT_PARAMS)
    return Pipeline(stages=[assembler, gbt])


def with_training_columns(rows: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    """Cast features to double, add the numeric label and the class weight."""
    return rows.select(
        *[F.col(c) for c in rows.columns if c not in config.FEATURE_COLUMNS],
        *[F.col(c).cast("double").alias(c) for c in config.FEATURE_COLUMNS],
        F.col(label_col).cast("double").alias("_label"),
        F.when(F.col(label_col) == 1, F.lit(POSITIVE_WEIGHT)).otherwise(F.lit(1.0)).alias("_weight"),
    )


def train_model(train_rows: DataFrame, label_col: str = "is_fraud", merge_rows: int = MERGE_ROWS) -> PipelineModel:
    """Fit the fraud model on training rows (features in the serving order).

    Boosted trees read their rows hundreds of times, but see only the bin of each value.  With more than
    ``merge_rows`` rows, the values are binned first and rows that agree in all bins and the label are
    merged, their weights added up, so that a fit reads few rows however long the table is.  The
    binning becomes the model's first stage.
    """
    rows = with_training_columns(train_rows, label_col)
    if rows.count() <= merge_rows:
        return fraud_pipeline().fit(rows)
    names = {c: f"_bin_{c}" for c in BINNED}
    binning = QuantileDiscretizer(
        inputCols=list(names), outputCols=list(names.values()), numBuckets=GBT_PARAMS["maxBins"],
        relativeError=0.0005, handleInvalid="keep",
    )
    # Each row counts by its weight, so that rare values of positives get bins of their own.
    weighted = rows.select(*names, F.explode(F.array_repeat(F.lit(1), F.col("_weight").cast("int"))))
    bins = binning.fit(weighted)
    columns = [names.get(c, c) for c in config.FEATURE_COLUMNS]
    merged = bins.transform(rows).groupBy(*columns, "_label").agg(F.sum("_weight").alias("_weight"))
    fitted = fraud_pipeline(columns).fit(merged.checkpoint())
    return PipelineModel([bins, *fitted.stages])


def positive_probability(model: PipelineModel, rows: DataFrame, out: str = "probability_1") -> DataFrame:
    """``rows`` with the model's positive-class probability in ``out``.

    Scoring runs in the JVM (vector assembly and tree evaluation), batch or stream.
    """
    scored = model.transform(rows)
    prob = model.stages[-1].getProbabilityCol()
    return scored.select(*rows.columns, vector_to_array(F.col(prob))[1].alias(out))


def model_scorer(spark: SparkSession, path: str, model_label: str):
    """A scorer for the live job and the backfill: the model saved at ``path``, else the rules."""
    model = PipelineModel.read().session(spark).load(path)

    def score(featured: DataFrame) -> DataFrame:
        scored = positive_probability(model, featured, "_model_probability")
        return with_model_fallback(scored, F.col("_model_probability"), model_label).drop("_model_probability")

    return score
