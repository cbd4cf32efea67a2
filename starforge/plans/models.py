"""Models over the warehouse: customer spending segments and late-delivery prediction.

Both use Spark ML, whose estimators train over distributed data:
k-means aggregates cluster statistics with a tree aggregate each round,
logistic regression does the same with its gradients. Only model
parameters (a few centers, one coefficient vector) reach the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import REVENUE, discounted_price
from starforge.operators.current import current_lines
from starforge.sources.tables import Tables
from starforge.workspace import stored, work_dir

SEGMENTS = 4
SEED = 7


def customer_spend_features(t: Tables) -> DataFrame:
    """Per customer: orders placed, revenue of their current lines and account balance."""
    orders = t.src_orders.select("o_orderkey", "o_custkey")
    per_orders = orders.groupBy(F.col("o_custkey").alias("oc")).agg(
        F.count(F.lit(1)).alias("orders"))
    cur = current_lines(t.src_lineitem, ["l_extendedprice", "l_discount"])
    per_lines = (cur.join(orders, cur.l_orderkey == orders.o_orderkey, "inner")
                 .groupBy(F.col("o_custkey").alias("lc"))
                 .agg(F.sum(discounted_price()).cast(REVENUE).alias("revenue")))
    cust = t.src_customer.select("c_custkey", F.col("c_acctbal").alias("acctbal"))
    return (cust.join(per_orders, cust.c_custkey == per_orders.oc, "left")
            .join(per_lines, cust.c_custkey == per_lines.lc, "left")
            .select("c_custkey", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"), "acctbal"))


def spend_segments(features: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Cluster customers by log orders, log revenue and balance; segment 0 spends least.

    Features are standardized so no unit dominates. Segments are renumbered
    by their mean revenue, so the numbering is stable across runs.
    """
    x = features.select(
        "*",
        F.log1p(F.col("orders").cast("double")).alias("_f_orders"),
        F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))).alias("_f_revenue"),
        F.coalesce(F.col("acctbal").cast("double"), F.lit(0.0)).alias("_f_balance"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_f_orders", "_f_revenue", "_f_balance"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(x)
    assigned = model.transform(x)
    order = (assigned.groupBy("_cluster").agg(F.avg(F.col("revenue").cast("double")).alias("m"))
             .orderBy("m", "_cluster").collect())
    relabel = F.create_map(*[v for i, r in enumerate(order)
                             for v in (F.lit(r["_cluster"]), F.lit(i))])
    return assigned.select("c_custkey", "orders", "revenue", "acctbal",
                           relabel[F.col("_cluster")].cast("int").alias("segment"),
                           vector_to_array("_features").alias("scaled"))


def customer_spend_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster customers into spending segments from orders, revenue and balance."""
    # Every step of the clustering reads the features again.
    seg = spend_segments(stored(customer_spend_features(Tables(spark, root)), "segments"))
    return seg.drop("scaled")


CATEGORICAL = ["l_shipmode", "l_shipinstruct", "o_orderpriority"]
NUMERIC = ["slack_days", "slack_missing", "l_quantity_d", "l_discount_d", "p_size_d",
           "p_retailprice_d", "ship_month"]


def late_delivery_examples(t: Tables) -> DataFrame:
    """Current lines with a known outcome and what is known when the line ships.

    ``late`` is 1 when the line was received after its commit date.
    ``held_out`` marks a fifth of the orders (by key hash) kept out of training.
    """
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_quantity", "l_discount", "l_shipdate",
                                         "l_commitdate", "l_receiptdate", "l_shipmode",
                                         "l_shipinstruct"])
    cur = cur.where(F.col("l_commitdate").isNotNull() & F.col("l_receiptdate").isNotNull())
    orders = t.src_orders.select("o_orderkey", "o_orderpriority")
    parts = t.src_part.select("p_partkey", "p_size", "p_retailprice")
    x = (cur.join(orders, cur.l_orderkey == orders.o_orderkey, "left")
         .join(parts, cur.l_partkey == parts.p_partkey, "left"))
    slack = F.datediff("l_commitdate", "l_shipdate")
    return x.select(
        "l_orderkey", "l_linenumber",
        (F.col("l_receiptdate") > F.col("l_commitdate")).cast("int").alias("late"),
        F.coalesce(slack, F.lit(0)).cast("double").alias("slack_days"),
        slack.isNull().cast("double").alias("slack_missing"),
        F.coalesce(F.col("l_quantity").cast("double"), F.lit(0.0)).alias("l_quantity_d"),
        F.coalesce(F.col("l_discount").cast("double"), F.lit(0.0)).alias("l_discount_d"),
        F.coalesce(F.col("p_size").cast("double"), F.lit(0.0)).alias("p_size_d"),
        F.coalesce(F.col("p_retailprice").cast("double"), F.lit(0.0)).alias("p_retailprice_d"),
        F.coalesce(F.month("l_shipdate").cast("double"), F.lit(0.0)).alias("ship_month"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        (F.pmod(F.xxhash64("l_orderkey"), F.lit(5)) == 0).alias("held_out"))


def train_late_delivery(examples: DataFrame) -> PipelineModel:
    """Fit the late-delivery pipeline on the training rows; the model is kept below the shared checkpoint root.

    A freshly fitted model holds its training summary, and with it the session,
    which can't be sent to tasks once any query of the session was observed. The
    saved model has no summary.
    """
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
              for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL],
                                  outputCol="_raw"))
    stages.append(StandardScaler(inputCol="_raw", outputCol="_features"))
    stages.append(LogisticRegression(featuresCol="_features", labelCol="late", maxIter=100,
                                     regParam=0.001))
    path = f"{work_dir(examples.sparkSession, 'late_delivery')}/model"
    Pipeline(stages=stages).fit(examples.where(~F.col("held_out"))).save(path)
    return PipelineModel.load(path)


def score_late_delivery(model, examples: DataFrame) -> DataFrame:
    """Held-out lines with the actual outcome, the predicted probability and the prediction."""
    scored = model.transform(examples.where(F.col("held_out")))
    return scored.select("l_orderkey", "l_linenumber", "late",
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def late_delivery_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on four fifths of the orders and score the held-out lines."""
    # Every stage of the model reads the examples again.
    examples = stored(late_delivery_examples(Tables(spark, root)), "late_delivery")
    return score_late_delivery(train_late_delivery(examples), examples)
