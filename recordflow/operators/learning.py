"""The category model: fitted stages assembled into one ``PipelineModel``.

Every stage is fitted on train rows only:

1. ``ModeImputer``       -- fill NULLs of fillable text columns with train modes;
2. ``FrequencyEncoder``  -- train shares of the eight model inputs (unseen -> 0.0);
3. ``StringIndexer``     -- category -> label by descending train frequency, ties by name;
4. ``VectorAssembler``   -- the eight shares then ``dia`` (rows without ``dia`` skipped);
5. a classifier          -- random forest by default;
6. ``IndexToString``     -- the predicted label back to its category.

The assembled model is saved and loaded with ``PipelineModel.save``/``load``; scoring a
table with the loaded model fits nothing.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.config import IMPUTE_MAX_NULL_SHARE, MODEL_INPUTS
from recordflow.operators.stages import FrequencyEncoder, ModeImputer
from recordflow.runtime import materialise

FEATURE_COLUMNS = [c + "_freq" for c in MODEL_INPUTS] + ["dia"]
#: Most rows that one task keeps in memory, on average, while a classifier passes over them.
TASK_ROWS = 500_000


def label_index(df: DataFrame, split_col: str = "split") -> DataFrame:
    """``(categoria, label, n_train, n_test)``: train categories numbered 0.. by descending
    train count then name; categories seen only in test get NULL."""
    counts = (df.where(F.col("categoria").isNotNull())
                .groupBy("categoria")
                .agg(F.count_if(F.col(split_col) == "train").alias("n_train"),
                     F.count_if(F.col(split_col) == "test").alias("n_test")))
    from pyspark.sql import Window
    w = Window.partitionBy((F.col("n_train") > 0).alias("seen")).orderBy(F.col("n_train").desc(), "categoria")
    return counts.select("categoria",
                         F.when(F.col("n_train") > 0, (F.row_number().over(w) - 1).cast("double")).alias("label"),
                         "n_train", "n_test")


def fit_category_features(train: DataFrame) -> tuple[list, DataFrame]:
    """Fit the stages before the classifier on ``train`` (cleaned, unimputed rows).

    Returns them and the written rows ``label``, ``features_vec`` that a classifier learns from.
    A classifier passes over these narrow rows many times, so they are spread evenly over as
    many parts as a shuffle has, and over more tasks than there are cores where the table is large.
    """
    imputer = ModeImputer(inputCols=[*MODEL_INPUTS, "categoria"], maxNullShare=IMPUTE_MAX_NULL_SHARE).fit(train)
    filled = imputer.transform(train)
    encoder = FrequencyEncoder(inputCols=MODEL_INPUTS, unseen="zero").fit(filled)
    indexer = StringIndexer(inputCol="categoria", outputCol="label", handleInvalid="keep",
                            stringOrderType="frequencyDesc").fit(filled.where(F.col("categoria").isNotNull()))
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features_vec", handleInvalid="skip")
    rows = assembler.transform(indexer.transform(encoder.transform(filled)))
    known = rows.where(F.col("label") < len(indexer.labels)).select("label", "features_vec")
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return [imputer, encoder, indexer, assembler], in_bounded_parts(materialise(known.repartition(parts)))


def in_bounded_parts(rows: DataFrame) -> DataFrame:
    """A written table in parts of about ``TASK_ROWS`` rows at most.

    Spark reads small files together, a share for each core, so parts would grow with the table.
    """
    needed = math.ceil(rows.count() / TASK_ROWS)
    return rows if rows.rdd.getNumPartitions() >= needed else rows.repartition(needed)


def category_pipeline(stages: list, rows: DataFrame, classifier) -> PipelineModel:
    """Fit a classifier on the rows of :func:`fit_category_features` and join it to their stages."""
    fitted = classifier.setFeaturesCol("features_vec").setLabelCol("label").fit(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted_categoria", labels=stages[2].labels)
    return PipelineModel(stages=[*stages, fitted, back])


def fit_category_model(train: DataFrame, classifier=None) -> PipelineModel:
    """Fit every stage on ``train`` (cleaned, unimputed rows) and assemble the model.

    ``train`` is read several times, so it should be a written table.
    """
    return category_pipeline(*fit_category_features(train.select("dia", "categoria", *MODEL_INPUTS)), classifier or forest())


def score(model: PipelineModel, rows: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Apply the model; ``label`` is NULL for categories the model never saw (or NULL).

    Rows without ``dia`` cannot be scored.  They go, or with ``keep_undated`` stay without a
    prediction.
    """
    if "categoria" not in rows.columns:
        rows = rows.withColumn("categoria", F.lit(None).cast("string"))
    n_labels = len(model.stages[2].labels)
    if keep_undated:
        model = PipelineModel([s.copy({s.handleInvalid: "keep"}) if isinstance(s, VectorAssembler) else s for s in model.stages])
        out = model.transform(rows)
        for c in ("prediction", "predicted_categoria"):
            out = out.withColumn(c, F.when(F.col("dia").isNotNull(), F.col(c)))
    else:
        out = model.transform(rows)
    return out.withColumn("label", F.when(F.col("label") < n_labels, F.col("label")))


def forest(num_trees: int = 15, max_depth: int = 5, seed: int = 20) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=32, impurity="gini",
                                  featureSubsetStrategy="all", seed=seed)


def logistic(max_iter: int = 10) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=0.0, elasticNetParam=0.0, family="multinomial",
                              fitIntercept=True)


def naive_bayes() -> NaiveBayes:
    return NaiveBayes(smoothing=1.0, modelType="multinomial")
