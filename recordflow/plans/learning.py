"""Jobs that encode tickets, fit classifiers of the violation category and evaluate them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import MODEL_INPUTS, NOTEBOOK_MAX_NULL_SHARE, SPLIT_70_THRESHOLD
from recordflow.functions.text import fold_name
from recordflow.operators import learning
from recordflow.operators.learning import FEATURE_COLUMNS, fit_category_model, label_index, score
from recordflow.operators.stages import FrequencyEncoder
from recordflow.operators.tickets import assign_split, clean_tickets
from recordflow.plans.tickets import cleaned_split, fit_mode_imputer, imputed
from recordflow.runtime import (job_dir, latest_version, materialise, publish_version, read_table, reliable_checkpoint,
                                run_dir, write_parquet)

FREQ_COLUMNS = [c + "_freq" for c in MODEL_INPUTS]


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train shares of the eight model inputs on both parts; unseen values get 0.0."""
    rows = imputed(spark, data_dir, [*MODEL_INPUTS, "categoria"], ["id_infraccion", "dia"])
    enc = FrequencyEncoder(inputCols=MODEL_INPUTS, unseen="zero").fit(rows.where(F.col("split") == "train"))
    enc.write().overwrite().save(f"{run_dir(spark, data_dir, 'frequency_encode')}/encoder")
    return enc.transform(rows).select("id_infraccion", "split", "dia", "categoria", *FREQ_COLUMNS)


def frequency_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model input replaced by its share in the same table; NULL stays NULL."""
    rows = clean_tickets(read_table(spark, data_dir, "violations")).select("id_infraccion", *MODEL_INPUTS)
    enc = FrequencyEncoder(inputCols=MODEL_INPUTS, unseen="null").fit(rows)
    out = enc.transform(rows)
    return out.select("id_infraccion", *[F.when(F.col(c).isNotNull(), F.col(c + "_freq")).alias(c)
                                         for c in MODEL_INPUTS])


def self_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each row's value within the same table, NULL forming its own group."""
    rows = clean_tickets(read_table(spark, data_dir, "violations")).select("id_infraccion", *MODEL_INPUTS)
    enc = FrequencyEncoder(inputCols=MODEL_INPUTS, unseen="zero").fit(rows)
    return enc.transform(rows).select("id_infraccion", *MODEL_INPUTS, *FREQ_COLUMNS)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_index(imputed(spark, data_dir, ["categoria"]))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id_infraccion, split, label, features)`` with encoders fitted on train."""
    enc = frequency_encode(spark, data_dir)
    labels = label_index(enc).select("categoria", "label")
    rows = enc.join(labels, "categoria", "left")
    feats = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    return (rows.where(F.col("dia").isNotNull())
                .where((F.col("split") == "test") | F.col("label").isNotNull())
                .select("id_infraccion", "split", "label", feats.alias("features")))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preprocessing stage: feature rows of both parts, written as two tables."""
    path = run_dir(spark, data_dir, "build_feature_table")
    feature_rows(spark, data_dir).write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("id_infraccion", "split", "label", "features")


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of both parts with what the category model needs, written once to be fitted on and scored."""
    return materialise(cleaned_split(spark, data_dir).select("id_infraccion", "split", "dia", "categoria", *MODEL_INPUTS))


def train_category_model(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    """Fit every stage on the train part of :func:`model_rows` and publish the result as the newest model."""
    rows = rows or model_rows(spark, data_dir)
    model = fit_category_model(rows.where(F.col("split") == "train"))
    staging = run_dir(spark, data_dir, "category_model_staging")
    model.write().overwrite().save(staging)
    return PipelineModel.load(publish_version(spark, staging, job_dir(spark, data_dir, "category_model")))


def category_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The newest published category model; only where none was ever trained, one is trained first."""
    path = latest_version(spark, job_dir(spark, data_dir, "category_model"))
    return PipelineModel.load(path) if path else train_category_model(spark, data_dir)


def forest_predictions(spark: SparkSession, data_dir: str, model: PipelineModel | None = None,
                       rows: DataFrame | None = None) -> DataFrame:
    model = model or category_model(spark, data_dir)
    scored = score(model, rows or cleaned_split(spark, data_dir))
    return (scored.where((F.col("split") == "test") | F.col("label").isNotNull())
                  .select("id_infraccion", "split", "label", "prediction", "predicted_categoria"))


def train_category_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training stage: fit the forest, predict every feature row with it, write predictions and accuracy."""
    out = run_dir(spark, data_dir, "train_category_forest")
    rows = model_rows(spark, data_dir)
    model = train_category_model(spark, data_dir, rows)
    preds = write_parquet(forest_predictions(spark, data_dir, model, rows), f"{out}/predictions")
    accuracy_table(preds).write.mode("overwrite").parquet(f"{out}/accuracy")
    return preds


def accuracy_table(preds: DataFrame) -> DataFrame:
    hit = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    return preds.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.avg(hit.cast("double")).alias("accuracy"),
                                      F.avg(F.coalesce(F.col("label") == 0.0, F.lit(False)).cast("double"))
                                       .alias("majority_share"))


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per part and per true category, plus a ``*`` row per part."""
    model = category_model(spark, data_dir)
    preds = forest_predictions(spark, data_dir, model)
    names = spark.createDataFrame([(float(i), n) for i, n in enumerate(model.stages[2].labels)],
                                  "label double, categoria string")
    rows = preds.join(F.broadcast(names), "label", "left").select(
        "split", "categoria", F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)).alias("hit"))
    per = rows.groupBy("split", "categoria").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("hit").alias("n_correct"))
    allr = rows.groupBy("split").agg(F.lit("*").alias("categoria"), F.count(F.lit(1)).alias("n_rows"),
                                     F.count_if("hit").alias("n_correct"))
    out = per.unionByName(allr)
    return out.select("split", "categoria", "n_rows", "n_correct",
                      (F.col("n_correct") / F.col("n_rows")).cast("double").alias("accuracy"))


def train_category_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job: every stage fitted on train and published as one model,
    accuracy per part written."""
    rows = model_rows(spark, data_dir)
    preds = forest_predictions(spark, data_dir, train_category_model(spark, data_dir, rows), rows)
    path = run_dir(spark, data_dir, "train_category_end_to_end")
    return write_parquet(accuracy_table(preds), f"{path}/accuracy")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test rows with the fitted model and with a copy reloaded in a new session."""
    rows = reliable_checkpoint(cleaned_split(spark, data_dir))
    model = fit_category_model(rows.where(F.col("split") == "train"))
    path = f"{run_dir(spark, data_dir, 'save_and_reload_model')}/model"
    model.write().overwrite().save(path)
    test = reliable_checkpoint(rows.where(F.col("split") == "test")
                                   .withColumn("_row", F.monotonically_increasing_id()))
    a = score(model, test).select("_row", "id_infraccion", F.col("prediction").alias("prediction_in_memory"))
    test.write.parquet(path + "-input")
    with new_session(spark) as fresh:
        (score(PipelineModel.load(path), fresh.read.parquet(path + "-input"))
         .select("_row", F.col("prediction").alias("prediction_reloaded")).write.parquet(path + "-reloaded"))
    b = spark.read.parquet(path + "-reloaded")
    return (a.join(b, "_row")
             .select("id_infraccion", "prediction_in_memory", "prediction_reloaded",
                     F.col("prediction_in_memory").eqNullSafe(F.col("prediction_reloaded")).alias("same")))


@contextmanager
def new_session(spark: SparkSession) -> Iterator[SparkSession]:
    """A new session that is the active one, in which models load, until the block ends."""
    fresh = spark.newSession()
    sessions = spark._jvm.org.apache.spark.sql.SparkSession
    sessions.setActiveSession(fresh._jsparkSession)
    try:
        yield fresh
    finally:
        sessions.setActiveSession(spark._jsparkSession)


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features_vec", array_to_vector("features"))


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = reliable_checkpoint(_vectors(feature_rows(spark, data_dir)))
    nb = learning.naive_bayes().setFeaturesCol("features_vec").setLabelCol("label") \
        .fit(feats.where(F.col("split") == "train"))
    return nb.transform(feats.where(F.col("split") == "test")).select("id_infraccion", "label", "prediction")


def train_logistic_category(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = reliable_checkpoint(_vectors(feature_rows(spark, data_dir)))
    lr = learning.logistic(10).setFeaturesCol("features_vec").setLabelCol("label") \
        .fit(feats.where(F.col("split") == "train"))
    out = lr.transform(feats.where(F.col("split") == "test"))
    return out.select("id_infraccion", "label", "prediction", vector_to_array("probability").alias("probability"))


def notebook_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the notebook's experiment: geotagged tickets, 70/30 split, modes of
    columns with 0 < train NULL share <= 0.6, shares within each part, ten features."""
    from recordflow.plans.places import gazetteer
    raw = assign_split(read_table(spark, data_dir, "violations"), threshold=SPLIT_70_THRESHOLD)
    rows = clean_tickets(raw, keep=["split"])
    keys = gazetteer(spark, data_dir).select("colonia", "alcaldia")
    rows = rows.join(keys, (fold_name(rows["colonia"]) == keys["colonia"])
                     & (fold_name(rows["alcaldia"]) == keys["alcaldia"]), "left_semi")
    rows = reliable_checkpoint(rows)
    imputer = fit_mode_imputer(rows.where(F.col("split") == "train"), NOTEBOOK_MAX_NULL_SHARE, 0.0)
    filled = imputer.transform(rows)
    parts = []
    for part in ("train", "test"):
        p = filled.where(F.col("split") == part)
        parts.append(FrequencyEncoder(inputCols=MODEL_INPUTS, unseen="zero").fit(p).transform(p))
    enc = parts[0].unionByName(parts[1])
    labels = label_index(enc).select("categoria", "label")
    cols = FREQ_COLUMNS + ["dia", "anio_infraccion"]
    feats = (enc.join(labels, "categoria", "left")
                .where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0)
                .select("split", "label", array_to_vector(F.array(*[F.col(c).cast("double") for c in cols]))
                        .alias("features_vec")))
    return reliable_checkpoint(feats)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook's experiment: logistic regression, random forest and naive Bayes on the
    same geotagged feature rows, compared by test accuracy."""
    feats = notebook_features(spark, data_dir)
    train = feats.where((F.col("split") == "train") & F.col("label").isNotNull())
    test = feats.where(F.col("split") == "test")
    models = [("logistic_regression", learning.logistic(10)),
              ("random_forest", learning.forest(num_trees=10, max_depth=5)),
              ("naive_bayes", learning.naive_bayes())]
    out = None
    for name, est in models:
        fitted = est.setFeaturesCol("features_vec").setLabelCol("label").fit(train)
        hit = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
        res = fitted.transform(test).agg(F.count(F.lit(1)).alias("n_test"), F.avg(hit.cast("double")).alias("accuracy"))
        res = res.select(F.lit(name).alias("model"), train.select(F.count(F.lit(1))).scalar().alias("n_train"),
                         "n_test", "accuracy")
        out = res if out is None else out.unionByName(res)
    return out
