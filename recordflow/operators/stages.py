"""Learned stages for the ticket model, as ``pyspark.ml`` Estimator/Model pairs.

* ``ModeImputer``      -- learns, on the rows it is fitted on, which text columns are
                          fillable (NULL share at most a threshold) and their modes.
* ``FrequencyEncoder`` -- learns each value's share of the fitting rows (NULL is a value)
                          and appends ``<col>_freq``; unseen values get 0.0, NULL, or drop.

Both models persist through ``PipelineModel.save``: parameters as JSON
metadata, the share table as Parquet beside it.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.profile import null_shares, value_counts, value_shares
from recordflow.runtime import new_folder, path_exists

SHARE_SCHEMA = "value string, n bigint, share double"


class _ImputerParams(HasInputCols):
    maxNullShare = Param(Params._dummy(), "maxNullShare", "largest NULL share that is still filled",
                         typeConverter=TypeConverters.toFloat)
    minNullShare = Param(Params._dummy(), "minNullShare",
                         "NULL share must exceed this to be filled (negative: no lower bound)",
                         typeConverter=TypeConverters.toFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(maxNullShare=0.7, minNullShare=-1.0)


class ModeImputer(Estimator, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULLs of fillable text columns with their most frequent fitted value.

    A column is fillable when ``minNullShare < NULL share <= maxNullShare`` on the
    fitting rows; the mode is the most frequent non-NULL value, ties to the smallest.
    Columns above the threshold are left as they are.  One pass computes every share
    and one aggregation every mode.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, maxNullShare=0.7, minNullShare=-1.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        cols = self.getInputCols()
        lo, hi = self.getOrDefault("minNullShare"), self.getOrDefault("maxNullShare")
        shares = {r["column_name"]: r["null_share"] for r in null_shares(df, cols).collect()}
        fillable = [c for c in cols if shares.get(c) is not None and lo < shares[c] <= hi]
        modes = {}
        if fillable:
            best = (value_counts(df, fillable, keep_null=False)
                    .groupBy("column_name")
                    .agg(F.min(F.struct(-F.col("n"), F.col("value"))).alias("b")))
            modes = {r["column_name"]: r["b"]["value"] for r in best.collect()}
        model = ModeImputerModel(inputCols=cols, modesJson=json.dumps(modes, sort_keys=True))
        return self._copyValues(model)


class ModeImputerModel(Model, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    modesJson = Param(Params._dummy(), "modesJson", "column -> fill value, as JSON",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, modesJson="{}", maxNullShare=0.7, minNullShare=-1.0):
        super().__init__()
        self._setDefault(modesJson="{}")
        self._set(**self._input_kwargs)

    @property
    def modes(self) -> dict:
        return json.loads(self.getOrDefault("modesJson"))

    def _transform(self, df: DataFrame) -> DataFrame:
        modes = self.modes
        return df.select(*[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) if c in modes else F.col(c)
                           for c in df.columns])


#: Most values of a column that every task gets, and the share from which a value of a larger column is sent too.
BROADCAST_VALUES, FREQUENT_SHARE = 50_000, 0.001


class _EncoderParams(HasInputCols):
    unseen = Param(Params._dummy(), "unseen", "what an unseen value gets: zero, null or drop",
                   typeConverter=TypeConverters.toString)
    suffix = Param(Params._dummy(), "suffix", "suffix of the appended share columns",
                   typeConverter=TypeConverters.toString)
    largeCols = Param(Params._dummy(), "largeCols", "columns with too many values to send to every task",
                      typeConverter=TypeConverters.toListString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(unseen="zero", suffix="_freq", largeCols=[])


class FrequencyEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn each value's share of the fitting rows, NULL counting as a value.

    The share table ``(column_name, value, n, share)`` is computed with one unpivot and one
    aggregation and written at fit time, one folder for each column, so the model does not
    depend on the fitting rows afterwards.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, unseen="zero", suffix="_freq"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "FrequencyEncoderModel":
        cols = self.getInputCols()
        model = FrequencyEncoderModel(inputCols=cols, unseen=self.getOrDefault("unseen"),
                                      suffix=self.getOrDefault("suffix"))
        model._folder = new_folder(df.sparkSession, "shares")
        value_shares(df, cols).write.partitionBy("column_name").parquet(model._folder)
        sizes = model.shares.groupBy("column_name").count().where(F.col("count") > BROADCAST_VALUES)
        model._set(largeCols=sorted(row["column_name"] for row in sizes.collect()))
        return self._copyValues(model)


class FrequencyEncoderModel(Model, _EncoderParams, MLReadable, MLWritable):
    """Appends the learned shares.

    A column with at most ``BROADCAST_VALUES`` values takes one broadcast join.  Of a larger one,
    such as streets, only the values that hold at least ``FREQUENT_SHARE`` of the rows are
    broadcast, of which there can't be many.  The rest takes a join on rare values; rows that are
    done already get a key of their own there, so no frequent value gathers in one task.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, unseen="zero", suffix="_freq"):
        super().__init__()
        self._folder: str | None = None
        self._set(**self._input_kwargs)

    @property
    def shares(self) -> DataFrame:
        """``(column_name, value, n, share)`` over all columns."""
        spark = SparkSession.active()
        return spark.read.schema(f"{SHARE_SCHEMA}, column_name string").parquet(self._folder)

    def column_shares(self, column: str) -> DataFrame:
        spark, path = SparkSession.active(), f"{self._folder}/column_name={column}"
        # A table without rows leaves no folder.
        return spark.read.schema(SHARE_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SHARE_SCHEMA)

    def _transform(self, df: DataFrame) -> DataFrame:
        unseen, suffix = self.getOrDefault("unseen"), self.getOrDefault("suffix")
        out = df
        large = set(self.getOrDefault("largeCols"))
        for c in self.getInputCols():
            shares = self.column_shares(c).select(F.col("value").alias("_value"), F.col("share").alias("_share"))
            frequent = shares.where(F.col("_share") >= FREQUENT_SHARE) if c in large else shares
            how = "inner" if unseen == "drop" and c not in large else "left"
            out = out.join(F.broadcast(frequent), out[c].eqNullSafe(frequent["_value"]), how).drop("_value").withColumnRenamed("_share", c + suffix)
            if c in large:
                out = self._with_rare_shares(out, c, c + suffix, shares.where(F.col("_share") < FREQUENT_SHARE))
                out = out.where(F.col(c + suffix).isNotNull()) if unseen == "drop" else out
            if unseen == "zero":
                out = out.withColumn(c + suffix, F.coalesce(c + suffix, F.lit(0.0)))
        return out

    def _with_rare_shares(self, rows: DataFrame, column: str, share: str, rare: DataFrame) -> DataFrame:
        # Texts start with "=", so that neither NULL nor the keys of rows that are done equal one.
        named = lambda value: F.coalesce(F.concat(F.lit("="), value), F.lit("null"))
        done = F.concat(F.lit("#"), F.xxhash64(*self.getInputCols()).cast("string"))
        rows = rows.withColumn("_key", F.when(F.col(share).isNull(), named(F.col(column))).otherwise(done))
        rare = rare.select(named(F.col("_value")).alias("_key"), "_share")
        return rows.join(rare, "_key", "left").withColumn(share, F.coalesce(share, "_share")).drop("_key", "_share")

    def write(self) -> MLWriter:
        return _ShareModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ShareModelReader(cls)


class _ShareModelWriter(MLWriter):
    def __init__(self, instance: FrequencyEncoderModel) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.shares.write.mode("overwrite").partitionBy("column_name").parquet(f"{path}/shares")


class _ShareModelReader(MLReader):
    def __init__(self, cls) -> None:
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> FrequencyEncoderModel:
        metadata = DefaultParamsReader.loadMetadata(path, SparkSession.active())
        instance = self.cls()
        DefaultParamsReader.getAndSetParams(instance, metadata)
        instance._folder = f"{path}/shares"
        return instance
