"""The feature set as an MLlib Transformer, so it can be saved, loaded and put in pipelines."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from wearwatch.operators.features import ONE_HOUR_S, vibration_features


class VibrationFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Readings in, one row per reading out with rms_value, rolling_mean_1h,
    rolling_std_1h and deviation_from_baseline.

    ``mode`` is ``causal`` (frames stop at the current reading; used to train and score)
    or ``closed`` (whole-second frames including the full hour; the declared offline set).
    """

    mode = Param(Params._dummy(), "mode", "causal or closed",
                 typeConverter=TypeConverters.toString)
    durationSeconds = Param(Params._dummy(), "durationSeconds", "rolling frame length",
                            typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, mode: str = "causal", durationSeconds: int = ONE_HOUR_S):
        super().__init__()
        self._setDefault(mode="causal", durationSeconds=ONE_HOUR_S)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return vibration_features(dataset, self.getOrDefault(self.mode),
                                  self.getOrDefault(self.durationSeconds))
