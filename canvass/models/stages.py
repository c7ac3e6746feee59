"""Spark ML pipeline stages for feature engineering and preprocessing.

These stages give any Spark ML classifier the same inputs as the library's own models, and are saved
and loaded with the pipeline::

    Pipeline(stages=[CustomerFeatures(), PreprocessingEstimator(), GBTClassifier(labelCol="response", weightCol="weight")])
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get

from canvass.functions.features import MODEL_FEATURES
from canvass.functions.numeric import double_array
from canvass.models.preprocessing import KEPT_PERCENTILE
from canvass.models.terms import Term, inputs_sql
from canvass.models.training import TrainingSets
from canvass.operators.features import model_features
from canvass.schema import PROFILE_COLUMNS, SNAPSHOT_DATE


class CustomerFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces the profile columns of cleaned customers with the 43 model features."""

    referenceDate = Param(
        Params._dummy(),
        "referenceDate",
        "day of the ages and tenures",
        TypeConverters.toString,
    )

    def __init__(self, day: date = SNAPSHOT_DATE):
        super().__init__()
        self._set(referenceDate=day.isoformat())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        reference_date = date.fromisoformat(self.getOrDefault(self.referenceDate))
        return model_features(
            dataset,
            [name for name in dataset.columns if name not in PROFILE_COLUMNS],
            day=reference_date,
        )


class PreprocessingEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation values, caps, feature selection, scaling and class weights on labelled features."""

    percentile = Param(
        Params._dummy(),
        "percentile",
        "percentage of the varying features kept",
        TypeConverters.toInt,
    )

    def __init__(self, percentile: int = KEPT_PERCENTILE):
        super().__init__()
        self._set(percentile=percentile)

    def _fit(self, dataset: DataFrame) -> PreprocessingModel:
        training_df = dataset.selectExpr(
            "0 AS scope", "1 AS fold", "response", *MODEL_FEATURES
        )
        preprocessing = TrainingSets.learn(training_df, MODEL_FEATURES, [0])[0, 0]
        terms = preprocessing.terms(
            preprocessing.selected(self.getOrDefault(self.percentile))
        )
        return PreprocessingModel()._set(
            terms=json.dumps(list(map(vars, terms))),
            classWeights=preprocessing.class_weights(),
        )


class PreprocessingModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a ``features`` vector column, plus a class-balancing ``weight`` if the input has a ``response`` column."""

    terms = Param(
        Params._dummy(),
        "terms",
        "JSON list of the selected features' terms",
        TypeConverters.toString,
    )
    classWeights = Param(
        Params._dummy(),
        "classWeights",
        "weights of response 0 and 1",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [Term(**term) for term in json.loads(self.getOrDefault(self.terms))]
        output_cols = {"features": array_to_vector(expr(inputs_sql(terms)))}
        if "response" in dataset.columns:
            output_cols["weight"] = get(
                double_array(self.getOrDefault(self.classWeights)), "response"
            )
        return dataset.withColumns(output_cols)
