"""Load a saved model without knowing its class in advance."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelrank.models.base import Recommender, read_model_fields
from reelrank.models.biased_mf import BiasedMfModel
from reelrank.models.factors import FactorModel
from reelrank.models.hybrid import HybridModel
from reelrank.models.neighbours import NeighbourModel
from reelrank.models.neural import NeuralModel

MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (
        FactorModel,
        BiasedMfModel,
        HybridModel,
        NeuralModel,
        NeighbourModel,
    )
}


def load_model(spark: SparkSession, path: str) -> Recommender:
    """Load the model that ``Recommender.save`` wrote to ``path``."""
    class_name, fields = read_model_fields(spark, path)
    return MODEL_CLASSES[class_name](**fields)
