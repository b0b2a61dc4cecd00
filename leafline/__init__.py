"""Plant image triage, human review and prediction analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from leafline.models.classifiers import PerImageClassifier
from leafline.models.pixel_models import PixelClassifier
from leafline.plans.batch import BatchJob
from leafline.schemas import Lineage
from leafline.settings import Settings
from leafline.sources.storage import TableStorage

__all__ = [
    "BatchJob",
    "Lineage",
    "PerImageClassifier",
    "PixelClassifier",
    "Settings",
    "TableStorage",
]

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
