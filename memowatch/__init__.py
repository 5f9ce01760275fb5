"""Detect harassment in payment descriptions with Apache Spark."""

import sys

from pyspark import cloudpickle

from memowatch.api import score, score_csv, score_payments, score_span, transform
from memowatch.models.loading import load_classifier
from memowatch.models.text_models import TextModels
from memowatch.operators.periods import Request
from memowatch.operators.scaling import Scale
from memowatch.session import build_session
from memowatch.sources.storage import Output
from memowatch.sources.tables import Tables

__all__ = [
    "Output",
    "Request",
    "Scale",
    "Tables",
    "TextModels",
    "build_session",
    "load_classifier",
    "score",
    "score_csv",
    "score_payments",
    "score_span",
    "transform",
]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
