"""Saved models, found again by the job that trained them and their batch size.

A version is a folder with the parameter blocks of all models, in the
model_weights layout, and the word vectors that they were trained on, if those
are the job's own. It counts once its row stands in the manifest, which is
written last, so a loader never sees half a version.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from spamsift.plans.versions import save_model
from spamsift.session import output_root
from spamsift.streaming.store import read_or_empty

MANIFEST = "job string, batch_size int, saved_at bigint, version string, own_vectors boolean"
# The batch size under which models of envelopes of differing sizes are saved.
USUAL_BATCH = 500


@dataclass(frozen=True)
class SavedModels:
    version: str
    weights: DataFrame
    word_vectors: DataFrame | None
