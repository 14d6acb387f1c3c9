"""Save and load a model with its feature order, category codes, AUC and business terms.

A bundle also stores the training session IDs and the calibration model, when present.
"""

import json
import logging
from dataclasses import asdict, dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import SparkSession

from clickyield import filesystem
from clickyield.models.classifiers import FITTED_TYPES
from clickyield.models.codes import CODE_TABLE_SCHEMA, CategoryEncoder
from clickyield.models.model import ConversionModel
from clickyield.store.commits import get_current_version, publish_version
from clickyield.terms import BusinessTerms

log = logging.getLogger(__name__)

_READ_ERRORS = (
    OSError,
    ValueError,
    KeyError,
    TypeError,
    PySparkException,
    Py4JJavaError,
)


class BundleError(RuntimeError):
    """Raised when a model bundle is missing, incomplete or corrupt."""


@dataclass(frozen=True)
class BundleStatus:
    """Health check result for a saved model."""

    model_loaded: bool
    model_name: str | None = None
    test_auc: float | None = None
    error: str | None = None


def _compute_fingerprint(model: ConversionModel) -> dict:
    """Compute the counts and checksums used to detect missing data files in a bundle."""
    num_nodes = model.classifier.totalNumNodes if model.has_importances else 0
    fingerprint = {
        "inputs": model.classifier.numFeatures,
        "nodes": num_nodes,
        **model.codes.fingerprint(),
    }
    if model.training_ids is not None:
        fingerprint["training_ids"] = model.training_ids.count()
    if model.calibration is not None:
        fingerprint["calibration"] = len(model.calibration.boundaries)
    return fingerprint


def save_bundle(spark: SparkSession, model: ConversionModel, location: str) -> None:
    """Publish the model to `location`, replacing the previous version only once fully written."""
    metadata = {
        "model_name": model.name,
        "features": model.features,
        "test_auc": model.test_auc,
        "terms": asdict(model.terms),
        "fingerprint": _compute_fingerprint(model),
    }
    with publish_version(spark, location) as version_dir:
        model.classifier.write().session(spark).save(f"{version_dir}/classifier")
        model.codes.table.write.parquet(f"{version_dir}/codes")
        if model.training_ids is not None:
            model.training_ids.write.parquet(f"{version_dir}/training_ids")
        if model.calibration is not None:
            model.calibration.write().session(spark).save(f"{version_dir}/calibration")
        filesystem.create_text_file(
            spark, f"{version_dir}/bundle.json", json.dumps(metadata, indent=1)
        )


def load_bundle(spark: SparkSession, location: str) -> ConversionModel:
    """Load the model at `location`. Raise `BundleError` if it is missing or corrupt."""
    try:
        version_dir = get_current_version(spark, location)
        metadata = json.loads(filesystem.read_text(spark, f"{version_dir}/bundle.json"))
        reader = FITTED_TYPES[metadata["model_name"]].read().session(spark)
        model = ConversionModel(
            name=metadata["model_name"],
            classifier=reader.load(f"{version_dir}/classifier"),
            features=tuple(metadata["features"]),
            codes=CategoryEncoder(
                spark.read.schema(CODE_TABLE_SCHEMA).parquet(f"{version_dir}/codes")
            ),
            terms=BusinessTerms.from_dict(metadata["terms"]),
            test_auc=metadata["test_auc"],
        )
        if "training_ids" in metadata["fingerprint"]:
            training_ids = spark.read.schema("session_id string").parquet(
                f"{version_dir}/training_ids"
            )
            model = replace(model, training_ids=training_ids)
        if "calibration" in metadata["fingerprint"]:
            calibration = (
                IsotonicRegressionModel.read()
                .session(spark)
                .load(f"{version_dir}/calibration")
            )
            model = replace(model, calibration=calibration)
        if _compute_fingerprint(model) != metadata["fingerprint"]:
            raise ValueError("its files differ from those that were saved")
    except _READ_ERRORS as error:
        cause = str(error).strip().partition("\n")[0]
        raise BundleError(f"cannot load the model at {location}: {cause}") from error
    log.info(
        "model loaded from %s: %s, test AUC %s", location, model.name, model.test_auc
    )
    return model


def bundle_status(spark: SparkSession, location: str) -> BundleStatus:
    """Check whether the model at `location` loads, and report its AUC or the load error."""
    try:
        model = load_bundle(spark, location)
    except BundleError as error:
        return BundleStatus(model_loaded=False, error=str(error))
    return BundleStatus(
        model_loaded=True, model_name=model.name, test_auc=model.test_auc
    )
