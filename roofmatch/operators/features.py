"""Convert outlines to *features*: valid, projected, canonical geometries with derived metrics.

A feature has the columns of its outline, with ``lonlat`` replaced by ``geom`` in Web-Mercator
metres. It also has a bounding box, ``area``, centroid ``x, y``, the ``cells`` that it covers and
their count ``n_cells``, and a ``shape_id`` shared by all features with the same geometry.
"""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from roofmatch.functions import geometry
from roofmatch.functions.preparation import prepare_geometry, prepare_if_valid
from roofmatch.functions.tile_runs import tile_count
from roofmatch.sources import MAPPED
from roofmatch.storage.scratch import stage

log = logging.getLogger(__name__)


def validate_outlines(outlines: DataFrame) -> DataFrame:
    """Add the validation error ``defect`` if invalid, or the ``prepared`` geometry if valid."""
    validated = outlines.withColumn("verdict", prepare_if_valid("lonlat"))
    return validated.selectExpr("* EXCEPT (verdict)", "verdict.*")


def features_from_validated(outlines: DataFrame) -> DataFrame:
    """Build features from the valid rows returned by ``validate_outlines``."""
    return (
        outlines.filter("prepared IS NOT NULL")
        .selectExpr("*", "prepared.*")
        .withColumn("geom", geometry.canonicalize_geometry("lonlat.gtype", "parts"))
        .withColumns(
            {"shape_id": geometry.geometry_hash("geom"), "n_cells": tile_count("cells")}
        )
        .drop("lonlat", "defect", "prepared", "parts")
    )


def build_valid_features(outlines: DataFrame) -> DataFrame:
    """Validate outlines and build features from the valid ones."""
    return features_from_validated(validate_outlines(outlines))


def build_unvalidated_features(outlines: DataFrame) -> DataFrame:
    """Build features from outlines that need no validation. Every outline must have a geometry."""
    return features_from_validated(
        outlines.withColumn("prepared", prepare_geometry("lonlat"))
    )


def stage_features(outlines: DataFrame) -> DataFrame:
    """Materialise the features of the valid outlines and log how many were dropped as invalid."""
    observation = Observation()
    # A building way with missing nodes counts as dropped; an input line without a Feature doesn't.
    dropped_count = f"count_if(defect IS NOT NULL OR lonlat IS NULL AND source = '{MAPPED}') AS dropped"
    metrics = "max(source) AS source", "count(prepared) AS kept", dropped_count
    features = stage(
        features_from_validated(
            validate_outlines(outlines).observe(observation, *map(expr, metrics))
        )
    )
    log.info(
        "%(source)s: kept %(kept)d geometries and dropped %(dropped)d as invalid",
        observation.get,
    )
    return features
