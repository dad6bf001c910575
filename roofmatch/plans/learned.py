"""Queries that train a model, save it to ``output`` with holdout metrics and return predictions."""

from pyspark.sql import DataFrame, SparkSession

from roofmatch.learning import predictors
from roofmatch.learning.classifier import fit_predict_multiclass, fit_predict_binary
from roofmatch.plans import inputs
from roofmatch.sources.reviews import get_latest_verdicts
from roofmatch.sources.tables import read_table
from roofmatch.storage.scratch import new_scratch_path


def learn_pair_matcher(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on reviews and predict how likely each intersecting pair is to be the same building."""
    key_columns = ["line_id", "way_id"]
    labels = get_latest_verdicts(
        read_table(spark, data_dir, "pair_reviews"), key_columns, "same_building"
    )
    pairs = predictors.build_pair_predictors(inputs.comparison(spark, data_dir))
    return fit_predict_binary(
        pairs.join(labels, key_columns, "left"),
        key_columns,
        output or new_scratch_path(spark, "model"),
    )


def learn_false_detections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on reviews and predict how likely each footprint is to be a real building."""
    key_columns = ["line_id"]
    labels = get_latest_verdicts(
        read_table(spark, data_dir, "footprint_reviews"), key_columns, "is_building"
    )
    footprints = predictors.build_map_predictors(inputs.comparison(spark, data_dir))
    labelled = footprints.withColumnRenamed("id", "line_id").join(
        labels, key_columns, "left"
    )
    return fit_predict_binary(
        labelled, key_columns, output or new_scratch_path(spark, "model")
    )


def learn_building_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each footprint's building type, training on matches to buildings of known type."""
    comparison = inputs.comparison(spark, data_dir)
    tagged = comparison.tagged_footprints("building_type")
    footprints = predictors.add_footprint_predictors(tagged, comparison.footprints)
    labelled = footprints.selectExpr(
        "*", "id AS line_id", "nullif(nullif(lower(building_type), ''), 'yes') AS label"
    )
    return fit_predict_multiclass(
        labelled, ["line_id"], output or new_scratch_path(spark, "model")
    )
