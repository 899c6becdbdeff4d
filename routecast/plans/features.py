"""Label, encode and split the flights. "Complete" flights are those that have all nine schedule fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routecast.functions.splits import (
    hash_bucket,
    assign_hash_split,
    is_train,
    assign_random_split,
)
from routecast.functions.status import status
from routecast.models.codes import INDEX_COLUMNS, feature_array, fit_codes, rank_codes
from routecast.operators import history, labelling
from routecast.schema import DELAYED_15
from routecast.sources.dataset import Dataset


def status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's class label and the four columns it is derived from."""
    flights = Dataset(spark, data_dir).flights()
    return flights.select(
        "flight_id",
        "cancelled",
        "diverted",
        "arrdelay",
        "depdelay",
        status().alias("status"),
    )


def status_sign_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate class labels when negative versus positive delays count as late."""
    return labelling.crosstab_delay_sign(Dataset(spark, data_dir).flights())


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete flights with their schedule fields and class label."""
    return labelling.build_training_rows(Dataset(spark, data_dir).flights())


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each carrier, origin and destination by its frequency among the complete flights."""
    return rank_codes(training_frame(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete flight's nine-element feature vector and class label."""
    labelled = training_frame(spark, data_dir)
    encoded = fit_codes(labelled).encode(labelled)
    return encoded.select(
        "flight_id",
        *INDEX_COLUMNS.values(),
        feature_array().alias("features"),
        "status"
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the complete flights 80/20 using a fixed seed."""
    return training_frame(spark, data_dir).select(
        "flight_id", "status", assign_random_split().alias("split")
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete flights 80/20 by ID hash, which is stable under repartitioning and data growth."""
    labelled = training_frame(spark, data_dir)
    return labelled.select(
        "flight_id", hash_bucket().alias("bucket"), assign_hash_split().alias("split")
    )


def train_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of complete flights that the hash split assigns to the training set."""
    return labelling.compute_split_sizes(hash_split(spark, data_dir))


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class distributions of the hash split's train and test sets."""
    return labelling.compute_class_balance(
        training_frame(spark, data_dir).withColumn("split", assign_hash_split())
    )


def heldout_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class 1 flights in the hash split's test set."""
    return training_frame(spark, data_dir).filter(
        (col("status") == DELAYED_15) & ~is_train()
    )


def route_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route performance features over the 28 days before each complete flight."""
    return history.recent_route_performance(training_frame(spark, data_dir))
