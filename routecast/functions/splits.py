"""Expressions that assign flights to the train or test split."""

from pyspark.sql import Column
from pyspark.sql.functions import col, conv, md5, rand, substring, when

TRAIN, TEST = "train", "test"

# Default 80/20 train/test split. The seed applies only to the random split.
TRAIN_PERCENT = 80
SPLIT_SEED = 42


def hash_bucket() -> Column:
    """Return a bucket from 0 to 99 based only on the MD5 of ``flight_id``, so any tool can reproduce it."""
    hex_prefix = substring(md5(col("flight_id").cast("string")), 1, 8)
    return (conv(hex_prefix, 16, 10).cast("bigint") % 100).cast("int")


def is_train() -> Column:
    """Check whether the hash split assigns the flight to the training set."""
    return hash_bucket() < TRAIN_PERCENT


def assign_hash_split() -> Column:
    """Assign the flight to train or test by hash. The result is stable across clusters and as the table grows."""
    return when(is_train(), TRAIN).otherwise(TEST)


def assign_random_split(
    seed: int = SPLIT_SEED, train_percent: float = TRAIN_PERCENT
) -> Column:
    """Assign the flight to train or test at random. Reproducible only if the input is read in the same order."""
    return when(rand(seed) * 100 < train_percent, TRAIN).otherwise(TEST)
