"""Deterministic sampling and train/test splitting based only on a hash of each row's key."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring, when

# Modelling defaults: a 5% sample, an 80/20 train/test split and seed 42.
SEED = 42
SAMPLE_FRACTION = 0.05
TRAIN_FRACTION = 0.8

NUM_BUCKETS = 10_000


def hash_bucket(*keys: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a bucket in ``[0, NUM_BUCKETS)`` derived from the MD5 of ``seed|salt|key``.

    MD5 makes the buckets reproducible in other SQL engines. Keys should be integers or strings,
    which all engines format identically. Different salts give independent assignments.
    """
    salted_key = concat_ws("|", lit(f"{seed}|{salt}"), *keys)
    return conv(substring(md5(salted_key), 1, 8), 16, 10).cast("long") % NUM_BUCKETS


def validate_fraction(fraction: float) -> float:
    """Return ``fraction``, raising ``ValueError`` if it is outside [0, 1]."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, not {fraction}")
    return fraction


def bucket_threshold(fraction: float) -> int:
    """Return the exclusive upper bucket bound that selects the given fraction of keys."""
    return round(validate_fraction(fraction) * NUM_BUCKETS)


def in_sample(
    *keys: Column | str, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> Column:
    """Check whether the key is sampled. A smaller sample is always a subset of a larger one."""
    return hash_bucket(*keys, salt="sample", seed=seed) < bucket_threshold(fraction)


def split_name(
    *keys: Column | str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign the key to ``'train'`` or ``'test'``, independently of :func:`in_sample`."""
    is_train = hash_bucket(*keys, salt="split", seed=seed) < bucket_threshold(
        train_fraction
    )
    return when(is_train, "train").otherwise("test")
