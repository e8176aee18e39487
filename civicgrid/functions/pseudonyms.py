"""Pseudonymisation of request numbers."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Hash input format of published releases: the salts wrap the squared number, and the header
# precedes the length of the salted value.
SALT_PREFIX = "_*"
SALT_SUFFIX = "*_"
RECORD_HEADER = bytes.fromhex("00000010 00000001 00040009")

HMAC_PSEUDONYM_LENGTH = 16

_SHA256_BLOCK_BYTES = 64


def compatible_pseudonym(
    number: Column,
    prefix: str = SALT_PREFIX,
    suffix: str = SALT_SUFFIX,
    length: int = 8,
) -> Column:
    """Return the pseudonym used in existing releases; null unless ``number`` is 1 to 12 digits.

    The number is squared as a double, wrapped in two fixed salts and hashed. Anyone who knows the
    algorithm can reverse it by brute force, so prefer :func:`hmac_pseudonym` for new data.
    """
    value = number.try_cast("double")
    salted = F.concat(
        F.lit(prefix), _to_exact_decimal_string(value * value), F.lit(suffix)
    )
    length_prefix = F.unhex(F.lpad(F.hex(F.octet_length(salted)), 8, "0"))
    digest = F.sha2(
        F.concat(F.lit(RECORD_HEADER), length_prefix, salted.cast("binary")), 256
    )
    return F.when(number.rlike(r"\A[0-9]{1,12}\z"), digest.substr(1, length))


def hmac_pseudonym(
    spark: SparkSession, text: Column, secret: str, length: int = HMAC_PSEUDONYM_LENGTH
) -> Column:
    """Return the first ``length`` hex digits of the HMAC-SHA256 of ``text``, keyed by ``secret``.

    The key is passed as data in a scalar subquery. A literal would leak it through the query plan
    into ``explain`` output, error messages and the event log.
    """
    if not secret:
        raise ValueError("The pseudonym secret must not be empty.")
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    pads = {
        "inner": [bytes(b ^ 0x36 for b in key)],
        "outer": [bytes(b ^ 0x5C for b in key)],
    }
    pads_df = spark.createDataFrame(pa.table(pads))
    inner_hash = F.unhex(
        F.sha2(F.concat(pads_df.select("inner").scalar(), text.cast("binary")), 256)
    )
    return F.sha2(F.concat(pads_df.select("outer").scalar(), inner_hash), 256).substr(
        1, length
    )


def _to_exact_decimal_string(value: Column) -> Column:
    """Format an integer-valued double below 2**95 exactly; a plain cast keeps only 17 digits."""
    low = value % 2**32
    high = ((value - low) / 2**32).cast("bigint").cast("decimal(19,0)")
    exact_decimal = high * 2**32 + low.cast("bigint")
    return F.when(value < 2.0**63, value.cast("bigint").cast("string")).otherwise(
        exact_decimal.cast("string")
    )
