"""Expressions over stored-object facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cloud_scheme(concrete_type: Column) -> Column:
    """'s3' for handles whose type mentions S3 (case-sensitive), else 'gs'."""
    return F.when(concrete_type.contains("S3"), F.lit("s3")).when(
        concrete_type.isNotNull(), F.lit("gs")
    )


def cloud_storage_path(concrete_type: Column, bucket: Column, key: Column) -> Column:
    """Object URL 'scheme://bucket/key'; null when type, bucket or key is null.

    ``concat`` propagates nulls, and the scheme is null for a null type, so a
    missing fact never turns into a half-built URL.  Bucket and key are used
    verbatim.
    """
    return F.concat(cloud_scheme(concrete_type), F.lit("://"), bucket, F.lit("/"), key)
