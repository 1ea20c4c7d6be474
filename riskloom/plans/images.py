"""Jobs over the scanned-image table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import images
from riskloom.sources.tables import read_table


def image_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per decodable image with split, class, class index and size."""
    catalog, _ = images.catalog_images(read_table(spark, folder, "image_files"))
    return catalog


def skipped_images(spark: SparkSession, folder: str) -> DataFrame:
    """Files left out of the catalogue, with the reason."""
    _, skipped = images.catalog_images(read_table(spark, folder, "image_files"))
    return skipped


def resize_images(spark: SparkSession, folder: str, size: int = 128) -> DataFrame:
    """Each catalogued image as a 3×size×size tensor in [0, 1]."""
    files = read_table(spark, folder, "image_files")
    catalog, _ = images.catalog_images(files)
    return images.resize_images(catalog, files, size)


def duplicate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Images stored more than once, and whether copies sit in different splits or classes."""
    files = read_table(spark, folder, "image_files")
    catalog, _ = images.catalog_images(files)
    return images.duplicate_images(catalog, files)
