"""Read the corpus tables and assign documents to folds for train/holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lendloom.session import apply_runtime_settings


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from the Parquet file or directory of that name."""
    apply_runtime_settings(spark)
    return spark.read.parquet(table_path(data_dir, name))


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids never match."""
    assigned_fold = crc32(col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold)
