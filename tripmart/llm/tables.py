"""Text tables of a data folder and the shape the operators expect them in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import prepare_session, run_dir
from tripmart.sources.tables import read_table


def read_texts(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a text table."""
    return read_table(prepare_session(spark), data_dir, name).select(*columns)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, NULL texts as empty ones; other columns cannot clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row`` with a ``key`` of its own, stored so that the keys last."""
    path = run_dir(docs.sparkSession, "keyed-rows")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
