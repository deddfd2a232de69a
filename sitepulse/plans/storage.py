"""Materialising intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sitepulse.session import fresh_dir


def stage(df: DataFrame, prefix: str = "stage") -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later uses see exactly the stored rows (no recomputation, no lineage),
    which both fixes results that depend on shuffle order and survives the
    loss of the executors that computed them.
    """
    path = fresh_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_gathered(df: DataFrame, keys: list[str], prefix: str = "stage") -> DataFrame:
    """The same, stored so that rows of equal ``keys`` lie together.

    Reports that group or join by these columns and others then read the rows
    without a shuffle. Spark knows of the buckets by the table's name, which
    holds for this session.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"sitepulse_{prefix.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    (df.repartition(n, *keys).write.bucketBy(n, *keys).option("path", fresh_dir(spark, prefix))
     .format("parquet").saveAsTable(name))
    return spark.table(name)
