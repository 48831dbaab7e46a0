"""Replace a small export without a moment in which it is missing or half written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _hadoop(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Give a file another name in one step, in place of any file that has it."""
    fs, conf = _hadoop(spark)
    gateway = spark.sparkContext._gateway
    overwrite = gateway.new_array(fs.Options.Rename, 1)
    overwrite[0] = fs.Options.Rename.OVERWRITE
    to = fs.Path(target)
    to.getFileSystem(conf).mkdirs(to.getParent())
    fs.FileContext.getFileContext(to.toUri(), conf).rename(fs.Path(source), to, overwrite)


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """The data files that a job wrote into ``folder`` or its partition folders."""
    fs, conf = _hadoop(spark)
    root = fs.Path(folder)
    found, files = root.getFileSystem(conf).listFiles(root, True), []
    while found.hasNext():
        path = found.next().getPath()
        if path.getName().startswith("part-"):
            files.append(path.toString())
    return sorted(files)


def replace_export(df: DataFrame, path: str, file_format: str, **options: object) -> None:
    """Write ``df`` as the single file of the folder ``path``, in place of an earlier export.

    The file is written aside and then takes the place of the old one, so a
    failed or running export leaves the old one readable. One task writes it:
    meant for small results.
    """
    spark = df.sparkSession
    fs, conf = _hadoop(spark)
    aside = f"{path.rstrip('/')}-{uuid.uuid4().hex}"
    df.coalesce(1).write.format(file_format).options(**options).save(aside)
    (written,) = part_files(spark, aside)
    move_over(spark, written, f"{path.rstrip('/')}/export.{file_format}")
    made_here = fs.Path(aside)
    made_here.getFileSystem(conf).delete(made_here, True)
