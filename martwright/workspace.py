"""Where jobs keep the tables and files they write.

Jobs that store a table or export a file write below the cluster's shared
scratch folder, the one named by ``spark.checkpoint.dir``. Each run takes a
fresh, uniquely named folder, so runs never overwrite each other and nothing
outside the run's own folder is touched. A session without that setting is
only accepted in local mode, where each application gets a new temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

#: The temporary folder of each local application without a shared one.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The shared scratch folder of this session: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that store tables"
        )
    application = spark.sparkContext.applicationId
    if application not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[application] = tempfile.mkdtemp(prefix="martwright-")
    return _LOCAL_FOLDERS[application]


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared scratch folder."""
    return f"{shared_folder(spark)}/martwright/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared scratch folder and read it back.

    The result no longer depends on the steps that made it, so a lost executor
    costs at most the tasks that it was running.
    """
    location = fresh_location(df.sparkSession, label)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder that keeps tables as ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists on its file system; None when that cannot be asked."""
    jvm = getattr(spark, "_jvm", None)
    jsc = getattr(spark, "_jsc", None)
    if jvm is None or jsc is None:
        return None
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(jsc.hadoopConfiguration()).exists(hadoop_path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    if path_exists(spark, path) is False:
        return False
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
