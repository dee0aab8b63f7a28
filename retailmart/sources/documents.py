"""Read the search corpus from the Markdown files at the top level of a folder."""

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.text import percent_decode, strip
from retailmart.sources.files import Location

SUFFIX = ".md"


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``path`` and stripped ``text`` for each UTF-8 Markdown file directly in ``folder``."""
    location = Location(spark.sparkContext, folder)
    pattern = f"*{SUFFIX}"
    # Recursive lookup disables partition discovery. Files in subfolders are filtered out below.
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    scan = reader.text(folder, wholetext=True)
    absolute_path = percent_decode(F.parse_url("url", F.lit("PATH")))
    path = F.substr(absolute_path, F.lit(len(location.absolute_path()) + 2)).alias(
        "path"
    )
    contents = scan.select("_metadata.file_path", "value").toDF("url", "content")
    # The scan skips empty files, so recover them from Spark's file listing.
    files = (
        _list_input_files(scan)
        .select(path)
        .join(contents.select(path, "content"), "path", "left")
    )
    if hidden_files := list(
        location.entries(f"{{[_.]{pattern},{SUFFIX}}}", files_only=True)
    ):
        urls = pa.table(
            {"url": [(location / name).qualified_url() for name in hidden_files]}
        )
        files = files.union(
            _with_content(spark.createDataFrame(urls)).select(path, "content")
        )
    return build_corpus(files.fillna({"content": ""}))


def build_corpus(files: DataFrame) -> DataFrame:
    """Build the same corpus as ``read_corpus`` from a DataFrame of ``path`` and ``content``."""
    path = F.col("path")
    top_level = files.filter(path.endswith(SUFFIX) & ~path.contains("/"))
    return top_level.select("path", strip("content").alias("text"))


def doc_id(path: Column | str) -> Column:
    """Derive a document ID by removing the file extension from its path."""
    return F.left(path, F.length(path) - len(SUFFIX))


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words as a DataFrame with a ``word`` column."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.range(1).select(F.explode(F.lit(words)).alias("word"))


def _list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``url`` of each input file of a scan, keeping the listing in the JVM."""
    spark = scan.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    urls = array_seq.unsafeWrapArray(scan._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(urls, encoder).toDF(), spark
    ).toDF("url")


def _with_content(files: DataFrame) -> DataFrame:
    """Read file ``content`` in a UDF, since Spark's readers skip names starting with "_" or "."."""

    def read_files(urls: pa.Array) -> pa.Array:
        contents = []
        for file_system, path in map(FileSystem.from_uri, urls.to_pylist()):
            with file_system.open_input_file(path) as file:
                contents.append(file.read().decode(errors="replace"))
        return pa.array(contents, pa.string())

    return files.withColumn("content", F.arrow_udf(read_files, "string")("url"))
