"""Recursive file listing. Like Spark's own listings, the results stay in the JVM."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from ordermill.storage.files import Folder, escape_glob

# Marker and metadata files left by writers and file managers. Nothing else is skipped.
_MARKER = r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.DS_Store|\.[^/]*\.crc"

# Names that Spark's readers treat as hidden and skip.
_HIDDEN = r"\.[^/]*|_[^/=]*"


def feed_glob(spark: SparkSession, path: str) -> str:
    """Return the glob for a file, folder or glob. Raise `FileNotFoundError` if nothing matches."""
    location = Folder(spark, path)
    if location.exists():
        return escape_glob(location.path)
    if not location.statuses():
        raise FileNotFoundError(f"Nothing matches {path}")
    return location.path


def listed_paths(source: DataFrame) -> DataFrame:
    """Return the URIs of a source's input files, including empty files, in a `path` column."""
    spark = source.sparkSession
    return _uris_to_df(spark, _to_java_list(spark, source._jdf.inputFiles()))


def hidden_paths(spark: SparkSession, glob: str) -> Iterator[DataFrame]:
    """List the files and folders that Spark's readers skip, excluding markers, as `path` URIs.

    Yields one DataFrame per depth with matches. The contents of hidden folders are not listed.
    Spark does read a folder that the glob matches directly, so `descend` is false for those.
    """
    java_util, depth = spark._jvm.java.util, 0
    while entries := Folder(spark, glob + "/*" * depth).statuses():
        uris = _to_java_list(spark, entries, "getPath", "toUri", "toASCIIString")
        visible_folders = f"(/(?!({_HIDDEN})/)[^/]*){{{depth}}}"
        exclude_pattern = f"^(?!.*{visible_folders}/(?!({_MARKER})$)({_HIDDEN})$)"
        uris.removeIf(java_util.regex.Pattern.compile(exclude_pattern).asPredicate())
        if uris:
            yield _uris_to_df(spark, uris).selectExpr("path", f"{depth > 0} AS descend")
        depth += 1


def _to_java_list(spark: SparkSession, array, *getters: str):
    """Convert a Java array to a Java list, applying a chain of getters to each element."""
    iterators = getattr(spark._jvm, "org.apache.commons.collections4.IteratorUtils")
    transformers = getattr(
        spark._jvm, "org.apache.commons.collections4.TransformerUtils"
    )
    elements = iterators.getIterator(array)
    for getter in getters:
        elements = iterators.transformedIterator(
            elements, transformers.invokerTransformer(getter)
        )
    return iterators.toList(elements)


def _uris_to_df(spark: SparkSession, uris) -> DataFrame:
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    df = DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)
    return df.selectExpr("replace(value, ':///', ':/') AS path")
