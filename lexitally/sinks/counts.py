"""Writers for count tables, as Parquet or as SequenceFiles for legacy cluster jobs."""

from __future__ import annotations

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from lexitally.functions.formats import doc_word_key
from lexitally.storage.paths import Location, SharedPath


def save_counts(counts: DataFrame, path: Location) -> None:
    """Write a count table as Parquet, with 64-bit counts."""
    target = SharedPath(counts.sparkSession, path).require_unused()
    counts.withColumn("cnt", col("cnt").cast("bigint")).write.parquet(str(target))


def export_sequence_files(
    counts: DataFrame, path: Location, by_doc: bool = False
) -> None:
    """Write SequenceFiles with a text key (``word`` or ``doc word``) and a 32-bit integer value.

    A count that overflows 32 bits fails the job instead of wrapping around.
    """
    target = SharedPath(counts.sparkSession, path).require_unused()
    key = doc_word_key(col("doc"), col("word")) if by_doc else col("word")
    overflow_error = raise_error(concat(lit("count does not fit 32 bits: "), key))
    value = coalesce(col("cnt").try_cast("int"), overflow_error)
    # Spark supports SequenceFiles only through the RDD API. Build the pair RDD in the JVM to avoid
    # sending rows through Python workers.
    jvm = counts.sparkSession._jvm
    encoders = jvm.org.apache.spark.sql.Encoders
    as_dataset = getattr(
        counts.select(key.alias("key"), value.alias("value"))._jdf, "as"
    )
    pair_rdd = as_dataset(encoders.tuple(encoders.STRING(), encoders.INT())).rdd()
    if pair_rdd.isEmpty():
        target.make_folder()
        return
    java_rdd = jvm.SerDeUtil.pairRDDToPython(pair_rdd, 0).toJavaRDD()
    RDD(java_rdd, counts.sparkSession.sparkContext).saveAsSequenceFile(str(target))
