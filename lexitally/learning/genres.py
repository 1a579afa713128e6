"""Genre classification from word counts using multinomial naive Bayes.

The model is a table with one weight per (word, genre) pair seen in training, so it scales with the
vocabulary. Counts are weighted by each word's document frequency.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    ln,
    log1p,
    struct,
)

from lexitally.learning.features import reliability_weight
from lexitally.operators.counts import doc_frequencies, merge_counts, count_docs
from lexitally.operators.lookups import join_lookup
from lexitally.storage.outputs import new_output
from lexitally.storage.paths import Location, read_parquet
from lexitally.storage.scratch import materialize, write_table

logger = logging.getLogger(__name__)

# Pseudo-count added to each word, split across genres in proportion to their share of all words.
SMOOTHING = 16
# Works whose catalog number is a multiple of this are held out to measure accuracy.
HOLD_OUT_EVERY = 5

# Decimal sums are exact and order-independent, so identical documents get identical predictions.
_SCORE_TYPE = "decimal(28, 14)"


def train_genre_model(
    doc_counts: DataFrame, labels: DataFrame, model_path: Location
) -> None:
    """Train on the documents in ``labels`` (``doc``, ``genre``) and save the model."""
    examples = materialize(join_lookup(doc_counts, labels, "doc"))
    reliability = reliability_weight(count_docs(examples)).alias("trust")
    genre_counts = materialize(merge_counts(examples, by=["genre"]))
    counts = join_lookup(
        genre_counts, doc_frequencies(examples).select("word", reliability), "word"
    )
    genre_sizes = counts.groupBy("genre").agg(
        F.sum(col("cnt") * col("trust")).alias("size")
    )
    total_size = genre_sizes.agg(F.sum("size")).scalar()
    shares = genre_sizes.select("genre", (col("size") / total_size).alias("share"))
    # Log-likelihood of the word given the genre, minus a term that is constant across genres.
    weight = col("trust") * log1p(col("cnt") / (SMOOTHING * col("share")))
    weights = join_lookup(counts, shares, "genre").select(
        "word", "genre", weight.alias("weight")
    )
    weights.write.parquet(f"{model_path}/weights")
    priors = examples.groupBy("genre").agg(ln(count_distinct("doc")).alias("weight"))
    priors.write.parquet(f"{model_path}/priors")


def predict_genres(doc_counts: DataFrame, model_path: Location) -> DataFrame:
    """Return ``doc`` and ``predicted_genre`` using the saved model, breaking ties by genre name."""
    spark = doc_counts.sparkSession
    counts = materialize(doc_counts.select("doc", "word", "cnt"))
    priors = read_parquet(spark, f"{model_path}/priors").agg(collect_list(struct("*")))
    doc_priors = counts.select("doc").distinct().withColumn("priors", priors.scalar())
    costs = (
        join_lookup(counts, read_parquet(spark, f"{model_path}/weights"), "word")
        .selectExpr("doc", "genre", "cnt * weight AS weight")
        .unionByName(doc_priors.select("doc", inline("priors")))
        .groupBy("doc", "genre")
        .agg((-F.sum(col("weight").cast(_SCORE_TYPE))).alias("cost"))
    )
    best_genre = F.min(struct("cost", "genre"))["genre"]
    return costs.groupBy("doc").agg(best_genre.alias("predicted_genre"))


def compute_held_out_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ``held_out_docs`` and ``accuracy`` over predictions with a known ``genre``."""
    is_correct = (col("genre") == col("predicted_genre")).cast("double")
    held_out_docs, accuracy = predictions.agg(
        count(is_correct), avg(is_correct)
    ).first()
    return {"held_out_docs": held_out_docs, "accuracy": accuracy}


def classify_genres(
    doc_counts: DataFrame, catalog: DataFrame, output: Location
) -> DataFrame:
    """Train on the training split and return ``genre`` and ``predicted_genre`` for other documents.

    Writes ``model``, ``predictions`` and ``metrics.json`` to the new directory ``output``. If there
    are no training documents, no model is written and the predictions are empty.
    """
    spark = doc_counts.sparkSession
    is_train = col("genre").isNotNull() & (col("work_id") % HOLD_OUT_EVERY != 0)
    with new_output(spark, output) as output_dir:
        doc_counts = materialize(doc_counts)
        labels = materialize(catalog.where(is_train).select("doc", "genre"))
        labelled = join_lookup(doc_counts, labels, "doc", how="left")
        if labelled.where(col("genre").isNotNull()).isEmpty():
            predicted = labels.withColumnRenamed("genre", "predicted_genre").limit(0)
        else:
            train_genre_model(doc_counts, labels, output_dir / "model")
            predicted = predict_genres(
                labelled.where(col("genre").isNull()), output_dir / "model"
            )
        results = predicted.join(catalog, "doc", "left").select(
            "doc", "genre", "predicted_genre"
        )
        metrics = compute_held_out_metrics(
            write_table(results, output_dir / "predictions")
        )
        (output_dir / "metrics.json").write_text(json.dumps(metrics) + "\n")
    logger.info(
        "genre accuracy %(accuracy)s on %(held_out_docs)s held-out documents", metrics
    )
    return read_parquet(spark, f"{output}/predictions", results.schema)
