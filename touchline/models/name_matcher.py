"""A classifier that scores whether two names refer to the same player."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_max,
    array_min,
    col,
    count_if,
    element_at,
    least,
    left,
    length,
    levenshtein,
    lit,
    size,
    sort_array,
    split,
    transform,
    try_divide,
)

from touchline.functions.names import normalized_edit_distance, fold, latinized, ngrams
from touchline.models.training import SEED, feature_vector
from touchline.operators.rows import with_columns_computed_once
from touchline.session import checkpoint_and_measure, new_folder
from touchline.sources.archive import read_table

MODEL_NAME = "name_matcher"
TRAINING_CUTOFF = "2021-07-01T00:00:00Z"


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add a ``features`` column derived only from ``raw_name``, ``candidate_name`` and ``source``.

    The features are designed to detect typos, swapped word order, short forms, long legal names and
    nicknames based on part of a surname, and to distinguish these from siblings' names.
    """
    normalized_names = {
        "_raw": latinized(fold(col("raw_name"))),
        "_other": latinized(fold(col("candidate_name"))),
    }
    raw, candidate = col("_raw"), col("_other")
    raw_words = split(raw, " ")
    candidate_words = split(candidate, " ")
    raw_first = raw_words[0]
    candidate_first = candidate_words[0]
    raw_trigrams = ngrams(raw, 3)
    candidate_trigrams = ngrams(candidate, 3)
    n_shared_trigrams = size(array_intersect(raw_trigrams, candidate_trigrams))

    def compute_min_distance(word: Column) -> Column:
        return array_min(
            transform(
                candidate_words,
                lambda candidate_word: normalized_edit_distance(word, candidate_word),
            )
        )

    word_distances = transform(raw_words, compute_min_distance)
    features = feature_vector(
        normalized_edit_distance(raw, candidate),
        normalized_edit_distance(
            array_join(sort_array(raw_words), " "),
            array_join(sort_array(candidate_words), " "),
        ),
        levenshtein(raw, left(candidate, length(raw))),
        try_divide(
            n_shared_trigrams, least(size(raw_trigrams), size(candidate_trigrams))
        ),
        word_distances[0],
        element_at(word_distances, -1),
        array_max(word_distances),
        levenshtein(raw_first, candidate_first),
        F.abs(length(raw_first) - length(candidate_first)),
        (
            candidate_first.startswith(raw_first)
            | raw_first.startswith(candidate_first)
        ).cast("int"),
        candidate.contains(element_at(raw_words, -1).substr(1, 4)).cast("int"),
        size(raw_words),
        size(candidate_words),
        (col("source") == "pages").cast("int"),
    )
    return with_columns_computed_once(pairs, normalized_names).select(
        *pairs.columns, features
    )


def score_pairs(pairs: DataFrame, model_path: str) -> DataFrame:
    """Add a match ``probability`` to new name pairs using the model saved by ``name_match_model``."""
    model = RandomForestClassificationModel.load(model_path)
    return _score_examples(with_pair_features(pairs), model).select(
        *pairs.columns, "probability"
    )


def _score_examples(
    examples: DataFrame, model: RandomForestClassificationModel
) -> DataFrame:
    return model.transform(examples).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def name_match_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on pairs manually labelled before ``cutoff``, then score all later pairs and all unlabelled pairs.

    The model is saved as ``name_matcher`` in the ``target`` directory. If the training data lacks
    either class, no model is trained or saved and every probability is 0.5.
    """
    is_training = col("same_player").isNotNull() & (
        col("reviewed_at") < lit(cutoff).cast("timestamp")
    )
    examples, label_counts = checkpoint_and_measure(
        with_pair_features(read_table(spark, data_dir, "name_reviews")),
        same=count_if(is_training & col("same_player")),
        different=count_if(is_training & ~col("same_player")),
    )
    if label_counts["same"] and label_counts["different"]:
        label = (
            col("same_player")
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "binary"}})
        )
        classifier = RandomForestClassifier(
            numTrees=50, maxDepth=7, minInstancesPerNode=2, seed=SEED
        )
        model = classifier.fit(examples.filter(is_training).select("features", label))
        model.write().overwrite().save(
            f"{target or new_folder(spark, 'models')}/{MODEL_NAME}"
        )
        scored = _score_examples(examples.filter(~is_training), model)
    else:
        scored = examples.filter(~is_training).withColumn("probability", lit(0.5))
    return scored.selectExpr(
        "review_id",
        "raw_name",
        "candidate_name",
        "same_player",
        "probability",
        "probability >= 0.5 AS predicted",
    )
