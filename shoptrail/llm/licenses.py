"""Licence detection: classify paragraphs by logistic regression on word n-grams, then confirm against templates.

The corpus is read once, using only DataFrame functions. The model is embedded in the query plan: its vocabulary
comes from the built-in notices, so it has a fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    arrays_overlap,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.functions.constants import array_literal, create_constant_df
from shoptrail.llm.identity import to_keyed_rows, text_key
from shoptrail.llm.license_model import (
    CLASSES,
    NO_LICENSE,
    UNKNOWN,
    fit_classifier,
    templates,
    training_examples,
)
from shoptrail.llm.license_texts import FUNCTION_WORDS
from shoptrail.llm.regression import LinearClassifier
from shoptrail.operators.joins import lookup_join
from shoptrail.scratch import materialize

# Maximum number of corpus paragraphs sampled as negative training examples.
BACKGROUND_PARAGRAPHS = 1000

# A paragraph ends at a line feed after a full sentence or before a blank line, so wrapped notices are not split.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r#*/]*+\n))"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]++"

# A paragraph containing one of these words may be a notice, so it is excluded from the negative examples.
_CUE_WORDS = "license licence licensed licenses copyright"


def scan_licenses(
    docs: DataFrame,
    min_probability: float = 0.5,
    min_template_share: float = 0.75,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> DataFrame:
    """Add ``license`` and ``notices`` columns, with notices sorted confirmed first, then by descending probability.

    Each notice has a zero-based ``paragraph`` index, ``family``, calibrated ``probability`` and ``template_share``,
    its highest coverage of any template of the predicted family. The family is ``unknown`` if that is the
    predicted class, or if either score is below its threshold. ``license`` is the family of the first notice
    (ties go to the earlier paragraph), or ``none`` for a text without notices, including a null or empty one.
    Duplicate rows get the same result, and existing ``license`` and ``notices`` columns are replaced.
    """
    spark = docs.sparkSession
    examples = list(training_examples())
    references = templates()
    vocabulary, features = _featurize(
        spark, [text for _, text in (*examples, *references)] + [_CUE_WORDS]
    )
    class_templates = [
        [features[text] for label, text in references if label == name]
        for name in CLASSES
    ]
    class_templates = array_literal(class_templates, "array<array<int>>")

    paragraphs = materialize(
        _extract_ngrams(docs.select(text_key().alias("key"), "text"))
        .join(broadcast(vocabulary), "ngram")
        .groupBy(col("key").alias("text_key"), "paragraph")
        .agg(sort_array(collect_set("feature")).alias("features"))
    )
    background = (
        paragraphs.select("features")
        .where(~arrays_overlap("features", array_literal(features[_CUE_WORDS], "int")))
        .distinct()
        .orderBy(xxhash64("features"))
        .limit(background_paragraphs)
        .where(_template_coverage(flatten(class_templates)) < min_template_share)
        .collect()
    )
    classifier = fit_classifier(
        [label for label, _ in examples] + [NO_LICENSE] * len(background),
        [features[text] for _, text in examples] + [row.features for row in background],
        feature_count=1
        + max(max(feature_ids, default=0) for feature_ids in features.values()),
    )

    is_confirmed = (col("probability") >= min_probability) & (
        col("template_share") >= min_template_share
    )
    family = when(
        is_confirmed, array_literal(CLASSES, "string")[col("predicted")]
    ).otherwise(UNKNOWN)
    notice = struct(
        "paragraph", family.alias("family"), "probability", "template_share"
    )
    sortable_notice = struct(~is_confirmed, -col("probability"), notice.alias("notice"))
    notices = (
        _classify(paragraphs, classifier)
        .where(col("predicted") != CLASSES.index(NO_LICENSE))
        .withColumn(
            "template_share", _template_coverage(class_templates[col("predicted")])
        )
        .groupBy("text_key")
        .agg(sort_array(collect_list(sortable_notice))["notice"].alias("notices"))
    )
    return lookup_join(
        to_keyed_rows(docs, text_key(), "license", "notices"),
        notices,
        ["text_key"],
        "left",
    ).select(
        "row.*",
        coalesce(get("notices", 0)["family"], lit(NO_LICENSE)).alias("license"),
        coalesce("notices", array()).alias("notices"),
    )


def _extract_ngrams(texts: DataFrame) -> DataFrame:
    """Explode (``key``, ``text``) rows into the unigrams and bigrams of each ``paragraph``, hashed as ``ngram``."""
    paragraphs = split(lower("text"), _PARAGRAPH_BREAK)
    words = transform(
        paragraphs,
        lambda paragraph: array_remove(split(paragraph, _WORD_SEPARATOR), ""),
    )
    bigrams = arrays_zip("words", F.slice("words", 2, size("words")))
    return (
        texts.select("key", posexplode(words).alias("paragraph", "words"))
        .select("key", "paragraph", inline(bigrams).alias("word", "following"))
        .withColumn("second", explode(array(lit(None), "following")))
        .select(
            "key",
            "paragraph",
            "word",
            "second",
            xxhash64("word", "second").alias("ngram"),
        )
    )


def _featurize(
    spark: SparkSession, texts: Sequence[str]
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Return the (``ngram``, ``feature``) vocabulary of the built-in texts, and each text's feature ids."""
    df = create_constant_df(
        spark, [{"text": text} for text in texts], "text string"
    ).withColumn("key", col("text"))
    has_content_word = ~col("word").isin(FUNCTION_WORDS) | ~col("second").isin(
        FUNCTION_WORDS
    )
    ngrams = dict(
        _extract_ngrams(df)
        .where(has_content_word)
        .groupBy("key")
        .agg(collect_set("ngram"))
        .collect()
    )
    feature_ids = {
        ngram: feature_id
        for feature_id, ngram in enumerate(sorted(set().union(*ngrams.values())))
    }
    entries = [
        {"ngram": ngram, "feature": feature_id}
        for ngram, feature_id in feature_ids.items()
    ]
    features = {
        text: sorted(feature_ids[ngram] for ngram in ngrams[text]) for text in texts
    }
    return create_constant_df(spark, entries, "ngram long, feature int"), features


def _classify(paragraphs: DataFrame, classifier: LinearClassifier) -> DataFrame:
    """Add the ``predicted`` class index and its ``probability``."""
    weights = array_literal(classifier.weights.round(6).tolist(), "array<double>")

    def add_feature_weights(logits: Column, feature: Column) -> Column:
        return zip_with(logits, weights[feature], lambda logit, weight: logit + weight)

    def predict(logits: Column) -> Column:
        sum_exp = aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - array_max(logits))
        )
        predicted = array_position(logits, array_max(logits)).cast("int") - 1
        return array(
            struct(predicted.alias("predicted"), (1 / sum_exp).alias("probability"))
        )

    bias = array_literal(classifier.bias.tolist(), "double")
    return paragraphs.select(
        "*", inline(aggregate("features", bias, add_feature_weights, predict))
    )


def _template_coverage(candidates: Column) -> Column:
    ratios = transform(
        candidates,
        lambda ngrams: size(array_intersect(ngrams, "features")) / size(ngrams),
    )
    return coalesce(array_max(ratios), lit(0.0))
