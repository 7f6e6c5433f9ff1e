"""Licence detection with a trained paragraph classifier. Everything runs in the JVM, as DataFrame operations.

A multinomial logistic regression on sparse word unigrams and bigrams predicts the licence family of each paragraph
that contains a licence name or keyword. Its probabilities are calibrated on held-out paragraphs, using temperature
scaling and a logit offset for the unknown class. A prediction is accepted only if the paragraph also matches one of
that family's templates.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    explode_outer,
    expr,
    from_json,
    inline,
    lit,
    lower,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from forgelake.llm import license_texts
from forgelake.llm.frames import stored
from forgelake.llm.license_texts import (
    NO_LICENSE,
    SHORT_NAMES,
    UNKNOWN,
    LICENSE_KEYWORDS,
)

FAMILIES = [*license_texts.NAMES, UNKNOWN, NO_LICENSE]

# A paragraph ends at a blank line, or at a line break after a full stop or a symbol. Wrapped lines stay together.
_PARAGRAPH_BREAK = r"""(?<=[^\p{L}\p{N}\s,;:()"'-])[ \t\r]*+\n|\n[ \t\r]*+\n"""

_TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0]
_UNKNOWN_OFFSETS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


class LicenseClassifier(NamedTuple):
    """A fitted logistic regression pipeline and its calibration parameters."""

    model: PipelineModel
    temperature: float
    unknown_offset: float


def fit_license_classifier(
    spark: SparkSession, extra_examples: DataFrame | None = None
) -> LicenseClassifier:
    """Train on the built-in examples plus any ``extra_examples`` (``family``, ``paragraph``, ``held_out``)."""
    examples = _literal_table(
        spark,
        license_texts.examples(),
        "family string, paragraph string, held_out boolean",
    )
    if extra_examples is not None:
        examples = examples.unionByName(extra_examples.select(examples.columns))
    label = (array_position(lit(FAMILIES), col("family")) - 1).cast("int")
    labelled = _with_ngrams(examples).withColumn("label", label)
    stages = [
        CountVectorizer(inputCol="grams", outputCol="features", binary=True),
        LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=60
        ),
    ]
    model = Pipeline(stages=stages).fit(labelled.filter("NOT held_out"))

    calibration_grid = (
        _with_logits(labelled.filter("held_out"), model)
        .withColumn("temperature", explode(lit(_TEMPERATURES)))
        .withColumn("offset", explode(lit(_UNKNOWN_OFFSETS)))
    )
    calibrated = _with_probabilities(
        calibration_grid, col("temperature"), col("offset")
    )
    losses = calibrated.groupBy("temperature", "offset").agg(
        expr("avg(-ln(probabilities[label] + 1e-12)) AS loss")
    )
    best_params = losses.orderBy(F.round("loss", 6), "temperature", "offset").first()
    return LicenseClassifier(model, best_params["temperature"], best_params["offset"])


def classify_paragraphs(
    paragraphs: DataFrame, classifier: LicenseClassifier, min_match: float = 0.8
) -> DataFrame:
    """Return ``family``, ``probability`` and ``template_match`` for each distinct non-null ``paragraph``.

    ``template_match`` is the fraction of a template's word unigrams and bigrams found in the paragraph, maximised over
    the predicted family's templates. If it is below ``min_match``, the family is set to ``unknown``.
    """
    spark = paragraphs.sparkSession
    scored = _with_logits(
        _with_ngrams(paragraphs.select("paragraph").dropna().distinct()),
        classifier.model,
    )
    predictions = _with_probabilities(
        scored, lit(classifier.temperature), lit(classifier.unknown_offset)
    ).select(
        "paragraph",
        "grams",
        lit(FAMILIES)[
            expr("int(array_position(probabilities, array_max(probabilities))) - 1")
        ].alias("family"),
        array_max("probabilities").alias("probability"),
    )
    templates = _with_ngrams(
        _literal_table(
            spark, license_texts.templates(), "family string, paragraph string"
        )
    )
    family_templates = templates.groupBy("family").agg(
        collect_list("grams").alias("templates")
    )
    match = expr(
        "array_max(transform(templates, wording -> size(array_intersect(wording, grams)) / size(wording)))"
    )
    joined = predictions.join(broadcast(family_templates), "family", "left").withColumn(
        "template_match", match
    )
    family = when(col("template_match") < min_match, UNKNOWN).otherwise(col("family"))
    return joined.select(
        "paragraph", family.alias("family"), "probability", "template_match"
    )


def scan_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Return each row's ``doc_id``, top ``license`` with ``probability`` and ``evidence``, and all ``licenses`` found.

    ``license`` is the most probable template-confirmed family in the text, with ties going to the name that sorts last.
    It falls back to ``unknown`` if a paragraph has unrecognised licence terms, and otherwise to ``none``, including for
    null or empty text. Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    texts = docs.selectExpr(
        "doc_id",
        "text",
        "monotonically_increasing_id() AS row",
        "lower(text) AS lowered",
    )
    candidates = F.filter(
        split("text", _PARAGRAPH_BREAK),
        lambda paragraph: _has_license_keyword(paragraph, lower(paragraph)),
    )
    paragraph = explode_outer(
        when(
            _has_license_keyword(col("text"), col("lowered")),
            array_distinct(candidates),
        )
    )
    paragraphs = stored(
        texts.select("row", "doc_id", paragraph.alias("paragraph")), "cued-paragraphs"
    )

    predictions = stored(
        classify_paragraphs(paragraphs, classifier), "verdicts"
    ).filter(col("family") != NO_LICENSE)
    findings = (
        paragraphs.join(predictions, "paragraph")
        .groupBy("row")
        .agg(
            F.max(
                struct(col("family") != UNKNOWN, "probability", "family", "paragraph")
            ).alias("best"),
            sort_array(collect_set("family")).alias("licenses"),
        )
    )
    doc_keys = paragraphs.select("row", "doc_id").distinct()
    return doc_keys.join(findings, "row", "left").select(
        "doc_id",
        coalesce("best.family", lit(NO_LICENSE)).alias("license"),
        "best.probability",
        col("best.paragraph").alias("evidence"),
        coalesce("licenses", array()).alias("licenses"),
    )


def _has_license_keyword(raw_text: Column, lower_text: Column) -> Column:
    """Check for a licence keyword, or a short licence name as a whole word with an optional version suffix."""

    def has_short_name(name: str) -> Column:
        # Match "MIT" case-sensitively, because lowercase "mit" is a common German word.
        text, word = (raw_text, name.upper()) if name == "mit" else (lower_text, name)
        return text.contains(word) & text.rlike(
            rf"{word}(?<![a-zA-Z]{word})(?:v\d|(?![a-zA-Z]))"
        )

    return reduce(
        or_,
        [
            *(lower_text.contains(keyword) for keyword in LICENSE_KEYWORDS),
            *map(has_short_name, SHORT_NAMES),
        ],
    )


def _literal_table(
    spark: SparkSession, rows: list[dict[str, object]], schema: str
) -> DataFrame:
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _with_ngrams(df: DataFrame) -> DataFrame:
    words = expr(
        r"regexp_extract_all(replace(lower(paragraph), 'licence', 'license'), r'[\p{L}\p{N}]+', 0)"
    )
    bigrams = "array_compact(zip_with(words, slice(words, 2, size(words)), (one, next) -> concat(one, ' ', next)))"
    return (
        df.withColumn("words", words)
        .withColumn("grams", expr(f"array_union(words, {bigrams})"))
        .drop("words")
    )


def _with_logits(df: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array(col("rawPrediction")).alias("logits")
    )


def _with_probabilities(
    df: DataFrame, temperature: Column, unknown_offset: Column
) -> DataFrame:
    def softmax_numerator(logit: Column, index: Column) -> Column:
        offset = when(index == FAMILIES.index(UNKNOWN), unknown_offset).otherwise(0.0)
        return exp((logit - array_max("logits") + offset) / temperature)

    normalized = expr(
        "transform(weights, weight -> weight / aggregate(weights, 0D, (total, next) -> total + next))"
    )
    return df.withColumn("weights", transform("logits", softmax_numerator)).withColumn(
        "probabilities", normalized
    )
