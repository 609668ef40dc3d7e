"""Licence detection with a trained paragraph classifier, using only DataFrame functions and no shuffle.

A multinomial logistic regression on word unigrams and bigrams assigns each paragraph a licence family or ``UNKNOWN``.
The families are trained on public licence text, and the unknown class on hard negatives and a bounded sample of the
corpus. The temperature and the unknown class's bias are calibrated on held-out examples. A prediction is confirmed
only if the paragraph also contains most of the bigrams of one of that family's templates.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    flatten,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from wardlake.llm.corpus import doc_id, text_or_empty
from wardlake.llm.expressions import let_bind, nested_literal, map_adjacent_pairs
from wardlake.llm.learning import (
    SampleLimit,
    calibration_loss,
    fit_temperature,
    collect_training_sample,
)
from wardlake.llm.licence_templates import HARD_NEGATIVES, FAMILIES
from wardlake.runtime import persisted, create_literal_df

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *FAMILIES)
MIN_PROBABILITY = 0.2
MIN_SIMILARITY = 0.8

# A paragraph ends at a blank line, or at a line break unless the sentence appears to continue on the next line.
_PARAGRAPH_BREAK = r"\n(?:(?<![\p{L},]\r?\n)|[ \t\r]*+\n)"
_EXAMPLES_PER_FAMILY = 160
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier with per-class ``weights`` by n-gram hash, ``biases`` and hashed-bigram ``templates``."""

    weights: Mapping[int, Sequence[float]]
    biases: Sequence[float]
    templates: Sequence[Sequence[Sequence[int]]]
    temperature: float = 1.0

    def logits(self, ngrams: Column) -> Column:
        # Spark map lookups are linear scans, so bucket the weights by hash into an array of small maps.
        buckets = [{} for _ in range(len(self.weights) + 1)]
        for ngram, weights in self.weights.items():
            buckets[ngram % len(buckets)][ngram] = weights
        table = nested_literal(buckets, "array<map<string, array<double>>>").cast(
            "array<map<bigint, array<double>>>"
        )

        def get_weights(ngram: Column) -> Column:
            return get(table, pmod(ngram, lit(len(buckets))).cast("int"))[ngram]

        features = array_distinct(
            F.filter(ngrams, lambda ngram: get_weights(ngram).isNotNull())
        )
        biases = nested_literal(list(self.biases), "array<double>")
        return aggregate(
            features,
            biases,
            lambda acc, ngram: zip_with(acc, get_weights(ngram), lambda a, b: a + b),
        )

    def similarity(self, ngrams: Column, family: Column) -> Column:
        """Return the highest fraction of a template's bigrams found in the paragraph, over the family's templates."""
        templates = nested_literal(self.templates, "array<array<array<bigint>>>")[
            family
        ]
        return array_max(
            transform(
                templates, lambda tmpl: size(array_intersect(ngrams, tmpl)) / size(tmpl)
            )
        )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}0-9]+"), 0)


def _hash_bigrams(words: Column) -> Column:
    return map_adjacent_pairs(words, lambda first, second: xxhash64(first, second))


def _hash_ngrams(text: Column) -> Column:
    return let_bind(
        _words(text),
        lambda words: concat(
            transform(words, lambda w: xxhash64(w)), _hash_bigrams(words)
        ),
    )


def _softmax(logits: Column, temperature: float) -> Column:
    def rescale(
        values: Column,
        agg: Callable[[Column], Column],
        scale: Callable[[Column, Column], Column],
    ) -> Column:
        return let_bind(
            values,
            lambda arr: let_bind(
                agg(arr), lambda stat: transform(arr, lambda x: scale(x, stat))
            ),
        )

    exp_logits = rescale(
        logits,
        array_max,
        lambda logit, max_logit: exp((logit - max_logit) / temperature),
    )
    return rescale(
        exp_logits,
        lambda arr: aggregate(arr, lit(0.0), lambda a, b: a + b),
        lambda x, total: x / total,
    )


def train_licence_model(
    documents: DataFrame,
    limit: SampleLimit = SampleLimit(400, 2 << 20),
    max_paragraphs: int | None = None,
) -> LicenceModel:
    """Fit and calibrate the classifier. ``limit`` caps the documents sampled for negative examples.

    All their paragraphs are used unless capped by ``max_paragraphs``. 20% of the examples are held out to calibrate
    the temperature and the unknown class's bias, so both are estimated from the sample, not the whole corpus.
    """
    spark = documents.sparkSession
    templates = [
        (CLASSES.index(name), text)
        for name, family in FAMILIES.items()
        for text in family.templates
    ]
    bigrams = array_distinct(let_bind(_words(col("text")), _hash_bigrams))
    hashed = (
        create_literal_df(spark, templates, "label int, text string")
        .select("label", bigrams)
        .collect()
    )
    model = LicenceModel(
        {},
        [],
        [[tmpl for label, tmpl in hashed if label == i] for i in range(len(CLASSES))],
    )

    examples = list(
        _examples(_sample_negative_paragraphs(documents, model, limit, max_paragraphs))
    )
    df = create_literal_df(
        spark, examples, "label int, text string, set_aside boolean"
    ).coalesce(1)
    df = df.withColumn("ngrams", _hash_ngrams(col("text")))
    model = _fit_classifier(model, df.where("NOT set_aside"))
    labels, logits = map(
        np.array,
        zip(*df.where("set_aside").select("label", model.logits(df.ngrams)).collect()),
    )
    bias_shifts = [np.eye(len(CLASSES))[0] * shift for shift in np.linspace(-3, 3, 13)]
    candidates = [
        (shift, fit_temperature(logits + shift, labels)) for shift in bias_shifts
    ]
    shift, temperature = min(
        candidates,
        key=lambda params: calibration_loss((logits + params[0]) / params[1], labels),
    )
    return replace(
        model, biases=(model.biases + shift).tolist(), temperature=temperature
    )


def _sample_negative_paragraphs(
    documents: DataFrame,
    model: LicenceModel,
    limit: SampleLimit,
    max_paragraphs: int | None,
) -> list[str]:
    """Sample corpus paragraphs that do not match any licence template."""
    sample = collect_training_sample(
        documents, documents.select("doc_id", lit(0).alias("label")), limit
    )
    texts = create_literal_df(documents.sparkSession, sample, "text string, label int")
    families = sequence(lit(1), lit(len(FAMILIES)))
    matches_template = let_bind(
        _hash_ngrams(col("text")),
        lambda ngrams: exists(
            families, lambda family: model.similarity(ngrams, family) >= MIN_SIMILARITY
        ),
    )
    paragraphs = texts.select(explode(split("text", _PARAGRAPH_BREAK)).alias("text"))
    candidates = (
        paragraphs
        if max_paragraphs is None
        else paragraphs.orderBy(xxhash64("text")).limit(max_paragraphs)
    )
    return sorted(row.text for row in candidates.where(~matches_template).collect())


def _examples(background: list[str]) -> Iterator[tuple[int, str, bool]]:
    """Yield (label, text, held-out flag). Statements are augmented by truncation and by adding background text."""
    rng = random.Random(0)
    contexts = [*background, ""]
    for label, statements in enumerate(
        [HARD_NEGATIVES, *(family.statements for family in FAMILIES.values())]
    ):
        yield from ((label, statement, False) for statement in statements)
        for i in range(_EXAMPLES_PER_FAMILY):
            words = statements[i % len(statements)].split()
            truncated = " ".join(words[rng.randint(0, len(words) // 6) :])
            parts = rng.choice(contexts), truncated
            yield label, " ".join(
                rng.sample(parts, 2)
            ), rng.random() < _CALIBRATION_FRACTION
    yield from ((0, text, rng.random() < _CALIBRATION_FRACTION) for text in contexts)


def _fit_classifier(model: LicenceModel, examples: DataFrame) -> LicenceModel:
    """Fit the classifier. Only n-grams from statements and hard negatives are features, so the model size is fixed."""
    texts = [
        (text,)
        for text in (
            *HARD_NEGATIVES,
            *(text for family in FAMILIES.values() for text in family.statements),
        )
    ]
    statements = (
        create_literal_df(examples.sparkSession, texts, "text string")
        .select(_hash_ngrams(col("text")))
        .collect()
    )
    features = sorted({ngram for (ngrams,) in statements for ngram in ngrams})
    vectoriser = CountVectorizerModel.from_vocabulary(
        list(map(str, features)), "names", "features", binary=True
    )
    vectors = vectoriser.transform(
        examples.withColumn("names", col("ngrams").cast("array<string>"))
    )
    with persisted(vectors.select("label", "features")) as training_set:
        lr_model = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=30
        ).fit(training_set)
    weights = dict(
        zip(features, lr_model.coefficientMatrix.toArray().T.round(3).tolist())
    )
    return replace(
        model, weights=weights, biases=lr_model.interceptVector.toArray().tolist()
    )


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the ``licence``, all ``families`` and the supporting ``findings`` for every row, including duplicates.

    A finding has a zero-based ``paragraph`` index, a ``family``, its ``probability``, the template ``similarity``
    and a ``confirmed`` flag based on that similarity. ``licence`` is the most probable confirmed family, with ties
    going to the earliest paragraph. If none is confirmed, as for null and empty texts, it is ``UNKNOWN`` and
    ``probability`` is null. Long texts are not truncated. Null ids are kept, other columns are ignored, and empty
    input produces empty output.
    """
    class_names = nested_literal(CLASSES, "array<string>")

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def get_findings(ngrams: Column, probs: Column) -> Column:
            def build_finding(family: Column, similarity: Column) -> Column:
                return struct(
                    index.alias("paragraph"),
                    class_names[family].alias("family"),
                    probs[family].alias("probability"),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                )

            threshold = greatest(probs[CLASSES.index(UNKNOWN)], lit(min_probability))
            candidates = F.filter(
                sequence(lit(1), lit(len(FAMILIES))),
                lambda family: probs[family] >= threshold,
            )
            return transform(
                candidates,
                lambda i: let_bind(
                    model.similarity(ngrams, i), lambda s: build_finding(i, s)
                ),
            )

        return let_bind(
            _hash_ngrams(paragraph),
            lambda ngrams: let_bind(
                _softmax(model.logits(ngrams), model.temperature),
                lambda p: get_findings(ngrams, p),
            ),
        )

    findings = flatten(
        transform(split(text_or_empty(), _PARAGRAPH_BREAK), classify_paragraph)
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    best_finding = array_max(
        transform(
            confirmed,
            lambda x: struct(
                x.probability.alias("probability"),
                -x.paragraph,
                x.family.alias("family"),
            ),
        )
    )
    return documents.select(doc_id(), findings.alias("findings")).select(
        "doc_id",
        coalesce(best_finding.family, lit(UNKNOWN)).alias("licence"),
        best_finding.probability.alias("probability"),
        array_sort(array_distinct(confirmed.family)).alias("families"),
        "findings",
    )
