"""License notice detection with a trained paragraph classifier, using only Spark SQL functions.

A multinomial logistic regression over binary unigram and bigram features assigns each paragraph a
license family or the class `unknown`. Binary features are not diluted by paragraph length, so
notices embedded in other text are detected too. Each family that scores above `unknown` is then
matched against its templates. To be confirmed, the license must be named in the paragraph, and not
just as part of a longer license name or in a negated clause.
"""

import json
import re
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.corpus import (
    document_key,
    draw,
    checkpoint_stage,
    sanitize_text,
    with_struct_fields,
)
from tastemill.llm.license_notices import (
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    PROPRIETARY_LABEL,
    SPELLING_VARIANTS,
)
from tastemill.plans.tasks import run_concurrently

UNKNOWN = "unknown"

# Split at blank lines and after lines that end a sentence, so hard-wrapped lines stay together.
_PARAGRAPH_BREAK_PATTERN = r"\n(?<=[.!?\n]\r?\n)"
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|rights|rechte|droits|derechos|permission|redistrib|domain"
)
_WORD_SEPARATOR_PATTERN = "[^a-z0-9à-ÿ]+"
# Matches a clause stating that a license does not apply.
_NEGATION_PATTERN = r"(?:\bnot|n['’]t|\bnever|\bno longer)\s+(?:\w+\s+){0,2}(?:under|by)\b(?:[^.,;]|\.\d)*+"
# Matches the words between names in a multi-license notice, e.g. "the Apache License, Version 2.0 or MIT".
_MULTI_LICENSE_PATTERN = (
    r" (?:(?:license|version|clause|only|[0-9]+) )*+(?:or|and) (?:the )?"
)
# A license grant overrides a proprietary notice up to this many paragraphs away.
_HEADER_PARAGRAPHS = 2
_VARIANTS_PER_TEMPLATE = 16
_TABLE_BUCKETS = 256


@dataclass(frozen=True)
class LicenseClassifier:
    """Linear classifier with one weight per class and template n-gram. Class 0 is `unknown`."""

    notices: Mapping[str, Sequence[str]]
    weights: Mapping[str, Sequence[float]]
    biases: Sequence[float]
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        notices: Mapping[str, Sequence[str]] = NOTICE_TEMPLATES,
        hard_negatives: Sequence[str] = HARD_NEGATIVES,
        sample_paragraphs: int = 1000,
        seed: int = 1,
    ) -> "LicenseClassifier":
        """Train on each family's `notices`, with `hard_negatives` and `docs` text as negatives.

        Each template is augmented into a fixed number of examples, some with words dropped and some
        combined with background text. The background is a sample of at most `sample_paragraphs`
        paragraphs without license keywords. A second model is trained with a fifth of the templates
        and background held out, and its holdout predictions are used to calibrate the temperature
        and the bias of the `unknown` class.
        """
        templates_by_class = [hard_negatives, *notices.values()]
        vocabulary = sorted(
            {
                g
                for texts in templates_by_class
                for text in texts
                for g in _extract_ngrams(text)
            }
        )
        background = _sample_paragraphs(docs, sample_paragraphs, seed)
        examples = _build_training_examples(
            background, templates_by_class, sample_paragraphs, seed
        )
        ngrams = _ngrams_in_vocabulary(F.col("text"), vocabulary).alias("grams")
        examples = examples.select("label", "spare", ngrams)
        examples = checkpoint_stage(
            examples.repartition(1).sortWithinPartitions(*examples.columns)
        )

        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features"
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(templates_by_class)}
        }

        def train(df: DataFrame) -> LicenseClassifier:
            lr_model = LogisticRegression(
                family="multinomial", regParam=1e-4, standardization=False, maxIter=40
            ).fit(vectorizer.transform(df).withMetadata("label", label_metadata))
            weights = dict(
                zip(
                    vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist()
                )
            )
            return cls(
                notices, weights, lr_model.interceptVector.toArray().round(4).tolist()
            )

        jobs = (partial(train, df) for df in (examples, examples.filter("NOT spare")))
        model, calibration_model = run_concurrently(docs.sparkSession, *jobs)
        sharpness, bias_shift = calibration_model._calibration(examples.filter("spare"))
        biases = [model.biases[0] + bias_shift, *model.biases[1:]]
        return replace(model, biases=biases, sharpness=sharpness)

    def scan(self, docs: DataFrame, min_likeness: float = 0.7) -> DataFrame:
        """Return `docs` with the `notices` in each full text and its sorted, confirmed `licenses`.

        A paragraph whose top class is not `unknown` yields a notice for that family, plus one for
        every other family confirmed in it. Each notice holds the zero-based `paragraph` index, the
        `text`, the `family` and its `probability`, and the family's best-matching `template`.
        `likeness` is the fraction of that template's bigrams found in the paragraph. A notice is
        `confirmed` if `likeness` is at least `min_likeness` and the template's license is named. A
        proprietary notice near a license grant is not confirmed.

        Ties resolve to `unknown`, then to the earlier family. Null or blank texts get empty arrays.
        Each input row, including duplicates, yields one output row without a shuffle, and empty
        input is supported. Existing columns with the output names are overwritten.
        """

        def score_paragraph(text: Column, index: Column) -> Column:
            def to_struct(ngrams: Column) -> Column:
                model_fields = ngrams.alias("grams"), self._logits(ngrams).alias(
                    "logits"
                )
                return F.struct(
                    index.alias("number"), text.alias("text"), *model_fields
                )

            return _let(_ngrams_in_vocabulary(text, self.weights), to_struct)

        def summarize(notices: Column) -> Column:
            families = F.filter(notices, lambda notice: notice.confirmed).family
            licenses = F.sort_array(F.array_distinct(families))
            return F.struct(licenses.alias("licenses"), notices.alias("notices"))

        paragraphs = F.transform(
            F.split(sanitize_text(), _PARAGRAPH_BREAK_PATTERN), score_paragraph
        )
        candidates = F.filter(paragraphs, lambda p: F.array_max(p.logits) > p.logits[0])
        notices = F.transform(
            candidates, lambda paragraph: self._notices(paragraph, min_likeness)
        )
        return with_struct_fields(
            docs,
            _let(
                _let(F.flatten(notices), _unconfirm_proprietary_in_headers), summarize
            ),
        )

    def _logits(self, ngrams: Column) -> Column:
        """Compute class logits. Spark map lookups are O(n), so weights are hashed into small maps."""
        buckets = [{} for _ in range(_TABLE_BUCKETS)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % _TABLE_BUCKETS][ngram] = weights
        weight_table = _nested_literal(buckets, "array<map<string, array<double>>>")

        def add_weights(acc: Column, ngram: Column) -> Column:
            bucket = (F.crc32(ngram.cast("binary")) % _TABLE_BUCKETS).cast("int")
            return F.zip_with(
                acc, weight_table[bucket][ngram], lambda total, weight: total + weight
            )

        return F.aggregate(
            ngrams, _nested_literal(self.biases, "array<double>"), add_weights
        )

    def _notices(self, paragraph: Column, min_likeness: float) -> Column:
        logits = paragraph.logits
        top_label = F.array_position(logits, F.array_max(logits)) - 1
        families = F.lit([UNKNOWN, *self.notices])
        labels = F.filter(
            F.lit([*range(1, len(self.biases))]), lambda n: logits[n] > logits[0]
        )
        templates = [
            list(map(_parse_template, texts)) for texts in self.notices.values()
        ]
        titles = {template["title"] for family in templates for template in family} - {
            ""
        }
        title_pattern = rf"\b(?:{'|'.join(sorted(titles, reverse=True))})\b"
        fields = "text: string, title: string, pairs: array<string>"
        templates = _nested_literal(templates, f"array<array<struct<{fields}>>>")

        def extract_features(words: Column) -> Column:
            """Extract license names and n-grams, also treating later licenses in a list as first."""
            names = F.array_append(
                F.regexp_extract_all(words, F.lit(title_pattern), 0), ""
            )
            collapsed = F.regexp_replace(
                words, f"{title_pattern}{_MULTI_LICENSE_PATTERN}(?={title_pattern})", ""
            )
            ngrams = F.concat(
                paragraph.grams, _ngrams_in_vocabulary(collapsed, self.weights)
            )
            return F.struct(names.alias("named"), ngrams.alias("grams"))

        def build_notice(features: Column, label: Column) -> Column:
            def score_template(template: Column) -> Column:
                n_shared = F.size(F.array_intersect(template.pairs, features.grams))
                return F.struct(
                    F.array_contains(features.named, template.title).alias("is_named"),
                    (n_shared / F.greatest(F.size(template.pairs), F.lit(1))).alias(
                        "likeness"
                    ),
                    n_shared,
                    template.text.alias("text"),
                )

            def to_struct(best_match: Column) -> Column:
                return F.struct(
                    paragraph.number.alias("paragraph"),
                    paragraph.text.alias("text"),
                    families[label].alias("family"),
                    _softmax_probability(logits, label, F.lit(self.sharpness)).alias(
                        "probability"
                    ),
                    best_match.text.alias("template"),
                    best_match.likeness.alias("likeness"),
                    (best_match.is_named & (best_match.likeness >= min_likeness)).alias(
                        "confirmed"
                    ),
                )

            return _let(
                F.array_max(F.transform(templates[label - 1], score_template)),
                to_struct,
            )

        without_negations = F.regexp_replace(
            _normalize_spelling(paragraph.text), _NEGATION_PATTERN, " "
        )
        features = _let(
            F.regexp_replace(without_negations, _WORD_SEPARATOR_PATTERN, " "),
            extract_features,
        )
        notices = _let(
            features,
            lambda f: F.transform(labels, lambda label: build_notice(f, label)),
        )
        return F.filter(
            notices, lambda n: n.confirmed | (n.family == families[top_label])
        )

    def _calibration(self, examples: DataFrame) -> tuple[float, float]:
        """Grid-search the inverse temperature and `unknown` bias shift that minimize log loss."""
        grid = product(
            (0.5, 0.7, 1.0, 1.4, 2.0), (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
        )
        params = [{"sharpness": sharpness, "shift": shift} for sharpness, shift in grid]
        params = _nested_literal(
            params, "array<struct<sharpness: double, shift: double>>"
        )
        scored = examples.select("label", self._logits(F.col("grams")).alias("logits"))
        scored = scored.select("*", F.inline(params))
        shifted = F.transform(
            "logits", lambda z, i: z + F.col("shift") * (i == 0).cast("int")
        )
        loss = -F.avg(
            F.log(
                _softmax_probability(
                    F.col("logits"), F.col("label"), F.col("sharpness")
                )
            )
        )
        losses = scored.withColumn("logits", shifted).groupBy("sharpness", "shift")
        losses = losses.agg(F.round(loss, 9).alias("loss"))
        return (losses.orderBy("loss", "sharpness", "shift").first() or (1.0, 0.0))[:2]


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, which Catalyst parses once at planning time."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _softmax_probability(logits: Column, label: Column, sharpness: Column) -> Column:
    odds = F.transform(logits, lambda logit: F.exp(sharpness * (logit - logits[label])))
    return 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)


def _unconfirm_proprietary_in_headers(notices: Column) -> Column:
    """Mark proprietary notices as unconfirmed when they are part of a license header."""

    def update_confirmed(notice: Column) -> Column:
        def is_nearby_grant(other: Column) -> Column:
            is_near = F.abs(other.paragraph - notice.paragraph) <= _HEADER_PARAGRAPHS
            return other.confirmed & (other.family != PROPRIETARY_LABEL) & is_near

        is_overridden = (notice.family == PROPRIETARY_LABEL) & F.exists(
            notices, is_nearby_grant
        )
        return notice.withField("confirmed", notice.confirmed & ~is_overridden)

    return F.transform(notices, update_confirmed)


def _normalize_spelling(text: Column) -> Column:
    text = F.lower(text)
    for spelling, pattern in SPELLING_VARIANTS.items():
        text = F.regexp_replace(text, pattern, spelling)
    return text


def _tokenize(wording: str) -> list[str]:
    wording = wording.lower()
    for spelling, pattern in SPELLING_VARIANTS.items():
        wording = re.sub(pattern, spelling, wording)
    return re.sub(_WORD_SEPARATOR_PATTERN, " ", wording).split()


def _parse_template(wording: str) -> dict:
    name = " ".join(_tokenize(wording.partition("{")[2].partition("}")[0]))
    bigrams = [ngram for ngram in _extract_ngrams(wording) if " " in ngram]
    return {"text": re.sub("[{}]", "", wording), "title": name, "pairs": bigrams}


def _extract_ngrams(wording: str) -> list[str]:
    words = _tokenize(wording)
    return list(dict.fromkeys([*words, *map(" ".join, pairwise(words))]))


def _ngrams_in_vocabulary(text: Column, vocabulary: Iterable[str]) -> Column:
    """Return the distinct unigrams and bigrams of `text` that are in the vocabulary."""
    unigrams, bigrams = (
        [g for g in vocabulary if (" " in g) == is_bigram]
        for is_bigram in (False, True)
    )
    words = F.split(_normalize_spelling(text), _WORD_SEPARATOR_PATTERN)

    def build_ngrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        pairs = F.zip_with(tokens, next_tokens, lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_union(
            F.array_compact(tokens), F.filter(pairs, lambda g: g.isin(bigrams))
        )

    return _let(
        F.transform(words, lambda word: F.when(word.isin(unigrams), word)), build_ngrams
    )


def _sample_paragraphs(docs: DataFrame, n_slots: int, seed: int) -> DataFrame:
    """Return `slot, prose` rows with at most one randomly sampled paragraph per slot."""
    rate = 3 * n_slots / max(docs.count(), 1)
    sampled = docs.filter(draw(seed, document_key()) < rate)
    paragraphs = sampled.select(
        F.explode(F.split(sanitize_text(), _PARAGRAPH_BREAK_PATTERN)).alias("prose")
    )
    paragraphs = paragraphs.filter(~F.col("prose").rlike(_LICENSE_KEYWORD_PATTERN))
    by_slot = paragraphs.groupBy(
        F.pmod(F.xxhash64("prose"), F.lit(n_slots)).alias("slot")
    )
    return by_slot.agg(F.min_by("prose", draw(seed, "prose")).alias("prose"))


def _build_training_examples(
    background: DataFrame,
    templates_by_class: Sequence[Sequence[str]],
    n_slots: int,
    seed: int,
) -> DataFrame:
    """Return `label, spare, text` rows: augmented templates, plus background text as `unknown`."""
    rows = [
        {"label": n, "wording": text}
        for n, texts in enumerate(templates_by_class)
        for text in texts
    ]
    variant = F.col("variant")
    variants = (
        background.sparkSession.range(1)
        .select(
            F.inline(
                _nested_literal(rows, "array<struct<label: int, wording: string>>")
            )
        )
        .withColumn(
            "variant",
            F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS_PER_TEMPLATE - 1))),
        )
        .withColumn("slot", F.floor(draw(seed, "wording", variant) * n_slots))
    )
    words = F.split("wording", " ")
    retained_words = F.filter(
        words, lambda _, i: (variant < 10) | (draw(seed, "wording", variant, i) > 0.1)
    )
    # "All rights reserved" before a license grant does not make a work proprietary.
    preamble = F.when((variant % 8 == 5) & (F.col("label") > 0), "All rights reserved.")
    text = F.concat_ws(
        " ", preamble, retained_words, F.when(variant % 3 > 0, F.col("prose"))
    )
    background = checkpoint_stage(background)
    is_holdout = draw(seed, "wording") < 0.2
    augmented = variants.join(background, "slot", "left").select(
        "label", is_holdout, text
    )
    negatives = background.select(F.lit(0), F.col("slot") % 5 == 0, "prose")
    return augmented.union(negatives).toDF("label", "spare", "text")
