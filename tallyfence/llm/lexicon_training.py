"""Learn a weighted lexicon and its exception phrases from labelled documents.

Spark counts the words, stems and phrases in a bounded sample of the labelled documents. Only the
top candidates and their sparse match counts are collected to the driver to fit a small logistic
regression.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    flatten,
    left,
    lit,
    log,
    split,
    transform,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyfence.llm import documents
from tallyfence.llm.lexicon import (
    TermMatch,
    Lexicon,
    Matcher,
    count_words,
    normalize_text,
)
from tallyfence.storage.scratch import store

MAX_EXAMPLES_PER_CLASS = 5_000
MAX_TERMS = 2_000

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MAX_TERM_CHARS = 40

# Minimum lift (toxic-to-clean frequency ratio) and log-likelihood score for a candidate term.
_MIN_LIFT, _MIN_MERIT = 3, 12
_MIN_EXCEPTION_DOCUMENTS = 3

# Assumed fraction of labels that are incorrect or cannot be explained by any term.
_LABEL_NOISE = 0.05
_SPARSITY, _SHRINKAGE = 0.01, 0.002
_SWEEPS, _SWEEPS_PER_ADMISSION = 120, 10
_MAX_STEP = 1.0
_MAX_BIAS = -1.0


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Fit a lexicon to the documents whose ``doc_id`` has ``toxic`` 1 or 0 in ``labels``.

    Samples up to ``max_examples_per_class`` labels per class by id hash, and considers up to
    ``max_terms`` terms and ``max_terms`` exceptions. Features are derived from the text only.

    Labels that are null or have no matching document are ignored, and only one text is used per
    duplicate id. Duplicate texts count once and are labelled toxic if any copy is. If either class
    has no examples, the lexicon is empty and classifies nothing as toxic.
    """
    examples = _sample_examples(docs, labels, max_examples_per_class)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return Lexicon({})
    candidates = Lexicon(
        dict.fromkeys(
            _select_candidate_terms(
                examples, class_counts[1], class_counts[0], max_terms
            ),
            1.0,
        )
    )
    candidates = replace(
        candidates, exceptions=_find_exceptions(examples, candidates, max_terms)
    )

    features = _extract_from_matches(
        candidates,
        _extract_features,
        pa.struct({"term": pa.string(), "x": pa.float64()}),
    )
    weights, bias = _fit_logistic_regression(
        examples.select("toxic", features.alias("evidence")).toArrow()
    )
    matcher = Matcher(Lexicon(weights))
    exceptions = tuple(
        phrase
        for phrase in candidates.exceptions
        if matcher.hits(normalize_text(phrase))
    )
    return Lexicon(weights, exceptions, bias)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample distinct normalized texts (``folded``) with their ``toxic`` label."""

    @arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        return pa.array([normalize_text(text.as_py()) for text in texts], texts.type)

    def sample_class(label: int) -> DataFrame:
        ids = (
            labels.where(col("toxic").cast("int") == label).select("doc_id").distinct()
        )
        sampled_ids = ids.orderBy(xxhash64("doc_id")).limit(max_per_class)
        return sampled_ids.withColumn("toxic", lit(label))

    labelled = documents.select_texts(docs).join(
        broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    )
    deduped = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    by_text = deduped.select(normalize_udf("text").alias("folded"), "toxic").groupBy(
        "folded"
    )
    return store(by_text.agg(F.max("toxic").alias("toxic")))


def _select_candidate_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Select the words and stems most strongly associated with toxic documents.

    A word is counted once per document, and a stem once per distinct word it prefixes in that
    document. A stem is kept only if its count exceeds that of each longer form, since it would
    otherwise be less specific without adding coverage.
    """

    def expand_terms(word: Column) -> Column:
        lengths = F.filter(lit(list(_STEM_LENGTHS)), lambda n: n <= F.length(word))
        stems = transform(lengths, lambda n: concat(left(word, n), lit("*")))
        return array_append(stems, word)

    words = array_distinct(split(trim("folded"), " "))
    counts = _count_by_class(examples, flatten(transform(words, expand_terms)))
    toxic_count = col("n_toxic")
    clean_count = col("n_clean")
    lift = toxic_count / n_toxic / ((clean_count + 0.5) / (n_clean + 0.5))
    score = toxic_count * log(lift)
    has_valid_length = F.length("phrase").between(1, _MAX_TERM_CHARS)
    candidates = counts.where(
        has_valid_length & (lift >= _MIN_LIFT) & (score >= _MIN_MERIT)
    )
    top_terms = _select_top_phrases(candidates, score, max_terms)
    redundant_stems = {
        stem
        for term, count in top_terms.items()
        for stem in (f"{term.rstrip('*')[:length]}*" for length in _STEM_LENGTHS)
        if stem != term and top_terms.get(stem) == count
    }
    return [term for term in top_terms if term not in redundant_stems]


def _find_exceptions(
    examples: DataFrame, lexicon: Lexicon, max_phrases: int
) -> list[str]:
    """Find words and bigrams around matches seen in several clean documents and no toxic ones."""
    counts = _count_by_class(
        examples, _extract_from_matches(lexicon, _extract_contexts, pa.string())
    )
    is_benign = (col("n_toxic") == 0) & (col("n_clean") >= _MIN_EXCEPTION_DOCUMENTS)
    has_valid_length = F.length("phrase") <= 2 * _MAX_TERM_CHARS
    return list(
        _select_top_phrases(
            counts.where(is_benign & has_valid_length), col("n_clean"), max_phrases
        )
    )


def _count_by_class(examples: DataFrame, phrases: Column) -> DataFrame:
    exploded = examples.select("toxic", explode(phrases).alias("phrase"))
    return exploded.groupBy("phrase").agg(
        F.sum("toxic").alias("n_toxic"), F.sum(1 - col("toxic")).alias("n_clean")
    )


def _select_top_phrases(counts: DataFrame, score: Column, limit: int) -> dict[str, int]:
    rows = counts.orderBy(score.desc(), "phrase").limit(limit).collect()
    return {row.phrase: row.n_toxic for row in rows}


def _extract_from_matches(
    lexicon: Lexicon, extractor: Callable, element_type: pa.DataType
) -> Column:
    """Apply ``extractor`` to each normalized text and its matches, returning an array column."""

    @arrow_udf(from_arrow_type(pa.list_(element_type)))
    def extract_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for texts in batches:
            results = [
                extractor(text, matcher.hits(text), lexicon)
                for text in texts.to_pylist()
            ]
            yield pa.array(results, pa.list_(element_type))

    return extract_udf("folded")


def _extract_contexts(
    folded: str, hits: list[TermMatch], lexicon: Lexicon
) -> list[str]:
    phrases = set()
    for hit in hits:
        end = folded.index(" ", hit.end)
        prev_start = folded.rfind(" ", 0, hit.start - 1) + 1
        next_end = folded.find(" ", end + 1)
        phrases |= {
            folded[hit.start : end],
            folded[prev_start:end].strip(),
            folded[hit.start : next_end],
        }
    return list(phrases)


def _extract_features(
    folded: str, hits: list[TermMatch], lexicon: Lexicon
) -> list[tuple[str, float]]:
    factor = lexicon.length_factor(count_words(folded))
    return [(term, n * factor) for term, n in Counter(hit.term for hit in hits).items()]


def _fit_logistic_regression(examples: pa.Table) -> tuple[dict[str, float], float]:
    """Fit an elastic net logistic regression with non-negative weights by coordinate descent.

    Words that merely co-occur with abusive terms add no signal and get zero weight. Labels are
    softened according to ``_LABEL_NOISE``, so a single outlier cannot dominate a term's weight.
    """
    labels = examples["toxic"].to_numpy()
    row_features = examples["evidence"].combine_chunks()
    entries = pa.Table.from_struct_array(row_features.flatten())
    entries = entries.append_column("row", pc.list_parent_indices(row_features))
    columns = entries.group_by("term", use_threads=False).aggregate(
        [("row", "list"), ("x", "list")]
    )
    features = {
        column["term"]: (np.array(column["row_list"]), np.array(column["x_list"]))
        for column in columns.to_pylist()
    }
    weights = dict.fromkeys(
        sorted(features, key=lambda term: (-len(features[term][0]), term)), 0.0
    )
    bias, margins = Lexicon.bias, np.zeros(len(labels))
    clean_odds = np.where(labels == 1, _LABEL_NOISE, 1 / _LABEL_NOISE)

    def newton_step(
        rows: np.ndarray | slice, x: np.ndarray | float, penalty_gradient: float
    ) -> float:
        prob = (1 + np.tanh((bias + margins[rows]) / 2)) / 2
        posterior = prob / (prob + clean_odds[rows] * (1 - prob))
        gradient = np.sum((prob - posterior) * x) + penalty_gradient
        hessian = np.sum(prob * (1 - prob) * x * x) + _SHRINKAGE
        return float(min(max(-gradient / hessian, -_MAX_STEP), _MAX_STEP))

    for sweep in range(_SWEEPS):
        for term, weight in weights.items():
            if not weight and sweep % _SWEEPS_PER_ADMISSION:
                continue
            rows, x = features[term]
            weights[term] = max(
                weight + newton_step(rows, x, _SPARSITY + _SHRINKAGE * weight), 0.0
            )
            margins[rows] += (weights[term] - weight) * x
        bias = min(bias + newton_step(slice(None), 1.0, 0.0), _MAX_BIAS)
    return {
        term: round(weight, 6) for term, weight in weights.items() if weight
    }, round(bias, 6)
