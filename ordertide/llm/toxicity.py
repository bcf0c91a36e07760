"""A toxicity classifier trained to mitigate bias against identity terms.

In labelled data, identity terms occur mostly in abusive text, so a naive classifier learns to
flag them. Here every labelled sentence with an identity term is paired with copies that
substitute other identity terms, and the logit difference within each pair is penalised
(counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on word and stem densities. Because it is linear, a pair can be
treated as a training example: its feature difference d, added once under each label, has loss
log(2 + 2 cosh(w . d)), which is minimised when both sentences score the same. Weights are
non-negative and long texts are also scored per passage, so benign words cannot mask an insult.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Matrices, SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    udf,
    xxhash64,
)

from ordertide.llm.batches import (
    dictionary_encode_words,
    expand_ranges,
    to_list_array,
    sizes_to_offsets,
    split_text_batches,
)
from ordertide.llm.columns import let, text_or_empty
from ordertide.llm.joins import broadcast_if_small
from ordertide.sources.workspace import Materializer, scratch_tables

THRESHOLD = 0.3

# Identity terms by category. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
    ),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = range(3, 9)
_BIAS_VALUE = 3.0
_PASSAGE_WORDS = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    Training uses up to `most_examples` labelled documents, sampled by a hash of their id, and the
    `most_terms` words and stems most associated with toxicity. `pairing` is the total weight of
    the counterfactual pairs relative to the examples; 0 disables them. `ridge` is the precision
    of the prior on each weight (L2 regularisation), so its effect shrinks with more examples.
    """

    most_examples: int = 20_000
    most_terms: int = 2048
    pairing: float = 1.0
    ridge: float = 0.03
    iterations: int = 40
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class _WordIndex(NamedTuple):
    """Dictionary-encoded tokens: the `distinct` words, and each token's `index` and `row`."""

    distinct: pa.Array
    index: np.ndarray
    row: np.ndarray


def _words(texts: pa.Array) -> _WordIndex:
    """Tokenize texts into lowercase alphanumeric words."""
    chunks, chunk_ids, rows = dictionary_encode_words(pc.ascii_split_whitespace(texts))
    split_chunks = pc.split_pattern_regex(pc.utf8_lower(chunks), r"[^\pL\pM\pN]+")
    words, word_ids, parent_ids = dictionary_encode_words(split_chunks)
    sizes = np.bincount(parent_ids, minlength=len(chunks))
    positions = expand_ranges(sizes_to_offsets(sizes)[chunk_ids], sizes[chunk_ids])
    return _WordIndex(words, word_ids[positions], np.repeat(rows, sizes[chunk_ids]))


def _term_densities(
    word_index: _WordIndex, vocabulary: pa.Array | None = None, padding: int = 20
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield terms and sparse (row, term, density) entries for whole words and each stem length.

    Terms come from `vocabulary` if given, otherwise from the texts. Density is log1p of the term
    frequency per 200 words, so it is comparable across text lengths. It is smoothed by adding
    `padding` to the word count.
    """
    words, word_ids, rows = word_index
    n_words = np.bincount(rows)
    forms = [pc.binary_join_element_wise(words.cast(pa.string()), "", " ")]
    for length in _STEM_LENGTHS:
        long_enough = pc.greater_equal(pc.utf8_length(words), length)
        forms.append(
            pc.if_else(long_enough, pc.utf8_slice_codeunits(words, 0, length), None)
        )
    for form in forms:
        terms = pc.unique(form).drop_null() if vocabulary is None else vocabulary
        term_ids = pc.index_in(form, terms).fill_null(-1).to_numpy()[word_ids]
        cells, counts = np.unique(
            (rows * len(terms) + term_ids)[term_ids >= 0], return_counts=True
        )
        row, term = np.divmod(cells, max(len(terms), 1))
        yield terms, row, term, np.log1p(200 * counts / (n_words[row] + padding))


def _compute_raw_scores(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """Return each text's weighted sum of term densities, or its top passage score if higher.

    The top passage score is penalised by the log of the passage count, so that long texts are
    not flagged by chance.
    """

    def score_rows(words: _WordIndex, n_rows: int) -> np.ndarray:
        entries = _term_densities(words, terms)
        return (
            sum(
                np.bincount(row, weights[term] * x, n_rows)
                for _, row, term, x in entries
            )
            + 0.0
        )

    words = _words(texts)
    n_words = np.bincount(words.row, minlength=len(texts))
    n_passages = np.maximum(n_words // _PASSAGE_WORDS, 1)
    offsets = sizes_to_offsets(n_passages)
    position = np.arange(len(words.row)) - sizes_to_offsets(n_words)[words.row]
    passage = (
        offsets[words.row] + position * n_passages[words.row] // n_words[words.row]
    )
    max_scores = np.maximum.reduceat(
        score_rows(words._replace(row=passage), offsets[-1]), offsets[:-1]
    )
    return np.maximum(score_rows(words, len(texts)), max_scores - np.log(n_passages))


def _slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        batch["text"]
        for batch in split_text_batches([pa.record_batch({"text": texts})], "text")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted term weights and intercept. Whole-word terms are marked by a trailing space."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty texts get the minimum."""
        terms = pa.array(self.weights, pa.string())
        weights = np.fromiter(self.weights.values(), float)
        bias = self.bias

        @arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (chunk for batch in batches for chunk in _slice_texts(batch)):
                yield pa.array(
                    1 / (1 + np.exp(-bias - _compute_raw_scores(texts, terms, weights)))
                )

        return probability(text_or_empty(text))


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, materialize: Materializer
) -> DataFrame:
    """Sample labelled texts, deduplicating by MinHash to avoid overfitting to near-duplicates."""
    valid_labels = labels.filter("toxic is not null").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("double")).alias("label")
    )
    sampled = materialize(doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))

    def compute_minhash(words: Column) -> Column:
        def hash_shingle(word: Column, i: Column) -> Column:
            return xxhash64(word, *(get(words, i + offset) for offset in range(1, 4)))

        return array_min(transform(words, hash_shingle))

    minhash = let(split("text", r"\s+"), compute_minhash)
    labelled = texts.join(broadcast_if_small(sampled), "doc_id").withColumn(
        "family", minhash
    )
    return (
        labelled.groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _select_informative_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, float]:
    """Select the top toxic terms by likelihood ratio and map each to its log odds ratio."""

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "text"):
            labels = batch["label"].to_numpy()
            words = _words(batch["text"])
            for terms, row, term, density in _term_densities(words, padding=200):
                toxic = labels[row]
                values = {
                    "toxic": density * toxic,
                    "clean": density * (1 - toxic),
                    "texts": toxic,
                }
                sums = {
                    k: np.bincount(term, v, len(terms)).astype(float)
                    for k, v in values.items()
                }
                yield pa.record_batch({"term": terms} | sums)

    stats = examples.mapInArrow(
        compute_term_stats, "term string, toxic double, clean double, texts double"
    )
    totals = stats.groupBy("term").agg(
        *(F.sum(k).alias(k) for k in ("toxic", "clean", "texts"))
    )
    toxic, clean = col("toxic"), col("clean")

    def llr_term(observed: Column, prior: float) -> Column:
        return coalesce(observed * F.log(observed / (toxic + clean) / prior), lit(0))

    log_odds = F.log((toxic / toxic_rate + 1) / (clean / (1 - toxic_rate) + 1))
    llr = F.round(llr_term(toxic, toxic_rate) + llr_term(clean, 1 - toxic_rate), 6)
    top_terms = (
        totals.filter((col("texts") >= 2) & (log_odds > 0))
        .orderBy(-llr, "term")
        .limit(max_terms)
    )
    return dict(top_terms.select("term", log_odds).collect())


def counterfactual_pairs(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each distinct sentence with an identity term (`text`) with its `swapped` variants."""
    groups = array(*(lit(list(group)) for group in identity_terms))
    identity_pattern = (
        rf"(?U)\b(?:{'|'.join(term for group in identity_terms for term in group)})\b"
    )
    term = col("term")
    substitutes = flatten(F.filter(groups, lambda group: array_contains(group, term)))
    term_pattern = concat(lit(r"(?U)\b"), term, lit(r"\b"))
    return (
        examples.select(explode(split(lower("text"), r"[.!?\n]+")).alias("text"))
        .withColumn(
            "term", explode(regexp_extract_all("text", lit(identity_pattern), 0))
        )
        .distinct()
        .withColumn("other", explode(array_except(substitutes, array(term))))
        .select(
            "text", regexp_replace("text", term_pattern, col("other")).alias("swapped")
        )
    )


def _build_features(
    pairs: DataFrame, scales: dict[str, float], materialize: Materializer
) -> DataFrame:
    """Return `label`, `weight` and `features`: the `text` vector minus the `swapped` vector."""
    terms = pa.array(scales, pa.string())
    scale = np.fromiter(scales.values(), float)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "text"):
            parts = [
                (np.arange(len(batch)), np.full(len(batch), len(terms)), batch["bias"])
            ]
            for column, sign in (("text", 1), ("swapped", -1)):
                entries = _term_densities(_words(batch[column]), terms)
                parts += [
                    (row, term, sign * scale[term] * value)
                    for _, row, term, value in entries
                ]
            row, term, value = map(np.concatenate, zip(*parts))
            cells, inverse = np.unique(
                row * (len(terms) + 1) + term, return_inverse=True
            )
            row, term = np.divmod(cells, len(terms) + 1)
            sizes = np.bincount(row)
            sparse = batch.select(["label", "weight"]).append_column(
                "at", to_list_array(term, sizes)
            )
            yield sparse.append_column(
                "values", to_list_array(np.bincount(inverse, value), sizes)
            )

    to_vector = udf(
        lambda indices, values: SparseVector(len(scale) + 1, indices, values),
        VectorUDT(),
    )
    schema = "label double, weight double, at array<bigint>, values array<double>"
    sparse_rows = materialize(pairs.mapInArrow(vectorize, schema))
    return sparse_rows.select(
        "label", "weight", to_vector("at", "values").alias("features")
    )


def _build_training_rows(
    examples: DataFrame,
    n_examples: int,
    config: TrainingConfig,
    materialize: Materializer,
) -> DataFrame:
    """Union the examples with the counterfactual pairs, once per label, and add sample weights."""
    pairs = materialize(counterfactual_pairs(examples, config.identity_terms))
    weighted = pairs.withColumn(
        "weight", lit(config.pairing / max(2 * pairs.count(), 1))
    )
    # Spark ignores constant features, so add a dummy pair in case there are no real ones to make
    # the bias feature vary.
    dummy_pair = examples.sparkSession.range(1).select(lit(""), lit(""), lit(0.05))
    both_labels = explode(lit([0.0, 1.0]))
    pair_rows = (
        weighted.union(dummy_pair)
        .withColumn("label", both_labels)
        .withColumn("bias", lit(0.0))
    )
    defaults = {
        "swapped": lit(""),
        "weight": lit(1 / n_examples),
        "bias": lit(_BIAS_VALUE),
    }
    return examples.withColumns(defaults).unionByName(pair_rows)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the `docs` that have a `toxic` label of 0 or 1.

    Null labels are ignored, and a document with conflicting labels counts as toxic. If no term is
    associated with toxicity (e.g. with no toxic examples), every text gets the smoothed base rate.
    """
    with scratch_tables() as materialize:
        examples = materialize(
            _sample_labelled_examples(docs, labels, config.most_examples, materialize)
        )
        n_examples, n_toxic = examples.agg(
            count("*"), count_if(col("label") > 0)
        ).first()
        toxic_rate = (n_toxic + 0.1) / (n_examples + 1)
        log_odds = _select_informative_terms(examples, toxic_rate, config.most_terms)
        if not log_odds:
            return ToxicityModel({}, log(toxic_rate / (1 - toxic_rate)))

        # Scale features by log odds ratio so terms absent from clean texts are barely regularised.
        scales = {term: ratio / 4 for term, ratio in log_odds.items()}
        rows = materialize(
            _build_features(
                _build_training_rows(examples, n_examples, config, materialize),
                scales,
                materialize,
            )
        )
        lower_bounds = Matrices.dense(
            1, len(scales) + 1, [0.0] * len(scales) + [-np.inf]
        )
        regression = LogisticRegression(
            weightCol="weight",
            fitIntercept=False,
            standardization=False,
            regParam=config.ridge / n_examples / rows.agg(F.sum("weight")).first()[0],
            maxIter=config.iterations,
            lowerBoundsOnCoefficients=lower_bounds,
        )
        *coefs, bias = regression.fit(rows.coalesce(4)).coefficients.toArray().tolist()
    weights = {
        term: scales[term] * weight for term, weight in zip(scales, coefs) if weight > 0
    }
    return ToxicityModel(weights, _BIAS_VALUE * bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows with a toxicity score below `threshold`."""
    return docs.filter(model.score("text") < threshold)
