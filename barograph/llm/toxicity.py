"""Score texts for toxicity using a learned lexicon, fuzzy matching and context weighting.

There is no predefined word list. The terms are words that predict toxic examples, plus stems that do so for a
family of inflected or compound words too rare to learn individually. Each match is weighted by its term's
strength and discounted if misspelled or only quoted. Logistic regression turns the totals into a score.
"""

import math
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    lit,
    zip_with,
)

from barograph.llm.abuse_context import compute_context_weight
from barograph.llm.batches import (
    Words,
    distinct,
    build_normalisation_table,
    iter_text_slices,
)
from barograph.llm.frames import hash_uniform, materialise, valid_text
from barograph.llm.levenshtein import NO_TERM, FuzzyLexicon
from barograph.operators.joins import Lookup

# These characters can mask letters inside a word, as in "id!ot", so they are only trimmed from its ends.
_MASKING_CHARS = "!#$%&*@"
_TRIM_CHARS = _MASKING_CHARS + "¡¿«»„“”‘’…–— "
_WORD_SPLIT_TABLE = build_normalisation_table(
    set(range(128))
    - set((string.ascii_letters + string.digits + _MASKING_CHARS).encode())
)

# Minimum term lengths for fuzzy matching at edit distances 1 and 2, respectively.
_EDIT_LENGTH_THRESHOLDS = (5, 9)
_WEIGHT_PER_EDIT = 0.8

# Stems are word prefixes of these lengths. A trailing hyphen marks them, as in "idiot-", since no word contains one.
_STEM_LENGTHS = (5, 6, 7, 8)
_STEM_MARKER = "-"

# Priors: the log odds that a word is abusive, and the probability that a text is toxic given that it
# contains an abusive word.
_PRIOR_LOG_ODDS = math.log(0.005)
_P_TOXIC_GIVEN_ABUSIVE = 0.8
# Minimum log odds for candidate terms and high-confidence terms, respectively.
_LEAST_LOG_ODDS, _SURE_LOG_ODDS = -2.0, 5.0

# Prior logistic regression weights for the intercept, distinct terms, all matches and text length.
_PRIOR_WEIGHTS = (-3.0, 3.0, 1.0, 0.0)
_TYPICAL_WORD_COUNT = 300

_TEXT_BYTES_PER_BATCH = 6 << 20


@dataclass(frozen=True)
class Lexicon:
    """Abusive words and stems, strongest first, with their document frequencies in toxic and clean examples.

    ``lookalikes`` are known false positives: words from clean examples that fuzzy-match a term or start with a
    stem. The more a term has, the lower the weight of its unseen misspellings. Stems are never fuzzy-matched.
    """

    terms: pa.Array
    n_toxic: np.ndarray
    n_clean: np.ndarray
    toxic_share: float
    lookalikes: pa.Array
    n_lookalikes: np.ndarray

    def matcher(self) -> FuzzyLexicon:
        terms = self.terms.to_pylist()
        lengths = [0 if term.endswith(_STEM_MARKER) else len(term) for term in terms]
        return FuzzyLexicon(
            terms,
            [
                sum(length >= min_len for min_len in _EDIT_LENGTH_THRESHOLDS)
                for length in lengths
            ],
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...] = _PRIOR_WEIGHTS


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _log_odds_abusive(n_toxic, n_clean, toxic_share: float):
    """Compute the log odds that a word with these counts is abusive rather than neutral. Accepts arrays or columns."""
    p_toxic = max(_P_TOXIC_GIVEN_ABUSIVE, (1 + toxic_share) / 2)
    toxic_log_ratio = math.log(p_toxic / toxic_share)
    clean_log_ratio = math.log((1 - p_toxic) / (1 - toxic_share))
    return n_toxic * toxic_log_ratio + n_clean * clean_log_ratio + _PRIOR_LOG_ODDS


def _term_strength(
    n_toxic: np.ndarray, n_clean: np.ndarray, toxic_share: float
) -> np.ndarray:
    return (
        _sigmoid(_log_odds_abusive(n_toxic, n_clean, toxic_share))
        * n_toxic
        / (n_toxic + n_clean + 1)
    )


def _tokenise_words(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words in ``texts``, their distinct lowercase forms, and each word's index into those forms."""
    words = Words.of(texts, _WORD_SPLIT_TABLE)
    raw_forms = words.folded.dictionary_encode()
    forms = pc.utf8_trim(
        pc.utf8_lower(raw_forms.dictionary.cast(pa.string())), _TRIM_CHARS
    ).dictionary_encode()
    return (
        words,
        forms.dictionary,
        forms.indices.to_numpy()[raw_forms.indices.to_numpy()],
    )


def _is_stem(terms: pa.Array) -> np.ndarray:
    return pc.ends_with(terms, _STEM_MARKER).to_numpy(zero_copy_only=False)


def _iter_candidate_terms(forms: pa.Array) -> Iterator[pa.Array]:
    """Yield the words themselves, then their stems of each length (null where a word is too short)."""
    yield forms
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(forms, 0, length), _STEM_MARKER, ""
        )
        yield pc.if_else(pc.greater_equal(pc.utf8_length(forms), length), stems, None)


def _first_matching_term(variants: Iterable[pa.Array], terms: pa.Array) -> np.ndarray:
    """Return, for each word, the index of the first term that equals one of its variants, or ``NO_TERM``."""
    return (
        pc.min_element_wise(*(pc.index_in(variant, terms) for variant in variants))
        .fill_null(NO_TERM)
        .to_numpy()
    )


def _match_terms(
    forms: pa.Array, lexicon: Lexicon, matcher: FuzzyLexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and term index of each word's strongest exact or stem match, else its fuzzy match."""
    edits, fuzzy_idx = matcher.match(forms)
    exact_idx = _first_matching_term(_iter_candidate_terms(forms), lexicon.terms)
    return np.where(exact_idx == NO_TERM, edits, 0), np.where(
        exact_idx == NO_TERM, fuzzy_idx, exact_idx
    ).astype(np.int64)


def _map_batch_slices(func: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[part])
            for batch in batches
            for part in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH)
        )

    return map_batches


def _count_words(examples: pa.RecordBatch) -> pa.RecordBatch:
    words, forms, form_idx = _tokenise_words(examples["text"])
    form_pairs = distinct(
        np.repeat(np.arange(len(examples)) << 32, words.counts) | form_idx
    )
    labels, batches = examples["toxic"].to_numpy(), []
    for variant in map(pc.dictionary_encode, _iter_candidate_terms(forms)):
        term_idx = variant.indices.fill_null(NO_TERM).to_numpy()[
            form_pairs & 0xFFFFFFFF
        ]
        term_pairs = distinct((form_pairs >> 32 << 32 | term_idx)[term_idx != NO_TERM])
        counts = np.bincount(
            2 * (term_pairs & 0xFFFFFFFF) + labels[term_pairs >> 32],
            minlength=2 * len(variant.dictionary),
        )
        batches.append(
            pa.record_batch(
                {
                    "word": variant.dictionary,
                    "n_toxic": counts[1::2],
                    "n_clean": counts[::2],
                }
            )
        )
    return pa.concat_batches(batches)


def _select_credited_candidates(
    toxic_examples: DataFrame, candidates: pa.Array
) -> np.ndarray:
    """Return the indices of the candidates that explain toxic examples. Candidates must be sorted strongest first.

    Each example assigns credit 1 to its strongest candidate, decaying by a factor of 0.25 per rank, and a term needs
    a total of 1. This excludes harmless words that merely occur in a toxic text and its duplicates. Whole words are
    also credited separately, so a stem never displaces a word whose misspellings should be matched.
    """

    def compute_batch_credits(examples: pa.RecordBatch) -> pa.RecordBatch:
        words, forms, form_idx = _tokenise_words(examples["text"])

        def sum_credits(variants: Iterable[pa.Array]) -> np.ndarray:
            ranks = _first_matching_term(variants, candidates)[form_idx]
            hits = np.flatnonzero(ranks != NO_TERM)
            text_idx, ranks = np.divmod(
                distinct(words.text_of(hits) << 32 | ranks[hits]), 1 << 32
            )
            weights = 0.25 ** (
                np.arange(len(ranks)) - np.searchsorted(text_idx, text_idx)
            )
            return np.bincount(ranks, weights, len(candidates)).astype(float)

        word_credits = sum_credits([forms])
        term_credits = sum_credits(_iter_candidate_terms(forms))
        ranks = np.flatnonzero(word_credits + term_credits)
        return pa.record_batch(
            {
                "rank": ranks,
                "among_words": word_credits[ranks],
                "among_all": term_credits[ranks],
            }
        )

    credits = toxic_examples.mapInArrow(
        _map_batch_slices(compute_batch_credits),
        "rank long, among_words double, among_all double",
    )
    totals = credits.groupBy("rank").agg(
        greatest(F.sum("among_words"), F.sum("among_all")).alias("credit")
    )
    return np.sort(totals.where("credit >= 1").toArrow()["rank"].to_numpy())


def _count_distinct_contexts(
    toxic_examples: DataFrame, candidates: pa.Array
) -> np.ndarray:
    """Count the distinct contexts of each candidate word across the toxic examples.

    Examples in which its first occurrence has the same two neighbours are treated as duplicates and count once.
    """

    def extract_first_contexts(examples: pa.RecordBatch) -> pa.RecordBatch:
        words, forms, form_idx = _tokenise_words(examples["text"])
        ranks = _first_matching_term([forms], candidates)[form_idx]
        hits = np.flatnonzero(ranks != NO_TERM)
        hits = hits[
            np.unique(words.text_of(hits) << 32 | ranks[hits], return_index=True)[1]
        ]
        text_idx = words.text_of(hits)
        prev_idx = form_idx[np.maximum(hits - 1, words.first_words[text_idx])]
        next_idx = form_idx[np.minimum(hits + 1, words.first_words[text_idx + 1] - 1)]
        return pa.record_batch(
            {
                "rank": ranks[hits],
                "before": forms.take(prev_idx),
                "after": forms.take(next_idx),
            }
        )

    contexts = toxic_examples.mapInArrow(
        _map_batch_slices(extract_first_contexts),
        "rank int, before string, after string",
    )
    counts = contexts.distinct().groupBy("rank").count().toArrow()
    return np.bincount(
        counts["rank"].to_numpy(), counts["count"].to_numpy(), len(candidates)
    )


def _with_lookalikes(lexicon: Lexicon, vocabulary: DataFrame, limit: int) -> Lexicon:
    def find_lookalikes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        stem_idx = np.flatnonzero(_is_stem(lexicon.terms))
        for batch in batches:
            edits, term_idx = _match_terms(batch["word"], lexicon, matcher)
            # Require more than one clean example, otherwise no clean example would ever match a stem.
            is_stem_lookalike = np.isin(term_idx, stem_idx) & (
                batch["n_clean"].to_numpy() > 1
            )
            yield batch.append_column("term_no", pa.array(term_idx)).filter(
                (edits > 0) | is_stem_lookalike
            )

    clean_words = (
        vocabulary.where("n_clean >= n_toxic")
        .where(~col("word").endswith(_STEM_MARKER))
        .drop("n_toxic")
    )
    matches = clean_words.mapInArrow(
        find_lookalikes, "word string, n_clean long, term_no long"
    )
    top_matches = matches.orderBy(desc("n_clean"), "word").limit(limit).toArrow()
    n_lookalikes = np.bincount(
        top_matches["term_no"].to_numpy(), minlength=len(lexicon.terms)
    )
    return replace(
        lexicon,
        lookalikes=top_matches["word"].combine_chunks(),
        n_lookalikes=n_lookalikes,
    )


def _learn_lexicon(examples: DataFrame, max_words: int) -> Lexicon:
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    toxic_share = (n_toxic + 1) / (n_examples + 2)
    counts = examples.mapInArrow(
        _map_batch_slices(_count_words), "word string, n_toxic long, n_clean long"
    )
    vocabulary = materialise(
        counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("n_toxic", "n_clean"))
        )
    )

    log_odds = _log_odds_abusive(col("n_toxic"), col("n_clean"), toxic_share)
    eligible_terms = vocabulary.where(
        (log_odds >= _LEAST_LOG_ODDS) & (col("word") != "")
    )
    top_terms = (
        eligible_terms.orderBy(desc(log_odds), "word")
        .limit(max_words)
        .toArrow()
        .sort_by("word")
    )
    n_toxic = top_terms["n_toxic"].to_numpy()
    n_clean = top_terms["n_clean"].to_numpy()
    words = top_terms["word"].combine_chunks()
    # Break ties in strength by specificity: whole words first, then stems from longest to shortest.
    tiebreaker = np.where(_is_stem(words), 1 / pc.utf8_length(words).to_numpy(), 0)
    order = np.lexsort([tiebreaker, -_term_strength(n_toxic, n_clean, toxic_share)])
    # A term that always co-occurs with stronger ones gets little credit, so distinct contexts can also qualify it.
    toxic = examples.where("toxic = 1")
    candidates = words.take(order)
    is_confident = (
        _log_odds_abusive(
            _count_distinct_contexts(toxic, candidates), n_clean[order], toxic_share
        )
        >= _SURE_LOG_ODDS
    )
    selected = order[
        np.union1d(
            _select_credited_candidates(toxic, candidates), np.flatnonzero(is_confident)
        )
    ]
    lexicon = Lexicon(
        words.take(selected),
        n_toxic[selected],
        n_clean[selected],
        toxic_share,
        words[:0],
        np.zeros(len(selected)),
    )
    return _with_lookalikes(lexicon, vocabulary, max_words)


def _extract_features(
    texts: pa.Array, train_labels: pa.Array, lexicon: Lexicon, matcher: FuzzyLexicon
) -> np.ndarray:
    """Compute the logistic regression features for each text.

    Training texts are passed with their labels and excluded from the counts of the terms they contain
    (leave-one-out), so the model is fitted on features representative of unseen texts.
    """
    words, forms, form_idx = _tokenise_words(texts)
    edits, term_idx = _match_terms(forms, lexicon, matcher)
    is_abusive = (term_idx != NO_TERM) & ~pc.is_in(forms, lexicon.lookalikes).to_numpy(
        zero_copy_only=False
    )
    hits = np.flatnonzero(is_abusive[form_idx])
    text_idx = words.text_of(hits)
    edits = edits[form_idx[hits]]
    term_idx = term_idx[form_idx[hits]]

    hit_labels = np.where(
        edits == 0, train_labels.fill_null(-1).to_numpy()[text_idx], -1
    )
    n_toxic = lexicon.n_toxic[term_idx] - (hit_labels == 1)
    n_clean = lexicon.n_clean[term_idx] - (hit_labels == 0)
    edit_weights = np.where(
        edits == 0, 1, _WEIGHT_PER_EDIT**edits / (1 + lexicon.n_lookalikes[term_idx])
    )
    spans = zip(words.starts[hits].tolist(), words.ends[hits].tolist())
    context_weights = [
        compute_context_weight(words.joined, start, end) for start, end in spans
    ]
    hit_scores = (
        _term_strength(n_toxic, n_clean, lexicon.toxic_share)
        * edit_weights
        * context_weights
    )

    term_pairs, pair_idx = np.unique(text_idx << 32 | term_idx, return_inverse=True)
    max_scores = np.zeros(len(term_pairs))
    np.maximum.at(max_scores, pair_idx, hit_scores)
    totals = [
        np.bincount(term_pairs >> 32, max_scores, len(texts)),
        np.bincount(text_idx, hit_scores, len(texts)),
    ]
    return np.column_stack(
        [np.ones(len(texts)), *np.log1p([*totals, words.counts / _TYPICAL_WORD_COUNT])]
    )


def _features_column(lexicon: Lexicon, text: Column, train_label: Column) -> Column:
    def extract_batch_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = lexicon.matcher()
        for texts, labels in batches:
            parts = iter_text_slices(texts, _TEXT_BYTES_PER_BATCH)
            features = np.vstack(
                [
                    _extract_features(texts[part], labels[part], lexicon, matcher)
                    for part in parts
                ]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(features) + 1) * features.shape[1], features.ravel()
            )

    return arrow_udf(extract_batch_features, "array<double>").asNondeterministic()(
        text, train_label.cast("int")
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps, L2-regularised towards the prior weights."""
    weights = prior = np.array(_PRIOR_WEIGHTS)
    for _ in range(200):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) + prior - weights
        )
        weights = weights + step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-10:
            break
    return tuple(weights.round(6).tolist())


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Sample up to about ``max_examples`` labelled documents, returning their full ``text`` and ``toxic`` label.

    The tables are joined on ``doc_id`` and sampled by its hash. Null ids and labels are dropped. Any non-zero
    label means toxic, and conflicting labels resolve to toxic.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sampled_labels = valid_labels.where(
        hash_uniform("doc_id") < max_examples / max(valid_labels.count(), 1)
    )
    doc_labels = sampled_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    texts = documents.select("doc_id", valid_text("text").alias("text"))
    return Lookup(doc_labels, ["doc_id"]).join(texts).select("text", "toxic")


def fit_toxicity(examples: DataFrame, max_words: int = 100_000) -> ToxicityModel:
    """Fit the lexicon and logistic regression on a bounded set of examples, e.g. from ``sample_labelled_examples``.

    Terms and lookalikes are each capped at ``max_words``. Four features per example are collected to the driver
    to fit the regression. With no examples, the lexicon is empty and every text gets the same low score.
    """
    examples = materialise(
        examples.select(valid_text("text").alias("text"), "toxic").where(
            "toxic IN (0, 1)"
        )
    )
    lexicon = _learn_lexicon(examples, max_words)
    train_data = examples.select(
        _features_column(lexicon, col("text"), col("toxic")).alias("inputs"), "toxic"
    ).toArrow()
    features = (
        pc.list_flatten(train_data["inputs"])
        .to_numpy()
        .reshape(-1, len(_PRIOR_WEIGHTS))
    )
    return ToxicityModel(
        lexicon, _fit_logistic_regression(features, train_data["toxic"].to_numpy())
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Runs without a shuffle and depends only on the text, so duplicate texts get the same score. A null or empty
    text scores low, like any short text with no matches.
    """
    features = _features_column(model.lexicon, valid_text(text_column), lit(None))
    products = zip_with(
        features, lit(list(model.weights)), lambda value, weight: value * weight
    )
    log_odds = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    scored = documents.withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
