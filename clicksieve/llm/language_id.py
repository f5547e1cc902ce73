"""Language identification with an interpolated Kneser-Ney character model for each language.

Each text is assigned the language whose model has the lowest cross-entropy, in nats per character
(Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998).
Snippets of held-out labelled texts are used to calibrate confidence scores and rejection thresholds.

Spark counts the n-grams and computes the smoothed terms. Each model is stored as a few sorted arrays
of n-gram hashes, which are broadcast and queried by binary search, so prediction needs no shuffle.
A hash packs ``_CHAR_BITS`` bits per character, with the last character in the lowest bits: shifting
it gives the n-gram's context, and masking it gives the next lower-order n-gram.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count_if,
    greatest,
    length,
    lit,
    percentile_approx,
    row_number,
    shiftright,
)

from clicksieve.errors import ModelSizeError
from clicksieve.functions.constants import typed_literal
from clicksieve.functions.rows import deterministic_uniform
from clicksieve.llm.batches import (
    MEBIBYTE,
    Ragged,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from clicksieve.llm.expressions import add_fields
from clicksieve.llm.workers import broadcast_with_library, ship_library
from clicksieve.sources.workspace import checkpoint_rows

UNDETERMINED = "und"
ORDER = 5

# Size limits for collected and broadcast data. Each n-gram takes at most 32 bytes.
MAX_LANGUAGES = 1000
MAX_NGRAMS = 10_000_000

_CHAR_BITS = 12
_SEPARATOR_CODE = ord(" ")
_SLICE_BYTES = 3 * MEBIBYTE
_CALIBRATION_INTERVAL = 5
_SNIPPET_CHARS = (8, 32, 128, 512)
_TEMPERATURES = [2 ** (step / 2) for step in range(13)]
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


def _character_code(code_point: int) -> int:
    """Encode letters and marks by code point (wrapped if too large), and others as a separator."""
    if unicodedata.category(chr(code_point))[0] not in "LM":
        return _SEPARATOR_CODE
    half_range = 2 ** (_CHAR_BITS - 1)
    return (
        code_point
        if code_point < half_range
        else half_range + code_point % (half_range - 1)
    )


def ngram_hashes(texts: pa.Array) -> Ragged:
    """Return the hash of the n-gram ending at each character of each lower-cased text.

    Consecutive non-letters collapse to one separator. Each text is left-padded with separators and
    ends with one.
    """
    lowered = pc.utf8_lower(texts.fill_null(""))
    offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)
    code_points = np.frombuffer(
        " ".join([*lowered.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    lookup_table = np.zeros(max(128, code_points.max(initial=0) + 1), np.int16)
    for code_point in [
        *range(128),
        *pc.unique(code_points[code_points >= 128]).to_pylist(),
    ]:
        lookup_table[code_point] = _character_code(code_point)
    codes = lookup_table.take(code_points)
    keep_mask = codes != _SEPARATOR_CODE
    keep_mask[1:] |= codes[:-1] != _SEPARATOR_CODE
    characters = Ragged(codes, offsets).where(keep_mask)

    hashes = np.zeros(len(characters.values), np.int64)
    for lag in reversed(range(ORDER)):
        lagged_codes = np.roll(characters.values, lag)
        lagged_codes[
            concat_ranges(characters.offsets[:-1], np.minimum(characters.lengths, lag))
        ] = _SEPARATOR_CODE
        hashes <<= _CHAR_BITS
        hashes |= lagged_codes
    return characters.holding(hashes)


def _suffix_mask(num_chars: int) -> int:
    """Return the bitmask that selects the last ``num_chars`` characters of a hash."""
    return 2 ** (_CHAR_BITS * num_chars) - 1


class _SortedHashes(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> "_SortedHashes":
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(
            np.append(unique_hashes, np.iinfo(np.int64).max),
            np.append(values[first_indices], 0),
        )

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        positions = np.searchsorted(self.hashes, hashes)
        return np.where(
            self.hashes[positions] == hashes, self.values[positions], default
        )


class CharacterModel:
    """One language's model: n-gram probabilities (``own``) and ``backoff`` weights per order."""

    def __init__(self, terms: pa.Table):
        self._levels = []
        for order in range(1, ORDER + 1):
            order_terms = terms.filter(pc.field("order") == order)
            ngrams, discounted_probs, backoff = (
                order_terms[name].to_numpy() for name in ("gram", "own", "backoff")
            )
            contexts = _SortedHashes.of(ngrams >> _CHAR_BITS, backoff)
            self._levels.append((_SortedHashes.of(ngrams, discounted_probs), contexts))

    def chances(self, hashes: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(hashes), 2.0**-_CHAR_BITS)
        for order, (discounted_probs, backoff) in enumerate(self._levels, 1):
            ngrams = hashes & _suffix_mask(order)
            probs = (
                discounted_probs.get(ngrams, 0)
                + backoff.get(ngrams >> _CHAR_BITS, 1) * probs
            )
        return probs


def _surprisals(models: list[CharacterModel], ngrams: Ragged) -> np.ndarray:
    """Return total surprisal in nats per row and model, looking up each distinct n-gram once."""
    encoded = pa.array(ngrams.values).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    sort_order = np.argsort(unique_hashes)
    totals = np.empty((len(ngrams), len(models)))
    nats = np.empty(len(unique_hashes))
    for model_idx, model in enumerate(models):
        nats[sort_order] = -np.log(model.chances(unique_hashes[sort_order]))
        totals[:, model_idx] = ngrams.holding(nats.take(ngram_ids)).reduce()
    return totals


def _log_posteriors(surprisals: np.ndarray, temperature: float) -> np.ndarray:
    logits = -surprisals / temperature
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier: languages in alphabetical order, models and calibration parameters."""

    languages: list[str]
    models: list[CharacterModel]
    temperature: float
    limits: np.ndarray
    """Cross-entropy thresholds above which a text is rejected, per language and snippet length."""

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Return a prediction struct per text, with the fields that ``identify_languages`` adds."""
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        valid_indices = np.flatnonzero(np.asarray(has_letter) & bool(self.languages))
        predicted_ids = np.full(len(texts), len(self.languages))
        entropy = np.full(len(texts), np.nan)
        score = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if len(valid_indices):
            ngrams = ngram_hashes(texts.take(valid_indices))
            surprisals = _surprisals(self.models, ngrams)
            predicted_ids[valid_indices] = surprisals.argmin(axis=1)
            entropy[valid_indices] = surprisals.min(axis=1) / np.maximum(
                ngrams.lengths, 1
            )
            score[valid_indices] = np.exp(
                _log_posteriors(surprisals, self.temperature).max(axis=1)
            )
            length_bin = np.searchsorted(
                _SNIPPET_CHARS[1:], ngrams.lengths, side="right"
            )
            rejected[valid_indices] = (
                entropy[valid_indices]
                > self.limits[predicted_ids[valid_indices], length_bin]
            )
        fields = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            "score": score,
            "cross_entropy": pa.array(entropy, mask=np.isnan(entropy)),
            "rejected": rejected,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _sample(labelled_df: DataFrame, most_chars: int) -> tuple[list[str], DataFrame]:
    """Return the languages and a deterministic random sample of distinct texts for each."""
    valid_df = labelled_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.select(
        "lang", "text", deterministic_uniform(["text"], seed=0).alias("draw")
    )
    total_chars = F.sum(length("text"))
    # Presample about twice the target to bound the exact count below, however large a language is.
    fraction = greatest(2 * most_chars / total_chars, F.min("draw"))
    fractions = dict(valid_df.groupBy("lang").agg(fraction).take(MAX_LANGUAGES + 1))
    if len(fractions) > MAX_LANGUAGES:
        raise ModelSizeError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = sorted(fractions)
    presampled = valid_df.where(
        col("draw") <= typed_literal(fractions, "map<string,double>")[col("lang")]
    )
    sample_window = Window.partitionBy("lang").orderBy("draw", "text")
    language_id = (
        array_position(typed_literal(languages, "array<string>"), col("lang")) - 1
    )
    sample = presampled.distinct().select(
        language_id.alias("language"),
        "text",
        (row_number().over(sample_window) % _CALIBRATION_INTERVAL == 0).alias(
            "calibrates"
        ),
        (total_chars.over(sample_window) - length("text")).alias("before"),
    )
    return languages, checkpoint_rows(
        sample.where(col("before") < most_chars).drop("before")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        for language_id in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language_id))
            ngrams, counts = pc.value_counts(ngram_hashes(texts).values).flatten()
            language_ids = pa.repeat(language_id, len(ngrams))
            yield pa.record_batch(
                {"language": language_ids, "gram": ngrams, "count": counts}
            )


def _kneser_ney_terms(sample: DataFrame) -> pa.Table:
    """Compute the Kneser-Ney terms for each ``language``, ``order`` and ``gram``.

    ``own`` is the n-gram's discounted probability and ``backoff`` is its context's backoff weight.
    """
    counts = sample.mapInArrow(
        _count_ngrams, "language bigint, gram bigint, count bigint"
    )
    counts_by_order = [
        checkpoint_rows(
            counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
        )
    ]
    # Lower orders use continuation counts (distinct preceding characters) instead of frequencies.
    for order in range(ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND(_suffix_mask(order)).alias("gram")
        counts_by_order.insert(
            0, counts_by_order[0].groupBy("language", suffix).count()
        )
    order_dfs = (
        df.withColumn("order", lit(order))
        for order, df in enumerate(counts_by_order, 1)
    )
    ngrams = checkpoint_rows(reduce(DataFrame.union, order_dfs))
    if ngrams.count() > MAX_NGRAMS:
        raise ModelSizeError(
            f"the models have over {MAX_NGRAMS} n-grams; fit them to less text"
        )

    count = col("count")
    order_window = Window.partitionBy("language", "order")
    n1, n2 = (
        count_if(count == frequency).over(order_window) + 1 for frequency in (1, 2)
    )
    ngrams = ngrams.withColumn("discount", n1 / (n1 + 2 * n2))
    context_window = Window.partitionBy(
        "language", "order", shiftright("gram", _CHAR_BITS)
    )
    discounted_prob = (count - col("discount")) / F.sum(count).over(context_window)
    backoff = F.sum("discount").over(context_window) / F.sum(count).over(context_window)
    terms = ngrams.withColumns({"own": discounted_prob, "backoff": backoff})
    return terms.drop("count", "discount").toArrow()


def _calibrate(
    models: list[CharacterModel], sample: DataFrame, false_rejection_rate: float
) -> tuple[float, np.ndarray]:
    """Fit the temperature (by minimum log loss) and rejection thresholds on held-out snippets."""
    broadcast_models = broadcast_with_library(sample.sparkSession, models)

    def score_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, "text", _SLICE_BYTES // max(len(broadcast_models.value), 1)
        ):
            ngrams = ngram_hashes(batch["text"])
            for length_bin, width in enumerate(_SNIPPET_CHARS):
                snippet_counts = ngrams.lengths // width
                snippet_hashes = ngrams.values[
                    concat_ranges(ngrams.offsets[:-1], snippet_counts * width)
                ]
                snippets = Ragged(
                    snippet_hashes, np.arange(snippet_counts.sum() + 1) * width
                )
                surprisals = _surprisals(broadcast_models.value, snippets)
                label_indices = np.arange(len(snippets)), np.repeat(
                    batch["language"].to_numpy(), snippet_counts
                )
                losses = [
                    -_log_posteriors(surprisals, temperature)[label_indices]
                    for temperature in _TEMPERATURES
                ]
                columns = [
                    label_indices[1],
                    np.full(len(snippets), length_bin),
                    surprisals[label_indices] / width,
                ]
                yield pa.record_batch([*columns, *losses], list(column_types))

    loss_cols = [f"loss_{i}" for i in range(len(_TEMPERATURES))]
    column_types = {"language": "bigint", "band": "bigint", "entropy": "double"}
    column_types |= dict.fromkeys(loss_cols, "double")
    schema = ", ".join(map(" ".join, column_types.items()))
    entropy_quantile = percentile_approx("entropy", 1 - false_rejection_rate, 100_000)
    groups = sample.mapInArrow(score_snippets, schema).groupBy("language", "band")
    groups = groups.agg(
        F.count("*"), entropy_quantile, *map(F.sum, loss_cols)
    ).collect()

    thresholds, losses = np.full((len(models), len(_SNIPPET_CHARS)), np.inf), np.zeros(
        len(loss_cols)
    )
    for language_id, length_bin, num_snippets, threshold, *group_losses in groups:
        losses += group_losses
        if num_snippets * false_rejection_rate >= 1:
            thresholds[language_id, length_bin] = threshold
    # A length bin with too few snippets falls back to the next shorter bin's threshold, if any.
    return _TEMPERATURES[losses.argmin()], np.minimum.accumulate(thresholds, axis=1)


def train_language_identifier(
    labelled_df: DataFrame,
    most_chars: int = 4_000_000,
    false_rejection_rate: float = 0.01,
) -> LanguageIdentifier:
    """Fit one model per ``lang`` on ``text``; other columns are ignored.

    ``most_chars`` limits the sample size: whole, distinct texts are sampled per language until they
    total that many characters. Every fifth text is held out for calibration, which targets a
    rejection rate of about ``false_rejection_rate`` on such texts. Rows with a null language or no
    letters are ignored.
    """
    ship_library(labelled_df.sparkSession)
    languages, sample = _sample(labelled_df, most_chars)
    terms = _kneser_ney_terms(sample.where(~col("calibrates")))
    models = [
        CharacterModel(terms.filter(pc.field("language") == language_id))
        for language_id in range(len(languages))
    ]
    temperature, thresholds = _calibrate(
        models, sample.where("calibrates"), false_rejection_rate
    )
    return LanguageIdentifier(languages, models, temperature, thresholds)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` based on the full ``text``.

    ``lang_pred`` is the language with the lowest ``cross_entropy``, in nats per character; ties are
    broken alphabetically. ``score`` is its calibrated probability among the known languages.
    ``rejected`` means that even this language is a poor fit, so the text is likely in another.

    A null text or one without letters gets ``und``, score 0 and null entropy, and is rejected. The
    same applies to every text if no language was learned. Rows are scored independently, so
    duplicates and nulls in other columns have no effect. Existing columns with the output names are
    overwritten.
    """
    broadcast_identifier = broadcast_with_library(documents.sparkSession, identifier)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return map_slices(broadcast_identifier.value.verdicts, texts, _SLICE_BYTES)

    return add_fields(documents, predict("text"))
