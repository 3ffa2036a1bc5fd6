"""Language identification with one unigram model per language over a shared, fixed subword vocabulary.

Each model assigns a probability to every subword piece. A text's likelihood is summed over all its segmentations,
so no language is tied to a segmentation that favours another (Kudo, "Subword regularization", 2018). The
probabilities are fitted by expectation maximisation; the vocabulary is never changed.

Texts are lowercased and split into words: runs of letters and marks, each prefixed with one space. No piece spans
two words, so the likelihood is a product over words, and a task scores each distinct word once.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from vasculum.llm.arrays import iter_text_slices
from vasculum.llm.frames import (
    BroadcastValue,
    checkpoint_and_clean_shuffle,
    make_temp_column_name,
)
from vasculum.llm.lattice import Lattice, PieceTrie
from vasculum.scaling.ordered import top_n_per_group
from vasculum.sources.scratch import working_tables

UNDETERMINED = "und"
# Every task holds the model in memory: 0.4 MB per language with a vocabulary of 50,000 pieces.
MAX_LANGUAGES = 1_000

# Working memory scales with bytes times languages. These cap that product for each slice of texts and of words.
_TEXT_CELLS = 1 << 24
_LATTICE_CELLS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``log_probabilities`` has one row per piece in ``trie`` and one column per entry in the sorted ``languages``.
    """

    languages: Sequence[str]
    trie: PieceTrie
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text's words under each language. Texts must be non-null."""
        words, text_indices = _words(texts)
        word_slices = iter_text_slices(
            words.dictionary, max(_LATTICE_CELLS // len(self.languages), 1)
        )
        scores = [
            Lattice(self.trie, word_slice).log_likelihoods(self.log_probabilities)
            for word_slice in word_slices
        ]
        scores_by_language = np.concatenate(
            [*scores, np.zeros((0, len(self.languages)))]
        ).T.copy()
        word_ids = words.indices.to_numpy()
        return np.stack(
            [
                np.bincount(text_indices, row[word_ids], len(texts))
                for row in scores_by_language
            ],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_likelihoods = self.log_likelihoods(texts)[has_letters]
            labels[has_letters] = np.array(self.languages, dtype=object)[
                log_likelihoods.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], names=["lang_pred", "score"]
        )


@working_tables()
def fit_language_model(
    labelled: DataFrame,
    pieces: Mapping[bytes, int],
    *,
    docs_per_language: int = 1_000,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using at most ``docs_per_language`` distinct texts per language.

    Texts are sampled by hash. Rows with a null in either column are ignored, duplicate rows count once, and empty
    input produces a model with no languages. ``smoothing`` is the probability mass spread uniformly over all
    pieces, so an unseen piece has the same penalty in every language. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` distinct labels.
    """
    word_counts = checkpoint_and_clean_shuffle(
        _count_words(_sample_per_language(labelled, docs_per_language))
    )
    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )
    trie = PieceTrie(pieces)
    model = LanguageModel(
        languages, trie, np.full((trie.size, len(languages)), -np.log(trie.size))
    )
    for _ in range(iterations if languages else 0):
        broadcast_model = BroadcastValue(labelled.sparkSession, model)
        expected_counts = word_counts.mapInArrow(
            partial(_compute_expected_counts, broadcast_model),
            "language bigint, piece bigint, uses double",
        )
        totals = (
            expected_counts.groupBy("language", "piece")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        piece_counts = np.zeros_like(model.log_probabilities)
        piece_counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = (
            totals["uses"].to_numpy()
        )
        probabilities = (1 - smoothing) * piece_counts / piece_counts.sum(
            axis=0
        ) + smoothing / trie.size
        model = LanguageModel(languages, trie, np.log(probabilities))
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the prediction's posterior probability under a uniform prior.

    Each prediction depends only on the row's full ``text``. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model has no languages. Ties go to the language that sorts first.
    """
    broadcast_model = BroadcastValue(docs.sparkSession, model)
    slice_bytes = _TEXT_CELLS // max(len(model.languages), 4)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                broadcast_model.value.predict, iter_text_slices(batch, slice_bytes)
            )

    prediction_col = make_temp_column_name("prediction")
    output_columns = {
        name: col(prediction_col)[name] for name in ("lang_pred", "score")
    }
    return (
        docs.withColumn(prediction_col, predict("text"))
        .withColumns(output_columns)
        .drop(prediction_col)
    )


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in the texts, each prefixed with a space, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )
    non_empty = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(non_empty).dictionary_encode()
    prefixed_words = pa.DictionaryArray.from_arrays(
        words.indices, pc.utf8_replace_slice(words.dictionary, 0, 0, " ")
    )
    return (
        prefixed_words,
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def _sample_per_language(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """Sample the texts with the lowest hashes in each language.

    Hashes are uniformly distributed, so a language's distinct count gives a threshold to pre-filter on. Only about
    twice the requested number of texts are shuffled and ranked, regardless of how many the language has.
    """
    hashed = (
        labelled.select("lang", "text")
        .dropna()
        .withColumn("lot", shiftrightunsigned(xxhash64("text"), 1))
    )
    hash_threshold = lit(
        (2.0 * docs_per_language + 50) * 2**63
    ) / approx_count_distinct("lot")
    thresholds = checkpoint_and_clean_shuffle(
        hashed.groupBy("lang").agg(hash_threshold.alias("highest_lot"))
    )
    if (num_labels := thresholds.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"{num_labels} different labels, but a model holds at most {MAX_LANGUAGES} languages"
        )
    prefiltered = hashed.join(broadcast(thresholds), "lang").filter(
        "lot <= highest_lot"
    )
    candidates = checkpoint_and_clean_shuffle(
        prefiltered.dropDuplicates(["lang", "lot"])
    )
    sampled_keys = top_n_per_group(
        candidates.select("lang", "lot"), ["lang"], ["lot"], docs_per_language
    )
    return candidates.join(sampled_keys, ["lang", "lot"], "left_semi")


def _count_words(sample: DataFrame) -> DataFrame:
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    _TEXT_CELLS // 4,
                ):
                    words, _ = _words(texts)
                    counts = np.bincount(words.indices.to_numpy())
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "word": words.dictionary,
                            "count": counts,
                        }
                    )

    partial_counts = sample.select("lang", "text").mapInArrow(
        count_words, "lang string, word string, count bigint"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _compute_expected_counts(
    shared: BroadcastValue, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    piece_counts = np.zeros_like(model.log_probabilities)
    for batch in batches:
        for lang_idx, language in enumerate(model.languages):
            lang_batch = batch.filter(pc.equal(batch["lang"], language))
            offset = 0
            for words in iter_text_slices(lang_batch["word"], _LATTICE_CELLS):
                frequencies = lang_batch["count"].slice(offset, len(words)).to_numpy()
                lattice = Lattice(model.trie, words)
                piece_counts[:, lang_idx] += lattice.expected_counts(
                    model.log_probabilities[:, lang_idx], frequencies
                )
                offset += len(words)
    piece_idx, lang_idx = np.nonzero(piece_counts)
    yield pa.record_batch(
        {
            "language": lang_idx,
            "piece": piece_idx,
            "uses": piece_counts[piece_idx, lang_idx],
        }
    )
