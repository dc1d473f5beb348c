"""Language identification with a unigram model of word pieces per language.

All languages share one fixed public vocabulary and differ only in the probabilities of its pieces.
A text's likelihood is summed over all its segmentations by the forward algorithm, so each language
is free to cut the text its own way. The probabilities are fitted by expectation maximisation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.llm.batches import (
    apply_arrow_udf,
    offsets_to_segment_ids,
    sum_segments,
    slice_by_size,
)
from burdenmart.llm.columns import text_or_empty
from burdenmart.llm.lattice import Lattice, PieceTrie
from burdenmart.llm.vocabulary import read_rank_file
from burdenmart.session import materialize, scratch_scope

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_LANGUAGES = 500
PREDICTION_TYPE = "struct<lang: string, score: double>"

_PSEUDO_COUNT = 0.01
_LATTICE_BATCH_BYTES = 256 * 1024
_COUNT_BATCH_BYTES = 4 * 1024 * 1024
_LANGUAGE_BATCH_SIZE = 8


@dataclass(frozen=True)
class LanguageModel:
    """`log_probabilities` has a row per piece of `trie` and a column per language."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """A struct of each whole text's likeliest `lang` and its posterior probability, `score`.

        A tie goes to the first language in sort order. A null text or one without a letter is
        `UNDETERMINED` with score 0, and so is every text if no language was learned. No other
        column is read, and nothing is shuffled.
        """
        return apply_arrow_udf(self.predict_batch, PREDICTION_TYPE, text_or_empty(text))

    def predict_batch(self, texts: pa.Array) -> pa.StructArray:
        """`predict` of one batch without nulls."""
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            joint = self.log_likelihoods(texts.filter(has_letter)) + self.log_priors
            names[has_letter] = np.array(self.languages, object)[joint.argmax(axis=1)]
            scores[has_letter] = 1 / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), scores], ["lang", "score"]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """The log probability of each lower-cased text under each language."""
        chunks, first_chunk = self.trie.chunks(pc.utf8_lower(texts))
        totals = np.zeros((len(texts), len(self.languages)))
        text, chunk, count = _count_pairs(offsets_to_segment_ids(first_chunk), chunks)
        for part, lattice in _iter_lattices(chunks.dictionary, self.trie):
            is_own = (chunk >= part.start) & (chunk < part.stop)
            offsets = np.searchsorted(text[is_own], np.arange(len(texts) + 1))
            for first in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
                some = slice(first, first + _LANGUAGE_BATCH_SIZE)
                per_chunk = lattice.log_likelihoods(self.log_probabilities[:, some])
                terms = per_chunk[chunk[is_own] - part.start] * count[is_own, None]
                totals[:, some] += sum_segments(terms, offsets)
        return totals


def train_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes] | None = None,
    iterations: int = 3,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities and priors to all rows that have a language and a non-empty text.

    `pieces` is a byte-level vocabulary, by default `VOCABULARY_FILE` in `$TOKENIZER_DIR`. Repeated
    rows count each time, and no rows give a model without languages. The texts are reduced once
    to counts of their chunks. Each iteration is a job over those counts that returns at most one
    number per language and piece; more than `MAX_LANGUAGES` languages are an error.
    """
    trie = PieceTrie(read_rank_file(VOCABULARY_FILE) if pieces is None else pieces)
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).where("lang IS NOT NULL AND text != ''")
    with scratch_scope(docs.sparkSession):
        counts = materialize(_count_chunks(labelled, trie))
        n_docs = dict(
            counts.where("chunk IS NULL").select("lang", "n").take(MAX_LANGUAGES + 1)
        )
        if len(n_docs) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
        languages = tuple(sorted(n_docs))
        expected = np.zeros((trie.n_pieces, len(languages)))
        for _ in range(iterations if languages else 0):
            models = dict(zip(languages, _smoothed_log_probabilities(expected).T))
            expected = _compute_expected_counts(
                counts.where("chunk IS NOT NULL"), trie, models
            )
    log_priors = _smoothed_log_probabilities(
        np.array([n_docs[language] for language in languages])
    )
    return LanguageModel(
        trie, languages, log_priors, _smoothed_log_probabilities(expected)
    )


def _count_chunks(labelled: DataFrame, trie: PieceTrie) -> DataFrame:
    """The number `n` of each `chunk` in each `lang`; under a null chunk, that of its documents."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slice_by_size(
                pc.binary_length(whole["text"]).to_numpy(), _COUNT_BATCH_BYTES
            ):
                langs = whole["lang"][part].dictionary_encode()
                chunks, first_chunk = trie.chunks(pc.utf8_lower(whole["text"][part]))
                lang_of_chunk = langs.indices.to_numpy()[
                    offsets_to_segment_ids(first_chunk)
                ]
                lang, chunk, count = _count_pairs(lang_of_chunk, chunks)
                names = langs.dictionary.take(lang)
                found = chunks.dictionary.take(chunk).cast(pa.binary())
                yield pa.record_batch({"lang": names, "chunk": found, "n": count})
                no_chunk = pa.nulls(len(langs.dictionary), pa.binary())
                n_docs = np.bincount(langs.indices.to_numpy())
                yield pa.record_batch(
                    {"lang": langs.dictionary, "chunk": no_chunk, "n": n_docs}
                )

    partial = labelled.mapInArrow(count_chunks, "lang string, chunk binary, n bigint")
    return partial.groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def _compute_expected_counts(
    counts: DataFrame, trie: PieceTrie, models: dict[str, np.ndarray]
) -> np.ndarray:
    """How often each language's model expects each piece in that language's chunks."""
    numbers = {language: number for number, language in enumerate(models)}

    def expect_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(models), trie.n_pieces))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["lang"], language))
                for part, lattice in _iter_lattices(own["chunk"], trie):
                    weights = own["n"].to_numpy()[part]
                    totals[numbers[language]] += lattice.expected_counts(
                        models[language], weights
                    )
        number, piece = np.nonzero(totals)
        yield pa.record_batch(
            {"piece": piece, "number": number, "n": totals[number, piece]}
        )

    partial = counts.mapInArrow(expect_pieces, "piece bigint, number bigint, n double")
    found = partial.groupBy("piece", "number").agg(F.sum("n").alias("n")).toArrow()
    expected = np.zeros((trie.n_pieces, len(models)))
    expected[found["piece"].to_numpy(), found["number"].to_numpy()] = found[
        "n"
    ].to_numpy()
    return expected


def _count_pairs(
    groups: np.ndarray, chunks: pa.DictionaryArray
) -> tuple[np.ndarray, ...]:
    """The distinct pairs of group and chunk number in order, and how often each occurs."""
    keys = groups.astype(np.int64) << 32 | chunks.indices.to_numpy()
    pairs, counts = np.unique(keys, return_counts=True)
    return pairs >> 32, pairs % (1 << 32), counts


def _iter_lattices(
    chunks: pa.Array, trie: PieceTrie
) -> Iterator[tuple[slice, Lattice]]:
    for part in slice_by_size(
        pc.binary_length(chunks).to_numpy(), _LATTICE_BATCH_BYTES
    ):
        yield part, Lattice(chunks[part], trie)


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PSEUDO_COUNT
    return np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
