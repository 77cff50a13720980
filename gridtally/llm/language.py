"""Language identification by cross-parsing.

A suffix automaton accepts every substring of a language's reference text. It is used to split an
input text into the longest phrases found in the reference, and the cost of encoding those phrases
estimates the cross entropy of the two texts (Ziv and Merhav, "A Measure of Relative Entropy between
Individual Sequences", 1993). The language with the lowest cost is predicted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    row_number,
    struct,
    xxhash64,
)

from gridtally.llm.corpus import sanitize_text
from gridtally.llm.texts import (
    iter_block_slices,
    to_ragged_bytes,
    lengths_to_offsets,
    release_memory,
    offsets_to_row_indices,
)

UNDETERMINED = "und"
MIN_SCORE = 0.01
SAMPLE_DOCUMENTS = 250
REFERENCE_BYTES = 1 << 16
MODEL_BYTES = 1 << 22
SEGMENT_BYTES = 256

_BLOCK_BYTES = 2 << 20
_LETTER_PATTERN = r"\p{L}"
_SPACE, _PADDING = 0x20, 0x00
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_AUTOMATA_SCHEMA = "lang string, length bigint, source array<int>, symbol array<int>, target array<int>"


@dataclass(frozen=True)
class LanguageModel:
    """Suffix automata, broadcast as an Arrow table with one row of transitions per language."""

    automata: Broadcast

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        reference_bytes: int = REFERENCE_BYTES,
    ) -> LanguageModel:
        """Fit on the (`text`, `lang`) rows that have a language and at least one letter.

        Each language's reference text is built from equal shares of up to `sample_documents`
        distinct texts, sampled by hash. It is capped at `reference_bytes`, or less if the combined
        references would exceed `MODEL_BYTES`, which bounds the broadcast size.
        """
        valid_docs = (
            labelled_docs.select("lang", sanitize_text())
            .dropna()
            .filter(col("text").rlike(_LETTER_PATTERN))
        )
        hashed = valid_docs.withColumn("draw", xxhash64("text"))
        rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
        ranked = hashed.select("lang", "draw").distinct().withColumn("rank", rank)
        sampled_hashes = ranked.filter(col("rank") <= sample_documents)
        hash_cutoffs = (
            sampled_hashes.groupBy("lang")
            .agg(F.max("draw").alias("last_draw"))
            .toArrow()
        )
        max_bytes = max(
            1, min(reference_bytes, MODEL_BYTES // max(1, len(hash_cutoffs)))
        )

        spark = labelled_docs.sparkSession
        sample = (
            hashed.join(broadcast(spark.createDataFrame(hash_cutoffs)), "lang")
            .filter(col("draw") <= col("last_draw"))
            .select("lang", "draw", "text")
            .distinct()
        )
        automata = sample.groupBy("lang").applyInArrow(
            lambda rows: _train_automaton(rows, max_bytes), _AUTOMATA_SCHEMA
        )
        return cls(spark.sparkContext.broadcast(automata.toArrow().sort_by("lang")))

    @property
    def languages(self) -> list[str]:
        """The model's languages in sorted order."""
        return self.automata.value["lang"].to_pylist()

    def identify(self, text_col: str = "text") -> Column:
        """Return a struct column of `lang_pred`, `score` and `bits_per_byte` for each full text.

        The score, from 0 to 1, is the best language's relative cost reduction over the second
        best. A single-language model uses a baseline of one phrase per byte instead. Ties resolve
        to the first language in sorted order and score 0. Null texts and texts without letters are
        `und` with score 0, as are all texts if the model has no languages.
        """
        automata = self.automata

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        def cross_parse(texts: pa.Array) -> pa.Array:
            blocks = iter_block_slices(texts, _BLOCK_BYTES)
            predictions = pa.concat_arrays(
                [_predict_languages(texts[rows], automata.value) for rows in blocks]
            )
            release_memory()
            return predictions

        # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
        return cross_parse.asNondeterministic()(sanitize_text(text_col))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and the `LanguageModel.identify` fields for each row, including duplicates.

    Predictions depend only on the text. Empty input returns an empty result.
    """
    return docs.select("doc_id", model.identify().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least `min_score`, filling null `lang` with the prediction.

    All other values and columns are unchanged. If the model has no languages, only rows whose text
    contains no letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    scored = docs.select(struct("*").alias("row"), model.identify().alias("found"))
    labelled_row = col("row").withField("lang", coalesce("row.lang", "found.lang_pred"))
    return scored.filter(col("found.score") >= min_score).select(
        inline(array(labelled_row))
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return the automaton's transitions as source, symbol and target arrays; 0 is the start state."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = transitions[state][symbol]
        if max_lengths[next_state] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == next_state:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3).T


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased UTF-8 bytes and offsets, collapsing runs of ASCII non-letters to a space."""
    data, offsets = to_ragged_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NON_LETTER_TO_SPACE), np.uint8)
    after_space = np.append(True, data == _SPACE)
    after_space[offsets] = True
    extra_spaces = np.flatnonzero(after_space[:-1] & (data == _SPACE))
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


class SegmentBatch:
    """Texts split into padded segments of `SEGMENT_BYTES` for vectorized parsing.

    Phrases cannot cross segment boundaries, which adds about the same cost for every language.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.lengths = np.diff(offsets)
        segment_offsets = lengths_to_offsets(-(-self.lengths // SEGMENT_BYTES))
        self.owners = offsets_to_row_indices(segment_offsets)
        index_in_text = np.arange(len(self.owners)) - segment_offsets[self.owners]
        segment_lengths = np.minimum(
            self.lengths[self.owners] - index_in_text * SEGMENT_BYTES, SEGMENT_BYTES
        )
        padded = np.full((len(segment_lengths), SEGMENT_BYTES), _PADDING, np.uint8)
        padded[
            np.arange(SEGMENT_BYTES, dtype=np.int16)
            < segment_lengths.astype(np.int16)[:, None]
        ] = data
        self.steps = np.ascontiguousarray(padded.T)

    def count_phrases(
        self, source: np.ndarray, symbol: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Count the longest-match phrases in each text; an unknown byte counts as one phrase."""
        alphabet = np.union1d(symbol, [_PADDING])
        width = len(alphabet) + 1
        byte_to_column = np.full(256, width - 1, np.int32)
        byte_to_column[alphabet] = np.arange(len(alphabet))
        # Each entry is twice the offset of the next state's row, plus 1 if a new phrase starts.
        restart_row = np.ones(width, np.int32)
        restart_row[byte_to_column[symbol[source == 0]]] += (
            2 * width * target[source == 0]
        )
        restart_row[byte_to_column[_PADDING]] = 0
        transition_table = np.tile(restart_row, (target.max(initial=0) + 1, 1))
        transition_table[source, byte_to_column[symbol]] = 2 * width * target + (
            source == 0
        )

        entry, phrase_counts = np.zeros((2, len(self.owners)), np.int32)
        for symbols in self.steps:
            entry = transition_table.take((entry >> 1) + byte_to_column.take(symbols))
            phrase_counts += entry & 1
        return np.bincount(self.owners, phrase_counts, len(self.lengths))


def _train_automaton(sample: pa.Table, max_bytes: int) -> pa.Table:
    data, offsets = normalize_texts(sample.sort_by("draw")["text"].combine_chunks())
    texts = sorted(np.split(data, offsets[1:-1]), key=len)
    reference = b""
    for i, text in enumerate(texts):
        excerpt_length = min(
            len(text), (max_bytes - len(reference)) // (len(texts) - i)
        )
        # Sample the middle of the text, which is least likely to be a header or a licence line.
        start = (len(text) - excerpt_length) // 2
        reference += text[start : start + excerpt_length].tobytes()
    edges = ([values] for values in build_suffix_automaton(reference))
    column_names = ["lang", "length", "source", "symbol", "target"]
    return pa.table([sample["lang"][:1], [len(reference)], *edges], column_names)


def _predict_languages(texts: pa.Array, automata: pa.Table) -> pa.Array:
    labels = pa.array([*automata["lang"].to_pylist(), UNDETERMINED])
    is_scorable = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(False) & (
        len(automata) > 0
    )
    best_index = np.zeros(len(texts), int)
    score = 0.0
    entropy = np.zeros(len(texts))
    if is_scorable.any():
        segments = SegmentBatch(*normalize_texts(texts))
        lengths = np.maximum(segments.lengths, 1)
        edges = zip(automata["source"], automata["symbol"], automata["target"])
        phrase_counts = [
            segments.count_phrases(*(e.values.to_numpy() for e in row)) for row in edges
        ]
        # A phrase is encoded as its position in the reference text and its length.
        phrase_bits = np.log2(np.maximum(automata["length"].to_numpy(), 1)) + math.log2(
            SEGMENT_BYTES
        )
        costs = np.maximum(phrase_counts, 1) * phrase_bits[:, None] / lengths
        best_index = costs.argmin(axis=0)
        entropy = costs.min(axis=0)
        score = 1 - entropy / (
            np.sort(costs, axis=0)[1] if len(automata) > 1 else phrase_bits[0]
        )
    fields = {
        "lang_pred": labels.take(np.where(is_scorable, best_index, len(automata))),
        "score": pa.array(np.where(is_scorable, score, 0.0)),
        "bits_per_byte": pa.array(entropy, mask=~is_scorable),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
