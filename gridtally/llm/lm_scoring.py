"""Document scoring with a full-corpus trigram model stored as Elias-Fano tries.

The model is not pruned, so it grows with the corpus. It is sharded by context into bounded-size
files in a shared folder. Scoring routes each token to the task that memory-maps its context's
shard, so no machine loads the entire model. A word too frequent for one trie (a "split word") is
spread over several. Its bigrams are counted globally and stored in follower files that those tries
share.

Every word seen more than once gets a unique id, regardless of corpus size. Singletons share the id
`RARE`, which the model uses to estimate where unseen words occur:
P(word | context) = P(rare | context) P(word | rare).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, nullif

from gridtally.llm import parcels
from gridtally.llm.corpus import compute_frequency_cutoff
from gridtally.llm.ngram_trie import (
    KNESER_NEY_DISCOUNT,
    WORD_BITS,
    Followers,
    Trie,
    deduplicate_keys,
    unpack_trigram_keys,
    pack_trigram_keys,
)
from gridtally.llm.texts import find_run_offsets
from gridtally.llm.vocabulary import (
    FILES_SCHEMA,
    RARE,
    START,
    UNSEEN,
    Batches,
    Vocabulary,
    count_words,
    write_file_atomically,
)
from gridtally.sources.files import SharedFolder
from gridtally.sources.scratch import (
    Staging,
    releasing_shuffles,
    make_scratch_path,
    staging_area,
)

MAX_VOCABULARY_SIZE = (1 << 20) - 2
SHARD_TOKENS = 1_500_000

# Logarithms are summed in fixed point with this unit, so scores do not depend on summation order.
_LOG_UNIT = 2.0**-32
_NULL_ID = -(2**63)
_SUM_COLUMNS = ("doc_id", "n_tokens", "n_known", "log_counts", "log_prob")


@dataclass(frozen=True)
class TrieModel:
    """A trained trigram model. Text is tokenized on ASCII whitespace with A-Z lowercased, and an
    end token is appended. Tokens are identified by a 64-bit hash.
    """

    folder: SharedFolder
    vocabulary: Vocabulary
    shard_tokens: int
    # Split word id -> (number of distinct following words, sum of their continuation counts).
    split_words: dict[int, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        max_broadcast_words: int = MAX_VOCABULARY_SIZE,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TrieModel:
        """Train on the full `text` of every row and write the model to `folder`.

        Null text is treated as empty. At most `max_broadcast_words` words are broadcast, and each
        trie covers about `shard_tokens` tokens. Neither setting affects scores beyond the error
        from the tries' 8-bit quantization.
        """
        spark = docs.sparkSession
        with releasing_shuffles(spark), staging_area(spark) as staging:
            texts = _select_texts(docs, lit(0))
            cutoff = compute_frequency_cutoff(
                count_words(texts, folder), max_broadcast_words
            )
            vocabulary = Vocabulary.read(spark, folder, cutoff, shard_tokens)
            lexicon_files = vocabulary.store_lexicons(spark, staging)
            model = cls(SharedFolder(folder), vocabulary, shard_tokens)

            # Pre-aggregate by trigram hash so that hot contexts reach their shard deduplicated.
            with staging_area(spark) as block_staging:
                partial_counts = vocabulary.map_ids(
                    texts, model._count_trigrams, block_staging
                )
                counts = parcels.delivered(partial_counts).mapInArrow(
                    model._sum_trigrams, parcels.PARCEL_SCHEMA
                )
                counts = staging.write(counts)
            follower_files = model._store_bigrams(counts.where("target < 0"), staging)
            model = model._with_split_words(spark)
            trigrams = parcels.delivered(counts.where("target >= 0"))
            trigrams.mapInArrow(model._write_tries, FILES_SCHEMA).union(
                lexicon_files
            ).union(follower_files).agg(
                lit(cutoff).alias("cutoff"),
                lit(shard_tokens).alias("shard_tokens"),
                F.count("*").alias("files"),
                F.sum("bytes").alias("bytes"),
            ).write.parquet(
                f"{folder}/summary"
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrieModel:
        """Load the model that `train` wrote to `folder`."""
        summary = spark.read.parquet(f"{folder}/summary").first()
        vocabulary = Vocabulary.read(
            spark, folder, summary.cutoff, summary.shard_tokens
        )
        return cls(
            SharedFolder(folder), vocabulary, summary.shard_tokens
        )._with_split_words(spark)

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return self.vocabulary.tokens

    @property
    def types(self) -> int:
        """The number of distinct training tokens."""
        return self.vocabulary.types

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `n_tokens`, `n_known`, `base_score` and `score` for each `doc_id`.

        `n_known` counts the tokens seen in training. `score` is the model's log10 probability of
        the full text, and `base_score` is the baseline from an add-one unigram model of the same
        corpus. Null or empty text consists of the end token only. Rows with the same id, including
        null, are scored as one document. Other columns are ignored, and empty input returns an
        empty result. A model trained on no text contains only the unknown word and scores
        everything 0. Scores are computed eagerly and written to scratch storage.
        """
        spark = docs.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        texts = _select_texts(docs, coalesce("doc_id", lit(_NULL_ID)))
        with releasing_shuffles(spark), staging_area(spark) as block_staging:
            queries = parcels.delivered(
                self.vocabulary.map_ids(texts, self._ask, block_staging), whole=False
            )
            partial_scores = queries.mapInArrow(
                lambda batches: self._answer(batches, num_partitions),
                parcels.PARCEL_SCHEMA,
            )
            totals = parcels.delivered(partial_scores).mapInArrow(
                _sum_document_scores, ", ".join(f"{c} long" for c in _SUM_COLUMNS)
            )
            totals = Staging(make_scratch_path(spark, "scores")).write(totals)
        normaliser = col("n_tokens") * math.log10(self.tokens + self.types + 1)
        return totals.select(
            nullif("doc_id", lit(_NULL_ID)).alias("doc_id"),
            "n_tokens",
            "n_known",
            (col("log_counts") * _LOG_UNIT - normaliser).alias("base_score"),
            (col("log_prob") * _LOG_UNIT).alias("score"),
        )

    def _store_bigrams(self, partial_counts: DataFrame, staging: Staging) -> DataFrame:
        """Aggregate and write the split words' continuation counts, and return the files written."""
        counts = parcels.delivered(partial_counts).mapInArrow(
            _sum_bigram_counts, "last long, word long, n long"
        )
        bigrams = staging.write(counts)
        path = self.folder.path("split_words")
        aggregations = F.count("*").alias("followers"), F.sum("n").alias("total")
        bigrams.groupBy("last").agg(*aggregations).write.parquet(path)
        with_totals = bigrams.join(
            broadcast(partial_counts.sparkSession.read.parquet(path)), "last"
        )
        part = col("word") % (floor(col("followers") / self.shard_tokens) + 1)
        by_part = with_totals.select("last", part.alias("part"), "word", "n").groupBy(
            "last", "part"
        )
        return staging.write(
            by_part.applyInArrow(lambda rows: self._write_followers(rows), FILES_SCHEMA)
        )

    def _with_split_words(self, spark: SparkSession) -> TrieModel:
        """Return a copy with the split word totals collected; there are fewer of them than tries."""
        rows = spark.read.parquet(self.folder.path("split_words")).collect()
        return replace(
            self, split_words={row.last: (row.followers, row.total) for row in rows}
        )

    def _shards(self, keys: np.ndarray) -> np.ndarray:
        """Return each trigram's shard, range-partitioned by the id of its last context word.

        A word too frequent for one trie is spread over several, salted by the word before it.
        """
        first_word, last_word, _ = unpack_trigram_keys(keys)
        token_offset, count = self.vocabulary.spans(last_word)
        return token_offset // self.shard_tokens + first_word % (
            count // self.shard_tokens + 1
        )

    def _spread(self, keys: np.ndarray) -> np.ndarray:
        return (pd.util.hash_array(keys) % (self.tokens // self.shard_tokens + 1)).view(
            np.int64
        )

    def _split_bigrams(
        self, last_words: np.ndarray, words: np.ndarray
    ) -> Iterator[tuple]:
        """Yield corpus-wide estimates for the bigrams of split words, as in `SplitBigrams`."""
        for start, end in pairwise(find_run_offsets(last_words).tolist()):
            if (last_word := int(last_words[start])) not in self.split_words:
                continue
            n_followers, total = self.split_words[last_word]
            next_words = words[start:end]
            counts = np.zeros(end - start, np.int64)
            parts = next_words % (n_followers // self.shard_tokens + 1)
            for part in np.unique(parts):
                if self.folder.holds(
                    file_name := _followers_file_name(last_word, part)
                ):
                    in_part = parts == part
                    counts[in_part] = Followers(self.folder.mapped(file_name)).counts(
                        next_words[in_part]
                    )
            discounted_prob = np.maximum(counts - KNESER_NEY_DISCOUNT, 0) / total
            backoff = KNESER_NEY_DISCOUNT * n_followers / total
            yield slice(start, end), discounted_prob + backoff * self.vocabulary[
                next_words
            ], backoff

    def _count_trigrams(
        self, _: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        keys = _trigrams(np.where(ids == UNSEEN, RARE, ids), offsets)
        keys, inverse = deduplicate_keys(keys["context"], keys["word"])
        hashes = pd.util.hash_array(keys["context"]).view(np.int64) ^ keys["word"]
        return parcels.serialize_parcels(
            self._spread(hashes), keys["context"], keys["word"], np.bincount(inverse)
        )

    def _sum_trigrams(self, batches: Batches) -> Batches:
        """Yield trigram counts by shard, and split words' continuation counts with targets < 0."""
        for _, chunks in parcels.deserialize_parcels(batches, 3):
            keys, counts = _sum_trigram_counts(chunks)
            yield parcels.serialize_parcels(
                self._shards(keys), keys["context"], keys["word"], counts
            )
            _, last_word, word = unpack_trigram_keys(keys)
            is_split = self.vocabulary.counts(last_word) >= self.shard_tokens
            bigrams, counts = np.unique(
                last_word[is_split] << WORD_BITS | word[is_split], return_counts=True
            )
            yield parcels.serialize_parcels(-1 - self._spread(bigrams), bigrams, counts)

    def _write_tries(self, batches: Batches) -> Batches:
        for shard, chunks in parcels.deserialize_parcels(batches, 3):
            content = Trie.encode(
                *_sum_trigram_counts(chunks), self.vocabulary, self._split_bigrams
            )
            yield write_file_atomically(self.folder, _trie_file_name(shard), content)

    def _write_followers(self, bigrams: pa.Table) -> pa.Table:
        last_word, part, words, counts = (
            c.to_numpy() for c in bigrams.sort_by("word").columns
        )
        content = Followers.encode(words, counts)
        return pa.table(
            write_file_atomically(
                self.folder, _followers_file_name(last_word[0], part[0]), content
            )
        )

    def _ask(
        self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        keys = _trigrams(ids, offsets)
        token_doc_ids = np.repeat(doc_ids, np.diff(offsets))
        return parcels.serialize_parcels(
            self._shards(keys), token_doc_ids, keys["context"], keys["word"]
        )

    def _answer(self, batches: Batches, num_partitions: int) -> Batches:
        for shard, chunks in parcels.deserialize_parcels(batches, 3):
            file_name = _trie_file_name(shard)
            trie_buffer = (
                self.folder.mapped(file_name) if self.folder.holds(file_name) else None
            )
            for doc_ids, context, word in chunks:
                terms = self._terms(trie_buffer, context, word)
                starts = find_run_offsets(doc_ids)[:-1]
                totals = (
                    np.add.reduceat(term, starts, dtype=np.int64) for term in terms
                )
                partition_ids = pd.util.hash_array(doc_ids[starts]) % num_partitions
                yield parcels.serialize_parcels(
                    partition_ids.view(np.int64), doc_ids[starts], *totals
                )

    def _terms(
        self, trie_buffer: pa.Buffer | None, context: np.ndarray, word: np.ndarray
    ) -> tuple:
        """Return each token's contribution to its document's `_SUM_COLUMNS` totals."""
        is_rare = (word == RARE) | (word == UNSEEN)
        counts = np.where(word == RARE, 1, self.vocabulary.counts(word))
        keys, inverse = deduplicate_keys(context, np.where(is_rare, RARE, word))
        log_prob = _to_fixed_point(self._log_probabilities(trie_buffer, keys))[inverse]
        singletons = self.vocabulary.singletons
        uniform_mass = (KNESER_NEY_DISCOUNT * singletons + 1) / (singletons + 1)
        prob_given_rare = (
            counts[is_rare] * (1 - KNESER_NEY_DISCOUNT) + uniform_mass
        ) / (singletons + 1)
        log_prob[is_rare] += _to_fixed_point(np.log10(prob_given_rare))
        return (
            np.ones(len(word), bool),
            counts > 0,
            _to_fixed_point(np.log10(counts + 1)),
            log_prob,
        )

    def _log_probabilities(
        self, trie_buffer: pa.Buffer | None, keys: np.ndarray
    ) -> np.ndarray:
        if trie_buffer is not None:
            return Trie(trie_buffer).log_probabilities(
                keys, self.vocabulary, self._split_bigrams
            )
        _, last_word, word = unpack_trigram_keys(keys)
        probabilities = self.vocabulary[word]
        for span, bigram_probs, _ in self._split_bigrams(last_word, word):
            probabilities[span] = bigram_probs
        return np.log10(probabilities)


def _trie_file_name(shard: int) -> str:
    return f"tries/{shard}.arrow"


def _followers_file_name(last_word: int, part: int) -> str:
    return f"followers/{last_word}-{part}.arrow"


def _select_texts(docs: DataFrame, doc_id: Column) -> DataFrame:
    text = coalesce("text", lit("")).cast("binary")
    return docs.select(doc_id.cast("bigint").alias("doc_id"), text.alias("text"))


def _trigrams(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the trigram ending at each of the ragged `ids`; unseen context words map to `RARE`."""
    last_word = np.roll(np.where(ids == UNSEEN, RARE, ids), 1)
    last_word[offsets[:-1]] = START
    first_word = np.roll(last_word, 1)
    first_word[offsets[:-1]] = START
    return pack_trigram_keys(first_word, last_word, ids)


def _to_fixed_point(logarithms: np.ndarray) -> np.ndarray:
    return np.rint(logarithms / _LOG_UNIT).astype(np.int64)


def _sum_by_first_column(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Group by the first column and sum the other columns, sorted by key."""
    totals = []
    for chunk in chunks:
        columns = np.concatenate([*totals, chunk], axis=1)
        columns = columns.take(np.argsort(columns[0], stable=True), axis=1)
        starts = find_run_offsets(columns[0])[:-1]
        totals = [
            np.vstack(
                [columns[0, starts], np.add.reduceat(columns[1:], starts, axis=1)]
            )
        ]
    return totals[0]


def _sum_trigram_counts(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate (context, word, count) chunks into sorted, distinct trigrams and total counts."""
    context, word, counts = np.hstack([*chunks])
    keys, inverse = deduplicate_keys(context, word)
    return keys, np.bincount(inverse, counts).astype(np.int64)


def _sum_bigram_counts(batches: Batches) -> Batches:
    for _, chunks in parcels.deserialize_parcels(batches, 2):
        bigrams, counts = _sum_by_first_column(chunks)
        yield pa.record_batch(
            [*np.divmod(bigrams, 1 << WORD_BITS), counts], ["last", "word", "n"]
        )


def _sum_document_scores(batches: Batches) -> Batches:
    for _, chunks in parcels.deserialize_parcels(batches, len(_SUM_COLUMNS)):
        yield pa.record_batch(list(_sum_by_first_column(chunks)), list(_SUM_COLUMNS))
