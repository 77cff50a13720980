import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import parcels
from gridtally.llm.elias_fano import EliasFano
from gridtally.llm.lm_scoring import TrieModel
from gridtally.llm.ngram_trie import KNESER_NEY_DISCOUNT, Trie, pack_trigram_keys
from gridtally.llm.queries import language_model_scores
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_tuples

TRAINING_TEXTS = [
    *(generate_text("kor", 120, seed) for seed in range(25)),
    None,
    "Upper CASE Ä",
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[:3],
    generate_text("kor", 200, 77),
    generate_text("vel", 30, 1),
    "upper case ä",
    *EDGE_CASE_TEXTS,
]


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceLanguageModel:
    """Unquantised, dict-based model with the same smoothing; words seen once count as rare."""

    def __init__(self, texts):
        self.counts = Counter(token for text in texts for token in tokens(text))
        self.rare = sum(count == 1 for count in self.counts.values())
        self.following = defaultdict(Counter)
        for ngram, count in Counter(
            ngram for text in texts for ngram in self.trigrams(text)
        ).items():
            self.following[ngram[:2]][ngram[2]] += count
            self.following[ngram[1:2]][ngram[2]] += 1

    def trigrams(self, text):
        words = [
            "start",
            "start",
            *(t if self.counts[t] > 1 else "rare" for t in tokens(text)),
        ]
        return zip(words, words[1:], words[2:])

    def probability(self, ngram):
        if len(ngram) == 1:
            return self.counts.get(ngram[0], self.rare + 1) / (self.counts.total() + 1)
        next_counts = self.following.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not next_counts:
            return backoff_prob
        return (
            max(next_counts[ngram[-1]] - KNESER_NEY_DISCOUNT, 0)
            + KNESER_NEY_DISCOUNT * len(next_counts) * backoff_prob
        ) / next_counts.total()

    def score(self, text):
        uniform_mass = (KNESER_NEY_DISCOUNT * self.rare + 1) / (self.rare + 1)
        token_counts = (self.counts[token] for token in tokens(text))
        rare_probs = (
            (count * (1 - KNESER_NEY_DISCOUNT) + uniform_mass) / (self.rare + 1)
            for count in token_counts
            if count < 2
        )
        trigram_counts = Counter(self.trigrams(text)).items()
        return sum(
            n * math.log10(self.probability(ngram)) for ngram, n in trigram_counts
        ) + sum(map(math.log10, rare_probs))

    def base(self, text):
        token_counts = [self.counts[token] for token in tokens(text)]
        smoothed_total = self.counts.total() + len(self.counts) + 1
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts),
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**50), min_size=1, max_size=400))
def test_elias_fano_access_and_successor(values):
    values = np.sort(values)
    encoded = EliasFano(EliasFano.encode(values))
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**55]])
    positions, is_match = encoded.successor(targets)
    assert positions.tolist() == values.searchsorted(targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_trie_is_compact_and_probabilities_sum_to_one():
    word_ids = np.minimum(np.random.default_rng(0).zipf(1.2, (3, 200_000)), 4999)
    keys, counts = np.unique(pack_trigram_keys(*word_ids), return_counts=True)
    unigrams = np.full(5000, 1 / 5000)
    encoded = Trie.encode(keys, counts, unigrams)
    assert encoded.size < 6 * len(keys)
    for context in [(1, 1), (7, 2), (0, 3), (0, 0)]:
        log_prob = Trie(encoded).log_probabilities(
            pack_trigram_keys(*context, np.arange(5000)), unigrams
        )
        assert (10**log_prob).sum() == pytest.approx(1, abs=0.03)


def test_parcel_serialization_round_trip(monkeypatch):
    monkeypatch.setattr(parcels, "RECORDS_AT_ONCE", 2)
    targets = np.array([5, -1, 5, 70_000])
    values = np.array([-(2**63), 1, 2**63 - 1, 0])
    batches = [
        parcels.serialize_parcels(targets[:0], values[:0]),
        parcels.serialize_parcels(targets, values),
    ]
    deserialized = {
        target: np.hstack([*parts]).tolist()
        for target, parts in parcels.deserialize_parcels(batches, 1)
    }
    assert deserialized == {-1: [[1]], 5: [[-(2**63), 2**63 - 1]], 70_000: [[0]]}


def test_scores_match_reference_model_within_quantization_error(spark, tmp_path):
    TrieModel.train(documents(spark, TRAINING_TEXTS), str(tmp_path))
    rows = sorted(
        TrieModel.load(spark, str(tmp_path))
        .score(documents(spark, SCORING_TEXTS))
        .collect()
    )
    reference = ReferenceLanguageModel(TRAINING_TEXTS)
    for row, text in zip(rows, SCORING_TEXTS, strict=True):
        assert row[1:4] == pytest.approx(reference.base(text), rel=1e-9)
        assert row.score == pytest.approx(
            reference.score(text), abs=0.01 * row.n_tokens
        )


def test_small_shards_and_small_vocabulary_preserve_counts(spark, tmp_path):
    model = TrieModel.train(
        documents(spark, TRAINING_TEXTS), str(tmp_path), 20, shard_tokens=100
    )
    assert (
        len([*tmp_path.glob("tries/*")]) > 20
        and len([*tmp_path.glob("lexicons/*")]) > 1
    )
    reference = ReferenceLanguageModel(TRAINING_TEXTS)
    rows = sorted(model.score(documents(spark, SCORING_TEXTS)).collect())
    assert model.tokens == reference.counts.total()
    for row, text in zip(rows, SCORING_TEXTS, strict=True):
        assert row[1:4] == pytest.approx(reference.base(text), rel=1e-9)
    assert rows[3].score == pytest.approx(reference.score(SCORING_TEXTS[3]), rel=0.1)

    duplicate_id_rows = sorted(
        model.score(
            documents(spark, SCORING_TEXTS[3:4] * 3, ids=[7, 7, None])
        ).collect(),
        key=str,
    )
    assert duplicate_id_rows == [
        (7, *(2 * value for value in rows[3][1:])),
        (None, *rows[3][1:]),
    ]


@pytest.mark.parametrize("shard_tokens", [10, 100])
def test_words_split_across_shards_are_smoothed_with_global_counts(
    spark, tmp_path, shard_tokens
):
    TrieModel.train(
        documents(spark, TRAINING_TEXTS), str(tmp_path), shard_tokens=shard_tokens
    )
    texts = [
        *SCORING_TEXTS,
        *(generate_text("kor", 4, seed) for seed in range(100, 300)),
    ]
    rows = sorted(
        TrieModel.load(spark, str(tmp_path)).score(documents(spark, texts)).collect()
    )
    reference = ReferenceLanguageModel(TRAINING_TEXTS)
    for row, text in zip(rows, texts, strict=True):
        assert row.score == pytest.approx(
            reference.score(text), abs=0.005 * row.n_tokens
        )


@pytest.mark.parametrize("broadcast, shard_tokens", [(20, 10_000), (0, 100)])
def test_words_outside_broadcast_vocabulary_keep_their_ngrams(
    spark, tmp_path, broadcast, shard_tokens
):
    passage = " ".join(f"w{index}" for index in range(60))
    training_texts = [*TRAINING_TEXTS, passage, passage]
    texts = [passage, *SCORING_TEXTS]
    TrieModel.train(
        documents(spark, training_texts), str(tmp_path), broadcast, shard_tokens
    )
    rows = sorted(
        TrieModel.load(spark, str(tmp_path)).score(documents(spark, texts)).collect()
    )
    reference = ReferenceLanguageModel(training_texts)
    for row, text in zip(rows, texts, strict=True):
        assert row[1:4] == pytest.approx(reference.base(text), rel=1e-9)
        assert row.score == pytest.approx(
            reference.score(text), abs=0.01 * row.n_tokens
        )


def test_trie_distinguishes_max_width_word_ids():
    class UniformUnigrams:
        def __getitem__(self, ids):
            return np.full(len(ids), 1 / 8)

    def compute_scores(ids):
        sampled_ids = ids[np.random.default_rng(0).integers(8, size=(3, 400))]
        keys, counts = np.unique(
            pack_trigram_keys(*sampled_ids[:, :200]), return_counts=True
        )
        trie = Trie(Trie.encode(keys, counts, UniformUnigrams()))
        return trie.log_probabilities(
            np.unique(pack_trigram_keys(*sampled_ids)), UniformUnigrams()
        ).tolist()

    assert compute_scores(np.arange(1, 9) * 2**28 - 1) == compute_scores(np.arange(8))


def test_model_outperforms_baseline_on_held_out_documents(spark, medium_dir):
    rows = language_model_scores(spark, medium_dir).filter("held_out").collect()
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)
    assert sum(row.score > row.base_score for row in rows) > 0.7 * len(rows)


def test_handles_empty_training_set(spark, tmp_path):
    model = TrieModel.train(documents(spark, []), str(tmp_path))
    assert model.score(documents(spark, [])).isEmpty()
    assert to_tuples(model.score(documents(spark, ["a b"]))) == [(0, 3, 0, 0.0, 0.0)]
