import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from gridtally.llm.corpus import read_table
from gridtally.llm.kneser_ney import KneserNeyModel
from gridtally.llm.quality import classify_quality
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


def trigrams(text):
    words = (text or "").encode().translate(None, b",.").split()
    tokens = [
        (word, repeat_index)
        for word, run in groupby(words)
        for repeat_index, _ in enumerate(run)
    ]
    padded = ["start", "start", *tokens, "end"]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in trigrams(text))
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[order] = [0] + [
                d if 0 < d < k else k / 2 for k, d in enumerate(estimates, 1)
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        next_counts = self.following.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not next_counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in next_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text):
        ngram_counts = Counter(trigrams(text))
        log_prob = sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(-log_prob / ngram_counts.total())


def test_perplexities_match_reference_model(spark, tmp_path):
    langs = ["kor", "vel", None] * 6
    training_texts = [
        generate_text(lang or "ури", 150, seed) for seed, lang in enumerate(langs)
    ]
    model = KneserNeyModel.fit(
        documents(spark, training_texts, langs), str(tmp_path / "model")
    )
    reference_models = {
        lang: ReferenceKneserNeyModel(training_texts[offset::3])
        for offset, lang in enumerate(langs[:3])
    }
    vocabulary = [*reference_models["kor"].following[()], "unknown"]
    assert sum(
        reference_models["kor"].probability(("start", "start", w)) for w in vocabulary
    ) == pytest.approx(1)

    texts = [
        *training_texts[:3],
        *(generate_text("kor", 80, seed) for seed in range(50, 56)),
        *EDGE_CASE_TEXTS,
    ]
    doc_langs = (langs * 2)[: len(texts)]
    rows = sorted(model.perplexities(documents(spark, texts, doc_langs)).collect())
    for row, text, lang in zip(rows, texts, doc_langs, strict=True):
        assert (row.lang, row.n_tokens) == (lang, len(trigrams(text)))
        assert row.perplexity == pytest.approx(reference_models[lang].perplexity(text))


def test_accuracy_on_held_out_labels(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    trusted_df = labels_df.filter("quality = 1 AND doc_id % 4 != 0")
    classified_df = classify_quality(
        read_table(spark, medium_dir, "documents"), trusted_df
    )
    rows = classified_df.join(labels_df.exceptAll(trusted_df), "doc_id").collect()
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert sum(high_quality_kept) / len(high_quality_kept) > 0.97
    assert sum(low_quality_kept) / len(low_quality_kept) < 0.15


def test_classifies_edge_case_rows(spark):
    clean_texts = [generate_text("kor", 200, seed) for seed in range(30)]
    common_word = clean_texts[0].split()[0]
    # Synthetic low-quality documents.
    low_quality_texts = [
        f"{common_word} " * 200,
        clean_texts[0].upper().replace(" ", "!! "),
        None,
        "",
        " . , ",
    ]
    unlabeled_texts = [
        generate_text("vel", 50, 1),
        "no language",
        *[generate_text("kor", 9000, 99)] * 3,
    ]
    langs = ["kor"] * 35 + ["vel", None, "kor", "kor", "kor"]
    docs_df = documents(
        spark,
        clean_texts + low_quality_texts + unlabeled_texts,
        langs,
        [*range(38), 37, None],
    )
    kept_by_doc_id = dict(
        classify_quality(docs_df, docs_df.filter("doc_id < 30"))
        .select("doc_id", "kept")
        .collect()
    )
    assert kept_by_doc_id == {
        doc_id: doc_id not in range(30, 35) for doc_id in [*range(38), None]
    }


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert classify_quality(empty_df, empty_df).isEmpty()
