import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import language
from gridtally.llm.corpus import read_table
from gridtally.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from gridtally.llm.queries import document_languages
from gridtally.llm.texts import to_ragged_bytes
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import to_tuples


def count_phrases_brute_force(text, reference):
    count = 0
    for start in range(0, len(text), language.SEGMENT_BYTES):
        remaining = text[start : start + language.SEGMENT_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in reference:
                length += 1
            count, remaining = count + 1, remaining[length:]
    return count


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 8
    texts = [generate_text(lang, 200, seed) for seed, lang in enumerate(langs)]
    return LanguageModel.fit(
        documents(spark, [*texts, None, "no label"], [*langs, "kor", None])
    )


@settings(deadline=None)
@given(
    st.text("abc ", max_size=80), st.lists(st.text("abcd ", max_size=40), min_size=1)
)
def test_suffix_automaton_phrase_counts_match_brute_force(reference, texts):
    texts = [*texts, texts[0] * 30]
    segments = language.SegmentBatch(*to_ragged_bytes(pa.array(texts)))
    phrase_counts = segments.count_phrases(
        *language.build_suffix_automaton(reference.encode())
    )
    assert phrase_counts.tolist() == [
        count_phrases_brute_force(text, reference) for text in texts
    ]


def test_normalization_is_independent_of_adjacent_texts():
    data, offsets = language.normalize_texts(pa.array(["1 Äb,  c! ", "", "?D", "e"]))
    assert (data.tobytes().decode(), offsets.tolist()) == ("äb c de", [0, 6, 6, 7, 8])


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).filter("held_out")
    rows = predictions_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    assert len(rows) > 200
    assert sum(row.lang == row.lang_pred for row in rows) / len(rows) > 0.97


def test_prediction_uses_full_text(spark, model):
    text = generate_text("kor", 3000, 1) + " " + generate_text("vel", 20_000, 2)
    assert (
        identify_languages(documents(spark, [text]), model).first().lang_pred == "vel"
    )


def test_handles_edge_case_texts_and_duplicate_rows(spark, model):
    ids = [*range(len(EDGE_CASE_TEXTS))] * 2
    rows = identify_languages(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=ids), model
    ).collect()
    assert len(set(rows)) * 2 == len(rows) == len(ids)
    for row in rows:
        has_letters = any(map(str.isalpha, EDGE_CASE_TEXTS[row.doc_id] or ""))
        assert row.lang_pred in (SYLLABLES if has_letters else ["und"])
        assert 0 <= row.score <= has_letters


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, ["the same words"] * 2, ["b", "a"])
    predictions_df = identify_languages(docs_df, LanguageModel.fit(docs_df))
    assert to_tuples(predictions_df.select("lang_pred", "score")) == [("a", 0.0)] * 2


def test_filter_fills_missing_language_and_preserves_other_columns(spark, model):
    docs_df = documents(
        spark,
        [generate_text("ури", 50, 90), generate_text("kor", 50, 91), "42", None],
        [None, "x"] * 2,
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_tuples(filtered_df.select("doc_id", "lang", "score")) == [
        (0, "ури", "score"),
        (1, "x", "score"),
    ]


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, ["words", "42"])
    model = LanguageModel.fit(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert to_tuples(identify_languages(docs_df, model)) == [
        (0, "und", 0.0, None),
        (1, "und", 0.0, None),
    ]
    assert to_tuples(filter_by_language_score(docs_df, model).select("text")) == [
        ("words",)
    ]
