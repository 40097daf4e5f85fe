"""Tests for language identification against a brute-force n-gram reference, on synthetic texts."""

import pytest

from tests.llm import plain
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    make_corpus,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted
from tillbook.llm.language import identify_languages, fit_profiles

EXAMPLES = {
    "en": [
        "The quick brown fox jumps over the lazy dog.",
        "What is the weather like there?",
    ],
    "de": [
        "Der schnelle Fuchs springt über den müden Hund.",
        "Wie ist das Wetter draußen?",
    ],
    "hi": ["नमस्ते दुनिया, आज मौसम कैसा है"],
    "zh": ["".join(map(chr, range(0x4E00, 0x5600))) + " 𠀀𠀁"],
    "twin": ["zzz"],
    "Twin": ["zzz"],
}


def test_predictions_match_reference(spark):
    rows = [(text, lang, None) for lang, texts in EXAMPLES.items() for text in texts]
    rows += [(None, "en", None), ("123", "digits", None), ("the the the", None, None)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    profiles = fit_profiles(
        with_conflicting_columns(make_df(spark, rows * 2, DOCUMENT_SCHEMA)), size=60
    )
    assert profiles.languages == tuple(sorted(EXAMPLES))

    texts = [text for texts in EXAMPLES.values() for text in texts]
    texts += [
        "THE OTHER dog",
        "über_den1Hund",
        "Жук",
        "the " * 50_000 + "das Wetter " * 90_000,
    ]
    texts += [None, "", "12 ?!", "́"]
    actual = collect_by_id(
        identify_languages(make_corpus(spark, dict(enumerate(texts))), profiles, top=25)
    )
    reference_profiles = {
        lang: plain.ranked_ngrams(texts, 60) for lang, texts in EXAMPLES.items()
    }
    for doc_id, text in enumerate(texts):
        language, score = plain.predict_language(text, reference_profiles, 25, 60)
        assert actual[doc_id] == {"lang_pred": language, "score": pytest.approx(score)}


def test_predicts_undetermined_without_labeled_examples(spark):
    docs = make_df(spark, [(1, "some text", None, None)], DOCUMENT_SCHEMA)
    assert collect_sorted(identify_languages(docs, fit_profiles(docs))) == [
        (1, "und", 0)
    ]
