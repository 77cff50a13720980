"""Small synthetic corpora for the tests."""

import random

from gridtally.llm.corpus import SCHEMAS
from gridtally.operators.bounded import create_local_df

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    "kor": "ko ra mi tu sha ne po li".split(),
    "vel": "vé lor ßan ük drei zä wen ois".split(),
    "ури": "ур ис ка мо жде ны ть ля".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Two words",
    "12345 67 !!!",
    "It's they'll  WE'VE   spaced \n\n out\t ",
    "ÄÖÜ İstanbul ǅ straße",
    "no  break   wide\u0085 \nnext　 \x1c separator",
    "漢字かな 交じり文 🙂👩‍👩‍👧 é",
    "nul\x00byte <|endoftext|> end",
    "ab" * 6000,
    "long text " * 40_000,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "score found row file node bucket count kept ids pool _metadata dropped_id".split()
)


def generate_text(lang, num_words, seed):
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    lexicon_rng = random.Random(lang)
    sampling_rng = random.Random(seed)
    lexicon = [
        "".join(lexicon_rng.choices(SYLLABLES[lang], k=1 + n % 4)) for n in range(400)
    ]
    return " ".join(
        sampling_rng.choices(lexicon, [1 / n for n in range(1, 401)], k=num_words)
    )


def documents(spark, texts, langs=None, ids=None):
    """Build a documents DataFrame from `texts`, with extra columns to expose name collisions."""
    ids = range(len(texts)) if ids is None else ids
    rows = zip(ids, texts, langs or [None] * len(texts), strict=True)
    full_rows = [
        (*row, "made-up", len(row[1] or ""), *CONFLICTING_COLUMN_NAMES) for row in rows
    ]
    schema = ", ".join(
        [
            SCHEMAS["documents"],
            *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    return create_local_df(spark, full_rows, schema)


def connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component, given undirected `edges`."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
