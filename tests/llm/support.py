"""Small synthetic corpora and shared helpers for the tests."""

import random
from itertools import combinations

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ".split()
_COMMON_WORDS = "the of and to in is that it".split()

# Nulls, blank and very long texts, duplicate rows and duplicate IDs.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n \n"),
    (4, "one"),
    (-5, "Ünï 日本語 😀 é \x00 <|endoftext|>  it's\r\n\n"),
    (2**62, " ".join(f"w{n}" for n in range(60_000))),
    (7, "a row that is there twice"),
    (7, "a row that is there twice"),
    (8, "the lesser of two texts"),
    (8, "the other of two texts"),
    (None, "a row without an id"),
    (None, "a row without an id"),
    (None, None),
]

# Column names that the operators use internally, added to inputs to test for collisions.
CLASHING_COLUMNS = (
    "item bucket component lines line words group start size count kept quality".split()
)


def make_sentence(seed, n_words):
    """Generate a deterministic sentence that mixes synthetic words with stop words."""
    rng = random.Random(seed)
    words = (
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def replace_words(text, n_edits, seed):
    """Replace `n_edits` randomly chosen words in `text` with synthetic words."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a DataFrame of (doc_id, text) rows plus `CLASHING_COLUMNS`, in up to three partitions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def brute_force_components(items, is_linked):
    """Map each key of `items` to the smallest key in its connected component, comparing all pairs."""
    components = {key: {key} for key in items}
    for left, right in combinations(items, 2):
        if components[left] is not components[right] and is_linked(
            items[left], items[right]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


def are_near(this, that):
    """Return whether two sets are non-empty and have a Jaccard similarity of at least 0.8."""
    return bool(this) and 100 * len(this & that) >= 80 * len(this | that)
