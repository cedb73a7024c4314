"""Synthetic text corpus for the tests."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "slot",
    "word",
    "bits",
    "digest",
    "length",
    "count",
    "kept",
    "fingerprint",
    "bucket",
    "key",
    "data",
    "items",
    "label",
    "score",
    "rate",
    "copies",
    "pool",
    "_rank",
    "_salt",
    "a.b",
)


def generate_text(
    seed: object, num_words: int = 80, syllables: str = "ka lo mi nu re sa ti vo"
) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, and duplicate texts, rows and ids."""
    long_text = generate_text("long", 200_000)
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \n\t", "en", "a"),
        (4, generate_text(4), "en", "a"),
        (4, generate_text(4), "en", "a"),
        (5, generate_text(4), "de", "b"),
        (6, generate_text(6), None, "b"),
        (6, generate_text("other"), "en", None),
        (None, generate_text(7), "en", "a"),
        (None, None, None, None),
        (8, long_text, "en", "b"),
        (9, f"{long_text} end", "en", "b"),
        (10, "Ünï cödé 𝄞 İ \x00 ΣΑΣ é ~ <|endoftext|>", "fr", "c"),
        (-(2**62), "Two words", "fr", "c"),
    ]


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}
