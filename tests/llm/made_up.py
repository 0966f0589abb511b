"""Synthetic test documents. All words, names and credentials here are fake."""

import random
from collections import Counter

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = [
    *"batch block chunk content counts digest document found group_size ids keep_id kept mix node offset".split(),
    *"position rank rows shard size spans start _document _keeper _language _mix _offset _part _RANK".split(),
    "odd.name",
]

SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi mu".split(),
    "bb": "bro ster len dor ven gel fro wer".split(),
    "cc": "ше ло ва ди ну по жи ры".split(),
}


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", None, "web"),
    (3, " \n\t ", "aa", None),
    (4, "12345 !?", "bb", "books"),
    (5, "kaki", "aa", "web"),
    (6, generate_text(6, 40_000), "aa", "books"),
    (7, generate_text(6, 40_000) + " kumi", "aa", "web"),
    (8, "ab" * 30_000, None, None),
    (9, generate_text(9, 80), "aa", "web"),
    (9, generate_text(9, 80), "aa", "web"),
    (9, generate_text(9, 80), "aa", "books"),
    (9, generate_text(10, 80, "bb"), "bb", "web"),
    (None, generate_text(11, 60, "bb"), "bb", "web"),
    (None, generate_text(12, 60, "cc"), "cc", "books"),
    (None, None, None, None),
    (-5, generate_text(11, 60, "bb").upper(), "bb", "web"),
    (2**62, "Ünḯ \U0001f9ea <|endoftext|>  <s> \x00 ▁ it's\r\n\n日本語", "bb", "web"),
]


def shingle_counts(text, width=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def row_multiset(rows):
    return Counter(map(tuple, rows))
