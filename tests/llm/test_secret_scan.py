import math
import random
import re
import string
from collections import Counter

from footfall.llm.secret_scan import (
    ALLOWLIST_PATTERNS,
    CHARACTER_CLASSES,
    find_secret_spans,
)
from tests.llm.made_up import EDGE_CASE_ROWS

# All credentials in this module are fake test data.
FAKE_SECRET = "q7Xk2PzR9vLw4TnB8cYh3JdM"

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def brute_force_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    for rule in CHARACTER_CLASSES:
        mask = bytearray(len(text))
        for run in re.finditer(f"[{rule.characters}]+", text):
            if not any(re.search(pattern, run[0]) for pattern in ALLOWLIST_PATTERNS):
                for start in range(run.start(), run.end() - rule.window + 1):
                    if entropy(text[start : start + rule.window]) >= rule.min_bits:
                        mask[start : start + rule.window] = b"x" * rule.window
        spans += [(rule.kind, *match.span()) for match in re.finditer(b"x+", mask)]
    return sorted(spans, key=lambda span: span[1])


def scan_secrets(spark, texts, **kwargs):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(find_secret_spans("text", **kwargs)).collect()]


def test_spans_match_brute_force(spark):
    rng = random.Random(8)
    fragments = [
        "token",
        "API_KEY",
        "paſsword",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "AKIA",
        "\U0001f9ea",
        "é",
        ".",
        "a" * 25,
    ]
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789abcdef",
        string.ascii_uppercase + string.digits,
    ]

    def generate_fragment():
        random_run = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(4, 45)))
        return rng.choice(fragments) if rng.random() < 0.75 else random_run

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 60)))
        for _ in range(300)
    ]
    texts += ["token=token = abcdefg", "".join(texts)]
    assert scan_secrets(spark, texts) == [
        brute_force_secret_spans(text) for text in texts
    ]


def test_entropy_scan_detects_unlabelled_keys_and_ignores_benign_strings(spark):
    benign_texts = [
        "uncopyrightable-dermatoglyphics",
        "AbstractJobQueueFactoryWithMixin",
        "org/licenses/LICENSE-2",
        "3f2b8c1d-9a4e-4b7f-8c60-5d1e2a3b4c5f",
        "9081726354091827364550",
    ]
    assert scan_secrets(spark, [f"é {FAKE_SECRET}.", *benign_texts]) == [
        [("entropy_base64", 2, 26)],
        *[[]] * len(benign_texts),
    ]


def test_allowlist_does_not_suppress_known_secret_patterns(spark):
    assert scan_secrets(spark, [f"secret={FAKE_SECRET}"], allowed=[FAKE_SECRET]) == [
        [("assign", 0, 31)]
    ]


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    texts = ["é 'Api_Key' : 'abcdef'", "password = abcde"]
    assert scan_secrets(spark, texts) == [[("assign", 3, 21)], []]


def test_handles_edge_case_rows(odd_docs):
    rows = odd_docs.select("text", find_secret_spans("text")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        spans == brute_force_secret_spans(text or "") for text, spans in rows
    )
