"""Synthetic text data for tests."""

import random

SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces,  and\ttabs \n\n end ",
    "It's don't WE'LL 'tis 1,234.5 a1b2",
    "no break   x  y　 z\u0085 w  v",
    "é é Straße İstanbul ΟΔΟΣ ﬁ",
    "日本語のテキスト、空白なし。🙂👩‍👩‍👧 \U0001f9ff\U0001f9ff",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|> <s></s><unk><0x41>",
    "line;\r\nnext.\r\n",
    " " * 70 + "=" * 90 + "a" * 150,
]


def make_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short random strings from characters that trigger tokenizer edge cases."""
    rng = random.Random(seed)
    parts = [*"aetnsAT10 .,!'\n\t*é 日", "  ", "the", "ing", "'s", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(count)]


def make_random_text(n_words: int, seed: int, vocabulary: int = 10**9) -> str:
    """Generate a string of random words. With the default vocabulary size, words are effectively unique."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for idx in rng.sample(range(len(words)), n_edits):
        words[idx] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)
