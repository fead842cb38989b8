"""Small texts made up for the tests, among them unusual ones."""

import numpy as np

ODD_TEXTS = [
    None, "", " ", "\n", "one", "  two  spaces ", "tab\tand\r\nline", "don't we'll 's 't  's", "é é ́x ́ y", "日本語 テキスト 𝒳𝒴",
    "<|endoftext|> a <|startoftext|>b", "x" * 3000, "1234567 89 ٣٤", "    wide", "\x1c\x85 a\x00b", "ΣΑΣ ΟΔΟΣ Σ", "a  b   c    d", "... !? --- word",
]


def prose(seed: int, n_words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(1, 9))) for _ in range(n_words))
