"""Invented documents for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented text, made up for the tests."""
    stems = ["river", "stone", "lamp", "green", "walk", "under", "cloud", "seven", "paper", "north", "quiet", "bread"]
    out = []
    for _ in range(words):
        seed = (seed * 1103515245 + 12345) % (1 << 31)
        out.append(stems[(seed >> 16) % len(stems)] + str((seed >> 8) % 7) * ((seed >> 4) % 3))
    return " ".join(out)
