"""The one rule for words that the corpus jobs share.

Words are runs of anything but ASCII white space, and only A-Z are lower-cased.
``bytes.lower`` and ``bytes.split`` follow exactly this rule on UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: ASCII white space, as a regular expression class for the SQL functions.
BLANK = r"[ \t-\r]"


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; null and blank texts have none."""
    return text.encode().lower().split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that all their bits look random."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
