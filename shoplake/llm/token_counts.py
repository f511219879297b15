"""Count the tokens of whole texts with a finite-state transducer made from a sentencepiece model.

The transducer reads one character at a time. Each transition says how many tokens
the text has more (or fewer) than before. Merging pairs has a helpful property: a
row of pieces is the text's tokenization if every two neighbours stay as they are
when the model tokenizes them alone. So the last token of each beginning of a text
follows from the last tokens of shorter beginnings. A state remembers these only as far
back as a piece may still be unfinished, which makes the states finite in number.
They are compiled when first reached, as most can't occur in real text.

No piece of the model reaches from one word into the next, so texts are cut into
words. As a chunk of text, a word maps the state it is entered in to a state and a
number of tokens. Every blank or newline leads to the same state from anywhere, so
the scan that composes the maps of a text's chunks comes down to a sum. Maps of
frequent words are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

#: States, word maps and pairs of pieces held by one Python worker; beyond that it starts anew.
MAX_STATES = 200_000
MAX_WORDS = 500_000
MAX_PAIRS = 1_000_000
_RUN = re.compile(" +[^ ]*|[^ ]+")


class _State(dict):
    """Transitions by character: the next state, and by how much the number of tokens changes.

    ``begun`` is the longest end of the text read so far that some piece begins with.
    ``cuts`` has, for each place in it, the last token of the text up to there, and how
    many tokens that text has, relative to the text read so far.
    """

    def __init__(self, compiler: Transducer, begun: str, cuts: tuple):
        super().__init__()
        self.compiler, self.begun, self.cuts = compiler, begun, cuts

    def __missing__(self, char: str) -> tuple[_State, int]:
        found = self.compiler.transition(self, char)
        self[char] = found
        return found


class _Words(dict):
    """Tokens of each word, entered after the blank or newline in front of it."""

    def __init__(self, transducer: Transducer, before: str):
        super().__init__()
        self.transducer, self.before = transducer, before

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = count = self.transducer.run(self.before + word.replace(" ", "▁"))
        return count


class Transducer:
    """Token counts of texts under one sentencepiece model that merges pairs."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece of this model reaches across words")
        self.skipped = len(self.model.encode("\n"))
        self.pieces = set(pieces)
        self.beginnings = {p[:n] for p in pieces for n in range(len(p) + 1)}
        self.apart: dict[tuple[str | None, str], bool] = {}
        self.states: dict[tuple, _State] = {}
        self.start = _State(self, "", ((None, 0),))
        self.after_blank, self.after_newline = _Words(self, "▁"), _Words(self, "")

    def _tokens(self, text: str) -> list[int]:
        """The model's tokens of a text that does not begin a line of its own."""
        return self.model.encode("\n" + text)[self.skipped:]

    def _stay_apart(self, before: str | None, piece: str) -> bool:
        """Whether ``piece`` is one token, or one character, and stays so behind ``before``."""
        if len(piece) > 1 and piece not in self.pieces:
            return False
        known = self.apart.get((before, piece))
        if known is None:
            if len(self.apart) >= MAX_PAIRS:
                self.apart.clear()
            own = self._tokens(piece)
            known = (len(piece) == 1 or len(own) == 1) and (
                before is None or self._tokens(before + piece) == self._tokens(before) + own)
            self.apart[before, piece] = known
        return known

    def transition(self, state: _State, char: str) -> tuple[_State, int]:
        """Compile what happens when ``char`` is read in ``state``."""
        begun, cuts = state.begun + char, state.cuts
        piece, tokens = next((begun[i:], tokens) for i, (before, tokens) in enumerate(cuts)
                             if self._stay_apart(before, begun[i:]))
        # A character that the model does not know becomes a token for each of its bytes.
        tokens += 1 if piece in self.pieces else len(piece.encode())
        cuts = (*cuts, (piece, tokens))
        gone = next(i for i in range(len(begun) + 1) if begun[i:] in self.beginnings)
        key = begun[gone:], tuple((last, n - tokens) for last, n in cuts[gone:])
        if key not in self.states:
            if len(self.states) >= MAX_STATES:
                for old in (self.start, *self.states.values()):
                    old.clear()
                self.states.clear()
            self.states[key] = _State(self, *key)
        return self.states[key], tokens

    def run(self, word: str) -> int:
        """Tokens of a word with the blanks in front of it."""
        state, total = self.start, 0
        for char in word:
            state, change = state[char]
            total += change
        return total

    def _line(self, line: str, first: bool) -> int:
        """Tokens of one line, entered at the start of the text or after a newline."""
        if "  " not in line and not (first and line.startswith(" ")):
            head, *rest = line.split(" ")
        else:  # runs of blanks belong to the word behind them
            head, *rest = _RUN.findall(line)
            if head.startswith(" ") and not first:
                head, rest = "", [head, *rest]
            rest = [word[1:] for word in rest]
        start = self.after_blank if first else self.after_newline
        return start[head] + sum(map(self.after_blank.__getitem__, rest))

    def count(self, text: str) -> int:
        if not text:
            return 0
        first, *lines = text.replace("▁", " ").split("\n")
        return self._line(first, True) + sum(1 + self._line(x, False) for x in lines)


@cache
def _transducer(model_file: str) -> Transducer:
    """One per Python worker, kept between tasks."""
    return Transducer(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_bytes, n_tokens and over_limit.

    Counts equal those of the model's own library on the whole text. Null and empty
    texts have no tokens; null keys and repeated rows are kept as they are; other
    columns are not read. ``model_file`` must exist on every machine.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = _transducer(model_file)
        for batch in batches:
            texts = [x or "" for x in batch[text]]
            tokens = pd.Series([transducer.count(x) for x in texts], dtype="int64")
            yield pd.DataFrame({
                key: batch[key], "n_bytes": [len(x.encode()) for x in texts],
                "n_tokens": tokens, "over_limit": tokens > limit})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(
        count, f"{key} {kind}, n_bytes long, n_tokens long, over_limit boolean")
