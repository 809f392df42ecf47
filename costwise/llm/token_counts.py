"""Token counts for a lower-casing BPE vocabulary with word ends.

Many words are a single token.  Which ones is proved once, by encoding every
vocabulary entry that ends a word; their occurrences are then counted without
any merging.  Only the other pieces of a text go through the merges.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costwise.llm.pieces import parts
from costwise.llm.shipping import ship

_CACHED_PIECES = 400_000


def _byte_letters() -> str:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


_LETTERS = _byte_letters()


@dataclass
class TokenCounter:
    """Counts tokens as the tokenizer described by the JSON text ``config`` would."""

    config: str
    whole: frozenset[str] = frozenset()
    _counts: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rules = json.loads(self.config)
        special = [regex.escape(t["content"]) for t in rules["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        split = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split)
        self.word_end = rules["model"]["end_of_word_suffix"]
        self.model = Tokenizer.from_str(self.config).model

    def __reduce__(self):
        return TokenCounter, (self.config, self.whole)

    def _merged(self, piece: str) -> int:
        """Tokens of one piece after all merges."""
        return len(self.model.tokenize(codecs.charmap_decode(piece.encode("utf-8", "replace"), "strict", _LETTERS)[0]))

    def prove_whole_words(self) -> TokenCounter:
        """A counter that knows which vocabulary strings encode alone as one token."""
        backward = {letter: byte for byte, letter in enumerate(_LETTERS)}
        found = set()
        for entry in json.loads(self.config)["model"]["vocab"]:
            if entry.endswith(self.word_end) and all(c in backward for c in entry):
                raw = bytes(backward[c] for c in entry.removesuffix(self.word_end))
                word = raw.decode("utf-8", "ignore")
                if word.encode() == raw and self.split.findall(word) == [word] and self._merged(word) == 1:
                    found.add(word)
        return TokenCounter(self.config, frozenset(found))

    def _total(self, pieces: Iterable[str]) -> int:
        known, total = self._counts, 0
        if not known or len(known) > _CACHED_PIECES + len(self.whole):
            known.clear()
            known.update(dict.fromkeys(self.whole, 1))
        for piece in pieces:
            n = known.get(piece)
            if n is None:
                n = known[piece] = self._merged(piece)
            total += n
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a special token's string in it is that token."""
        text = text or ""
        total = len(self.special.findall(text))
        for plain in self.special.split(text) if total else [text]:
            for part in parts(plain):
                # Letter by letter, a final sigma is no different from others.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                total += self._total(self.split.findall(lowered))
        return total


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for the whole ``text``.

    ``vocabulary`` is the path of a tokenizer's JSON file on the machine that
    plans the job.  Null and empty texts have no bytes and no tokens.  Columns
    of the three names are replaced; other columns and repeated rows stay.
    """
    with open(vocabulary, encoding="utf-8") as file:
        counter = TokenCounter(file.read()).prove_whole_words()
    shared = ship(docs.sparkSession, counter)
    count = F.pandas_udf(lambda texts: pd.Series([shared().count(t) for t in texts], dtype="int64"), "long")
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("n_tokens", count.asNondeterministic()("text"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
