"""Token ids of whole texts from a public tokenizer file, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import SparkSession

#: Words whose ids a worker remembers; beyond that it forgets all but those just used.
REMEMBERED_WORDS = 900_000

#: Characters of text whose words are looked up together, unless few words are to be remembered.
_SLICE_CHARS = 1_000_000

#: A blank with white space on both sides of it, or before it at the end.
_WIDE_GAP = re.compile(r" (?!\S)(?<=\s )")


def shared_tokenizer(spark: SparkSession, folder: str | None = None, file: str = "byte_bpe_50k.json"):
    """A tokenizer file's contents (a few MB) as a broadcast variable, so that executors need no copy of the file.

    ``folder`` defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as fh:
        return spark.sparkContext.broadcast(fh.read())


class Encoder:
    """Encodes texts with a byte-level tokenizer that splits text before the blank of each word.

    Such a tokenizer never merges tokens across the gap between two words, so a
    text's ids are those of its words put together, and words repeat far more
    often than texts: each is encoded once and remembered. Texts with wider
    gaps than one blank, or with the string of an added token such as an end
    mark, go through the tokenizer as a whole.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = REMEMBERED_WORDS):
        self.remembered_words = remembered_words
        self.slice_chars = min(_SLICE_CHARS, 4 * remembered_words)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        vocabulary = self.tokenizer.get_vocab()
        blank = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(blank)]] = True
        self.words: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        joined = [" " + " ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
        at = 0
        for found in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(found.ids, "<u4")
            cuts = [*(4 * np.flatnonzero(self.opens_word[ids])).tolist(), 4 * len(ids)]
            raw = ids.tobytes()
            self.words.update(zip(words[at : at + 500], (raw[a:b] for a, b in zip(cuts, cuts[1:]))))
            at += 500

    def _slice(self, texts: list[str]) -> Iterator[bytes]:
        parts = [None if _WIDE_GAP.search(text) or self.added.search(text) else text.split(" ") for text in texts]
        needed = set().union(*(x[1:] for x in parts if x)) - {""}
        new = needed.difference(self.words)
        if len(self.words) + len(new) > self.remembered_words:
            self.words = {word: self.words[word] for word in needed - new}
        self.words.setdefault("", self.whole(" "))
        self._learn(list(new))
        for text, words in zip(texts, parts):
            yield self.whole(text) if words is None else self.whole(words[0]) + b"".join(map(self.words.__getitem__, words[1:]))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; null counts as empty."""
        held, chars = [], 0
        for text in texts:
            held.append(text or "")
            chars += len(held[-1])
            if chars >= self.slice_chars:
                yield from self._slice(held)
                held, chars = [], 0
        yield from self._slice(held)


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str, remembered_words: int = REMEMBERED_WORDS) -> Encoder:
    """The encoder that this worker process keeps for a tokenizer file's contents."""
    return Encoder(tokenizer_json, remembered_words)
