"""Token ids of whole texts, with a vocabulary file of the ``tokenizers`` library.

The vocabularies used here split texts by a pattern, drop white space and never merge
across the parts, so a text's ids are the ids of its words in a row, and a word's those of
its parts. Words repeat far more often than texts, and parts more than words: each Python
worker keeps the ids of both. Parts are looked up in the vocabulary itself, which spares the
tokenizer's preparation of whole texts; words with unusual characters still take that way."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import regex

WORD_VOCABULARY = "word_bpe_49k.json"

# Words and parts kept per worker process: about 200 bytes each. Those met later are worked
# out again each time, which costs time but no memory.
MAX_WORDS, MAX_PARTS = 400_000, 400_000
# Characters that composing leaves as they are and that lower-casing turns into one other
# at most: Latin-1, Cyrillic, Chinese, punctuation and pictures. Words with other
# characters are left for the tokenizer to split.
_PLAIN = regex.compile(r"[ -~\u00A1-\u00FF\u0400-\u0482\u2010-\u2027\u3001-\u3020\u4E00-\u9FFF\U0001F300-\U0001F6FF]*+")
_loaded: dict[str, "WordTokenizer"] = {}


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: printable bytes stand for
    themselves, the others take the letters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b if b in printable else 0x100 + others.index(b)) for b in range(256)}


class _Kept(dict):
    """``ids_of`` each text asked for; the first ``most`` are remembered."""

    def __init__(self, ids_of: Callable[[str], bytes], most: int):
        super().__init__()
        self.ids_of, self.most = ids_of, most

    def __missing__(self, text: str) -> bytes:
        ids = self.ids_of(text)
        if len(self) < self.most:
            self[text] = ids
        return ids


class WordTokenizer:
    """Encodes texts word by word through a cache."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self._tokenizer.to_str())
        split = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._parts_of = regex.compile(split).findall
        self._names = [token["content"] for token in rules["added_tokens"]]
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._model, self._letters = self._tokenizer.model, _byte_letters()
        self._words, self._parts = _Kept(self._word_ids, MAX_WORDS), _Kept(self._part_ids, MAX_PARTS)

    @classmethod
    def load(cls, path: str) -> "WordTokenizer":
        """The tokenizer of this process for ``path``, with the words it has met."""
        if path not in _loaded:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _loaded[path] = cls(path)
        return _loaded[path]

    def _part_ids(self, part: str) -> bytes:
        spelt = part if part.isascii() else part.encode("utf-8").decode("latin-1").translate(self._letters)
        return np.array([token.id for token in self._model.tokenize(spelt)], self.dtype).tobytes()

    def _word_ids(self, word: str) -> bytes:
        plain = (word.isascii() and word.isprintable()) or _PLAIN.fullmatch(word)
        if plain and not any(name in word for name in self._names):
            return b"".join(map(self._parts.__getitem__, self._parts_of(word.lower())))
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, in order; None counts as the empty text."""
        for text in texts:
            words = (text or "").replace("\n", " ").split(" ")
            yield np.frombuffer(b"".join(map(self._words.__getitem__, words)), dtype=self.dtype)
