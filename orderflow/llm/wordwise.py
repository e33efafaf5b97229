"""Encoding texts word by word with a byte-level BPE tokenizer file, each distinct word once."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

CACHED = 1_000_000
LONGEST_CACHED = 64
# Characters that normalisation form C leaves alone, of a kind that no Unicode version changes, in lower case too.
LATIN = [chr(c) for c in range(0x180)]
BEYOND_LATIN = re.compile(f"[^\\x00-{LATIN[-1]}]")
# The classes that a tokenizer's pattern names, spelt out for such texts.
CLASSES = {r"\p{L}": "".join(filter(str.isalpha, LATIN)), r"\p{N}": "".join(filter(str.isnumeric, LATIN)),
           r"\s": r"\t-\r \x85\xa0"}


class _Kept(dict):
    """Results of a function by argument; forgets all when it holds ``most``."""

    def __init__(self, function: Callable[[str], bytes], most: int):
        super().__init__()
        self.function = function
        self.most = most

    def __missing__(self, key: str) -> bytes:
        result = self.function(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= self.most:
                self.clear()
            self[key] = result
        return result


class WordwiseEncoder:
    """Ids of whole texts, given a function that encodes one word.

    Texts in Latin script are put in lower case and split into words by the file's own pattern; for others, the
    tokenizers library normalises and splits. ``encode_word`` gets each distinct word once, as long as it is
    remembered, spelt in the alphabet that stands for bytes. Special tokens' strings become their ids, as in the
    library's encoding.

    At most ``remembered`` words of either spelling are held in memory. The file must normalise by form C, white space
    and lower case, and split by a pattern, then into bytes.
    """

    def __init__(self, settings: str, encode_word: Callable[[Tokenizer, str], Iterable[int]], remembered: int = CACHED):
        self.tokenizer = Tokenizer.from_str(settings)
        pattern = json.loads(settings)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, characters in CLASSES.items():
            pattern = pattern.replace(name, characters)
        self.pattern = re.compile(pattern)
        spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {chr(c): spelling.pre_tokenize_str(chr(c))[0][0] for c in range(0x370)}
        self.special = {t.content: self._packed([i]) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_names = re.compile(f"({'|'.join(names)})" if names else "(?!)()")
        self.spelt = _Kept(lambda word: self._packed(encode_word(self.tokenizer, word)), remembered)
        self.words = _Kept(lambda word: self._packed(encode_word(
            self.tokenizer, "".join(map(self.letters.__getitem__, word)))), remembered)

    @staticmethod
    def _packed(ids: Iterable[int]) -> bytes:
        return array("i", ids).tobytes()

    def _plain(self, text: str) -> bytes:
        if BEYOND_LATIN.search(text):
            normal = self.tokenizer.normalizer.normalize_str(text)
            return b"".join([self.spelt[word] for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)])
        return b"".join(map(self.words.__getitem__, self.pattern.findall(text.lower())))

    def encode(self, text: str) -> np.ndarray:
        parts = self.special_names.split(text)
        packed = [self.special[part] if i % 2 else self._plain(part) for i, part in enumerate(parts)]
        return np.frombuffer(b"".join(packed), np.int32)
