"""Token ids of texts from a ``tokenizers`` JSON file, encoding each word once per process.

Where a tokenizer drops white space before it merges, a text's ids are those of its words, one
after the other. Such texts are cut at white space, and the library is asked only for words that
the process hasn't met. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer, normalizers

#: Words that a process remembers; those met later are encoded once for each run of texts.
KEPT_WORDS = 800_000
_RUN_BYTES = 2_000_000
#: In these characters, NFC changes nothing and lower case doesn't depend on context.
_PLAIN = regex.compile(r"[\x21-\x3b\x3d-įı-ɏ]+")
#: Texts with neither have few different words once their commas and full stops stand alone.
_NOT_PLAIN = re.compile(r"[^\x09-\x0d\x20-\x3b\x3d-įı-ɏ]")
_NEIGHBOURING_SIGNS = re.compile(r"[!-/:-@\[-`{-\xbf×÷]{2}")


class WordTokenizer:
    """Encodes texts as the library does, without added special tokens, truncation or padding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.pattern = _word_pattern(spec)
        self.known: dict[bytes, bytes] = {}
        if self.pattern:
            self.pieces = Tokenizer.from_file(path)
            self.pieces.no_truncation()
            self.pieces.no_padding()
            self.pieces.normalizer = normalizers.Sequence([])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.pattern:
            for text in texts:
                yield _packed(self.library.encode(text, add_special_tokens=False).ids)
            return
        first = 0
        while first < len(texts):
            words, size = [], 0
            while first < len(texts) and size < _RUN_BYTES:
                words.append(_spread(texts[first]).encode().split())
                size += len(texts[first])
                first += 1
            new = set(chain.from_iterable(words)).difference(self.known)
            self._learn(new)
            for own in words:
                yield b"".join(map(self.known.__getitem__, own))
            if len(self.known) > KEPT_WORDS:
                for word in new:
                    del self.known[word]

    def _learn(self, new: set[bytes]) -> None:
        """Encode words: plain ones by their distinct pieces, others as they stand."""
        whole, cut, other = [], {}, []
        for word in new:
            text = word.decode()
            if not _PLAIN.fullmatch(text):
                other.append(text)
            elif text.isalpha() and text.islower():
                whole.append(text)
            else:
                cut[word] = self.pattern.findall(text.lower())
        pieces = whole + list(set(chain.from_iterable(cut.values())).difference(whole))
        if pieces:
            found = self.pieces.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            ids = _packed(found.ids)
            ends = (np.cumsum(np.bincount(found.word_ids, minlength=len(pieces))) * 4).tolist()
            of = {p: ids[a:b] for p, a, b in zip(pieces, [0, *ends], ends)}
            self.known.update((text.encode(), of[text]) for text in whole)
            for word, own in cut.items():
                self.known[word] = b"".join(map(of.__getitem__, own))
        for text, found in zip(other, self.library.encode_batch(other, add_special_tokens=False)):
            self.known[text.encode()] = _packed(found.ids)


def _spread(text: str) -> str:
    """A text with the same ids and, where it is easy to tell, fewer different words."""
    if _NOT_PLAIN.search(text) or _NEIGHBOURING_SIGNS.search(text):
        return text
    return text.lower().replace(", ", " , ").replace(". ", " . ").replace(".\n", " .\n")


def drops_white_space(path: str) -> bool:
    """Whether white space never changes a text's ids but for parting its words."""
    with open(path, encoding="utf-8") as f:
        return _word_pattern(json.load(f)) is not None


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def _word_pattern(spec: dict) -> regex.Pattern | None:
    """The pattern of a tokenizer that lower-cases, keeps only its matches and merges their bytes."""
    lower = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    if (
        (spec.get("normalizer") or {}).get("normalizers") != lower
        or [s.get("type") for s in steps] != ["Split", "ByteLevel"]
        or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True)
        or steps[1]["add_prefix_space"] or steps[1]["use_regex"]
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or "<" not in t["content"] or t["content"].split() != [t["content"]] for t in spec["added_tokens"])
    ):
        return None
    return regex.compile(steps[0]["pattern"]["Regex"])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return WordTokenizer(path)
