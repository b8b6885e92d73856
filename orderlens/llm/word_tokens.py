"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderlens.llm.word_table import WordTable

#: Lower-case letters that printable ASCII and Latin words are made of.
LETTERS = "a-zß-öø-įı-ſ"
#: What the tokenizer cuts out of such a word: each digit, and runs of other characters.
APART = re.compile(rf"[0-9]|[^\n0-9{LETTERS}]+")
#: Characters whose normal form takes more than lower-casing, or that have
#: other rules, like the apostrophe. Words with one go to the tokenizer itself.
UNUSUAL = re.compile(r"[^\n!-&(-~À-ÖØ-öø-įı-ſ]")
WORD_END = "</w>"


class WordTokenizer:
    """Equal to a word-end BPE tokenizer that drops white space, but much faster on prose.

    Plain words are encoded together from the same vocabulary: a line break,
    which no piece holds, stands for the word end. All other words go to the
    tokenizer itself. Special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        with open(path, encoding="utf-8") as fh:
            vocabulary = json.load(fh)["model"]["vocab"]
        byte = {c: i for i, c in enumerate(_byte_letters())}
        ranks = {}
        for token, number in vocabulary.items():
            end = token.endswith(WORD_END)
            letters = token[:-len(WORD_END)] if end else token
            if all(c in byte for c in letters):
                ranks[bytes(byte[c] for c in letters) + b"\n" * end] = number
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[n for t, n in vocabulary.items() if t.endswith(WORD_END)]] = True
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.table = WordTable(self._encode)

    @staticmethod
    @functools.cache
    def shared(path: str) -> WordTokenizer:
        """One tokenizer per file and worker process."""
        return WordTokenizer(path)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        codes, starts = self.table.codes(texts)
        ids, places = self.table.expand(codes)
        return [ids[a:b] for a, b in zip(places[starts[:-1]], places[starts[1:]], strict=True)]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        unusual = [i for i, w in enumerate(words) if not w or UNUSUAL.search(w)] if (
            "" in words or UNUSUAL.search("\n".join(words))) else []
        skip = set(unusual)
        usual = [w for i, w in enumerate(words) if i not in skip] if skip else words
        # Pieces end with a line break, or with a tab inside a word.
        joined = APART.sub(r"\t\g<0>\t", "\n".join([*usual, ""]).lower()).replace("\t\t", "\t").replace(
            "\t\n", "\n").replace("\n\t", "\n").removeprefix("\t")
        breaks = np.frombuffer(joined.encode(), np.uint8)
        breaks = breaks[(breaks == 9) | (breaks == 10)]
        ids = np.array(self.fast.encode_ordinary(joined.replace("\t", "\n")), np.int64)
        ends = np.concatenate([[0], (np.flatnonzero(self.ends[ids]) + 1)[breaks == 10]])
        sizes = np.diff(ends)
        if not unusual:
            return ids, sizes
        other = [np.array(self.exact.encode(words[i], add_special_tokens=False).ids, np.int64) for i in unusual]
        before = np.array(unusual) - np.arange(len(unusual))
        counts = [len(o) for o in other]
        return np.insert(ids, np.repeat(ends[before], counts), np.concatenate(other)), np.insert(sizes, before, counts)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    shown = [b for b in range(256) if chr(b) in ByteLevel.alphabet() and not 0x7F <= b <= 0xA0 and b > 32 and b != 0xAD]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(b) if b in set(shown) else chr(256 + hidden.index(b)) for b in range(256)]
