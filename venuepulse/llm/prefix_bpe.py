"""Compute the BPE token count of every prefix of a word by dynamic programming (van Antwerpen and Neubeck, 2024).

A token sequence is a valid encoding if and only if every adjacent pair re-encodes to itself. The encoding of a prefix
is therefore the encoding of a shorter prefix plus a short compatible suffix, so each character costs a few lookups
regardless of word length. Counts are represented as *deltas*: the change in token count at each character.
"""

import json
import re
import sys
import unicodedata
from bisect import bisect_left
from itertools import accumulate, pairwise

from tokenizers.models import BPE

from venuepulse.llm.tokenizer import load_tokenizer, supports_per_word_encoding

_MAX_CACHED_SUFFIXES = 250_000


class PrefixCounter:
    """Count prefix tokens for a lowercasing BPE tokenizer. Each prefix is encoded with its own end-of-word marker."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        validate_tokenizer_config(config)
        tokenizer = load_tokenizer(tokenizer_json)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in config["model"]["merges"]
        ]
        # The first model encodes without the end-of-word marker, the second with it.
        self._models = BPE(config["model"]["vocab"], merges), tokenizer.model
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._tails: dict[str, dict] = {}
        self._known_tails = 0

    def steps(self, word: str) -> list[int]:
        """Return the change in prefix token count at each character of ``word``."""
        deltas: list[int] = []
        for match in self._specials.finditer(word):
            # A special token is encoded as ordinary text until its last character, where it collapses to one token.
            deltas += self._plain_steps(word[len(deltas) : match.end() - 1])
            deltas.append(1 - sum(deltas[match.start() :]))
        return deltas + self._plain_steps(word[len(deltas) :])

    def _plain_steps(self, text: str) -> list[int]:
        """Return the per-character deltas for text that contains no special tokens."""
        if text.isascii():
            return self._normal_steps(text.lower())
        normalized = self._normalize(text)
        if len(normalized) == len(text) == len(
            text.lower()
        ) and unicodedata.is_normalized("NFC", text):
            return self._normal_steps(normalized)
        return [
            current - previous
            for previous, current in pairwise(self._unaligned_counts(text, normalized))
        ]

    def _unaligned_counts(self, text: str, normalized: str) -> list[int]:
        """Return the token count of every prefix when characters do not map one-to-one to the normalised text."""
        normalized_counts = list(accumulate(self._normal_steps(normalized), initial=0))
        pretoken_starts = [0, *(start for _, (start, _) in self._split(normalized))]
        counts, offset, cluster = [0], 0, ""
        for char in text:
            if self._is_apart(cluster, char):
                offset = offset + len(self._normalize(cluster))
                cluster = ""
            cluster += char
            suffix = self._normalize(cluster)
            if normalized.startswith(suffix, offset):
                counts.append(normalized_counts[offset + len(suffix)])
            else:
                # Truncating before a combining mark changes the last letter, which may then form a contraction with
                # the previous pre-token.
                anchor = pretoken_starts[
                    max(bisect_left(pretoken_starts, offset) - 2, 0)
                ]
                counts.append(
                    normalized_counts[anchor]
                    + sum(self._normal_steps(normalized[anchor:offset] + suffix))
                )
        return counts

    def _is_apart(self, cluster: str, char: str) -> bool:
        """Check for a normalisation boundary: neither ``char`` nor any later character can affect ``cluster``."""
        is_starter = not unicodedata.combining(unicodedata.normalize("NFD", char)[0])
        normalized_separately = self._normalize(cluster) + self._normalize(char)
        return is_starter and self._normalize(cluster + char) == normalized_separately

    def _normal_steps(self, normalized: str) -> list[int]:
        """Return the deltas for normalised text, computed per pre-token since no token spans two of them."""
        deltas = [0] * len(normalized)
        for pretoken, (start, end) in self._split(normalized):
            pretoken_deltas = self._byte_steps(pretoken)
            if len(pretoken) > end - start:
                byte_offsets = accumulate(
                    map(len, map(str.encode, normalized[start:end])), initial=0
                )
                pretoken_deltas = [
                    sum(pretoken_deltas[lo:hi]) for lo, hi in pairwise(byte_offsets)
                ]
            elif pretoken in ("'re", "'ve", "'ll"):
                # Without their last letter, these contractions split into an apostrophe and a letter.
                pretoken_deltas = [1, 1, sum(pretoken_deltas) - 2]
            deltas[start:end] = pretoken_deltas
        return deltas

    def _byte_steps(self, pretoken: str) -> list[int]:
        """Return the deltas for a pre-token, which has one symbol per byte.

        ``tokens`` holds an empty start sentinel followed by the encoding of the current prefix. Each new symbol
        backtracks over earlier tokens until the re-encoded suffix is compatible. Suffixes are cached in a trie, keyed
        by the symbol and then by those tokens in reverse order.
        """
        tokens, count, deltas = [""], 0, []
        for symbol in pretoken:
            index = len(tokens)
            node = self._tails.setdefault(symbol, {})
            while type(node) is dict:
                index -= 1
                node = node.get(tokens[index]) or node.setdefault(
                    tokens[index], self._new_tail(tokens[index:], symbol)
                )
            tokens[index + 1 :], suffix_count = node
            deltas.append(index + suffix_count - count)
            count = index + suffix_count
        return deltas

    def _new_tail(
        self, tokens: list[str], symbol: str
    ) -> tuple[tuple[str, ...], int] | dict:
        """Append ``symbol`` and return the suffix after ``tokens[0]`` as (mid-word tokens, end-of-word token count).

        If re-encoding changes the first token, the suffix may be incompatible. In that case, return an empty trie node
        so that the caller backtracks further.
        """
        self._known_tails += 1
        if self._known_tails > _MAX_CACHED_SUFFIXES:
            self._tails, self._known_tails = {}, 0
        text = "".join(tokens) + symbol
        start = [] if tokens[0] else [""]
        mid_word, word_end = (
            start + [sys.intern(t.value) for t in model.tokenize(text)]
            for model in self._models
        )
        return (
            (tuple(mid_word[1:]), len(word_end) - 1)
            if mid_word[0] == word_end[0] == tokens[0]
            else {}
        )


def validate_tokenizer_config(config: dict) -> None:
    """Raise ``ValueError`` if the tokenizer does not support exact prefix counts."""
    model = config["model"]
    if (
        not supports_per_word_encoding(config)
        or model.get("ignore_merges")
        or model["continuing_subword_prefix"]
    ):
        raise ValueError(
            "Prefix counts need a lower-casing BPE tokenizer that marks word ends and drops white space"
        )
