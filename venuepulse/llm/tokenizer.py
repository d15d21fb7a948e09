"""Broadcast tokenizers to executors and cache results for each distinct word."""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Normalizer and pre-tokenizer steps of lowercasing BPE tokenizers that use end-of-word markers and drop whitespace.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_SPECIAL_TOKEN_PATTERN = re.compile(r"[<|>\w]+", re.ASCII)
# Byte classes. _MARK is punctuation that cannot appear in a contraction or a special token.
_SPACE, _LETTER, _MARK = 1, 2, 3
_CHAR_CLASS_MEMBERS = {
    _SPACE: whitespace,
    _LETTER: ascii_letters,
    _MARK: set(punctuation) - set("'<|>_"),
}
_BYTE_CLASS_TABLE = bytes(
    sum(
        char_class
        for char_class, members in _CHAR_CLASS_MEMBERS.items()
        if chr(byte) in members
    )
    for byte in range(256)
)
# UTF-8 lead bytes of combining marks that can compose with an ASCII letter, in some cases only its lowercase form.
_COMBINING_MARK_LEAD_BYTES = (b"\xcc", b"\xcd")

_MAX_CACHE_BYTES = 128 * 2**20
# Memory overhead of a Python dict entry with a small key and value.
_ENTRY_BYTES = 140


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file. A bare file name is resolved against ``$TOKENIZER_DIR``.

    Only the driver needs the file. The broadcast size depends on the vocabulary, not the corpus.
    """
    folder = (
        ""
        if os.path.dirname(tokenizer_file)
        else os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
    )
    return spark.sparkContext.broadcast(
        Path(folder, tokenizer_file).read_text(encoding="utf-8")
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether concatenating per-word encodings is known to match encoding the full text."""
    normalizer, pre_tokenizer, model = (
        config[key] or {} for key in ("normalizer", "pre_tokenizer", "model")
    )
    steps = normalizer.get("normalizers", []) + pre_tokenizer.get("pretokenizers", [])
    special_tokens_supported = all(
        _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
        and not (token["normalized"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        steps == _WORD_LEVEL_STEPS
        and special_tokens_supported
        and model["type"] == "BPE"
        and not model["dropout"]
    )


class WordCache:
    """Maps texts to integer lists by concatenating cached per-word results.

    The tokenizer must satisfy ``supports_per_word_encoding``. ``compute`` only receives cache misses. The cache is
    cleared when it exceeds a fixed size, which bounds memory use. Frequent words are quickly cached again.
    """

    def __init__(
        self, config: dict, compute: Callable[[list[str]], Iterable[Sequence[int]]]
    ) -> None:
        self._compute = compute
        self._case_matters = [
            *_COMBINING_MARK_LEAD_BYTES,
            *(token["content"].lower().encode() for token in config["added_tokens"]),
        ]
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def lists(self, texts: pa.Array) -> pa.ListArray:
        """Return one integer list per binary text.

        Each text is prefixed with a space, then split before whitespace and before a ``_MARK`` that follows a letter.
        """
        prefixed_texts = [b" " + self._folded(text) for text in texts.to_pylist()]
        content = b"".join(prefixed_texts)
        classes = np.frombuffer(content.translate(_BYTE_CLASS_TABLE), np.uint8)
        starts = np.flatnonzero(
            np.r_[
                (classes == _SPACE)
                | (classes == _MARK) & np.roll(classes == _LETTER, 1),
                True,
            ]
        )
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(starts) - 1,
            [None, *map(pa.py_buffer, (starts, content))],
        )

        encoded = words.dictionary_encode()
        word_results = pa.array(
            self._look_up(encoded.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        _, byte_offsets, values = word_results.take(encoded.indices).buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[
                starts.searchsorted(np.cumsum([0, *map(len, prefixed_texts)]))
            ]
            // 4
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(values, np.int32, offsets[-1])
        )

    def _folded(self, text: bytes) -> bytes:
        """Lowercase ASCII letters to reduce the number of distinct words, unless that could change the tokenization."""
        lowercased = text.lower()
        return (
            text
            if any(substring in lowercased for substring in self._case_matters)
            else lowercased
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._bytes > _MAX_CACHE_BYTES:
            self._known, self._bytes = {}, 0
        misses = [word for word in words if word not in self._known]
        for word, values in zip(
            misses,
            self._compute([word.decode(errors="replace") for word in misses]),
            strict=True,
        ):
            self._known[word] = array("i", values).tobytes()
            self._bytes += _ENTRY_BYTES + len(word) + 4 * len(values)
        return list(map(self._known.get, words))
