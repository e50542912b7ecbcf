"""Encode text as token ids using a ``tokenizers`` or ``sentencepiece`` vocabulary file."""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from quadmart.llm.texts import text_bytes

Encoder = Callable[[pa.Array], pa.Array]

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_REMEMBERED_FRAGMENTS = 600_000
_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")

# Pre-tokenizers that always split before whitespace that follows a word and before a full stop or
# comma that follows a letter, and normalisers that never operate across those boundaries.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORDWISE_SPLITS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": _WORD_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
]
_WORDWISE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a vocabulary file, serialised with tasks so executors don't need the file."""

    library: str
    content: bytes

    @classmethod
    def load(cls, path: str) -> "Tokenizer":
        """Load a ``.json`` or ``.model`` file. Relative paths resolve against ``$TOKENIZER_DIR``."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is not a {' or '.join(_LIBRARIES)} file")
        return cls(_LIBRARIES[file.suffix], file.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that determines token ids: file, library and library version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encoder(self) -> Encoder:
        """Return a function that encodes non-null texts as lists of token ids.

        Special tokens are not added, and truncation and padding are disabled.
        """
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return _make_batch_encoder(processor.encode)

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        if _is_wordwise(json.loads(self.content)):
            return _FragmentEncoder(
                _make_batch_encoder(_with_plain_word_fast_path(tokenizer, encode))
            )
        return _make_batch_encoder(encode)


class _FragmentEncoder:
    """An encoder that splits text at pre-tokenizer boundaries and caches each fragment's ids.

    The output matches encoding the full text, but is several times faster as most words are
    cache hits.
    """

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._known) > _REMEMBERED_FRAGMENTS or self._ids.nbytes > 64 << 20:
            self._forget()
        data, offsets = text_bytes(texts)
        split_points = _find_split_points(data, offsets)
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_string(), len(split_points) - 1, buffers
        )

        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        self._known = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(self._known[num_cached:])]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        token_offsets = ids.offsets.take(np.searchsorted(split_points, offsets))
        return pa.LargeListArray.from_arrays(token_offsets, ids.values)

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _make_batch_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = array("I"), array("q", [0])
        for text in texts.to_numpy(zero_copy_only=False):
            ids.fromlist(encode(text))
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(
            np.array(offsets, np.int64), np.array(ids, np.uint32)
        )

    return encode_batch


def _with_plain_word_fast_path(
    tokenizer: tokenizers.Tokenizer, encode: Callable[[str], list[int]]
) -> Callable[[str], list[int]]:
    """Wrap ``encode`` with a fast path that passes words of Latin letters directly to the model.

    The supported normalisers and pre-tokenizers never split such words and map each letter
    independently, so the mapping can be precomputed. On short text, those steps are more expensive
    than the model itself.
    """

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        ((piece, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return piece

    translation_table = {ord(letter): preprocess(letter) for letter in _LATIN_LETTERS}
    translation_table[ord(" ")] = preprocess(" a").removesuffix("a")
    tokenize = tokenizer.model.tokenize

    def encode_fragment(text: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(text):
            return [token.id for token in tokenize(text.translate(translation_table))]
        return encode(text)

    return encode_fragment


def _is_wordwise(config: dict) -> bool:
    """Return whether the tokenizer is known to split at every ``_find_split_points`` offset.

    Other tokenizers must be given the full text.
    """

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and set(token["content"]).isdisjoint(" \n.,")

    normalisers = get_steps(config.get("normalizer"), "normalizers")
    return (
        get_steps(config.get("pre_tokenizer"), "pretokenizers") in _WORDWISE_SPLITS
        and all(step in _WORDWISE_NORMALISERS for step in normalisers)
        and all(map(is_split_safe, config.get("added_tokens", [])))
        and not config["model"].get("dropout")
    )


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into fragments.

    These are text boundaries, spaces or newlines after a visible character, and full stops or
    commas after an ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    follows_visible = (previous > ord(" ")) & (previous < 0x7F)
    # Match the UTF-8 lead bytes of U+00C0 to U+07FF, a two-byte range that contains no whitespace.
    follows_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    follows_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_split_point = np.zeros(len(data) + 1, dtype=bool)
    is_split_point[1:-1] = follows_visible & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_split_point[1:-1] |= follows_letter & (
        (current == ord(".")) | (current == ord(","))
    )
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
