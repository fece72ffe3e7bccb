"""Load pretrained tokenizer files and wrap their libraries in a common interface.

The suffix selects the library: `.json` tokenizers, `.model` sentencepiece, `.tiktoken` tiktoken.
Libraries are imported lazily, so a worker loads only those it needs.
"""

import base64
import hashlib
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

# Pre-tokenization pattern for tiktoken rank files, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokenization pattern for vocabularies with an end-of-word suffix. It never matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that treat each word independently, and pre-tokenizers that split on and drop whitespace.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece", ".tiktoken": "tiktoken"}
_MAX_FILE_BYTES = 128 << 20
_PART_CHARS = 1024
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` file into a mapping from token to rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _JsonTokenizer:
    def __init__(self, content: bytes) -> None:
        from tokenizers import Tokenizer

        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        return self.encode([f" {word}" for word in words])

    def fallback_ids(self) -> list[int]:
        from tokenizers.decoders import ByteFallback, ByteLevel

        is_byte_level = "ByteLevel" in repr(self._tokenizer.pre_tokenizer)
        decoder = ByteLevel() if is_byte_level else ByteFallback()
        unk_token = getattr(self._tokenizer.model, "unk_token", None)
        return [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if token == unk_token or _REPLACEMENT_CHAR in decoder.decode([token])
        ]


class _SentencePieceTokenizer:
    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self._processor.encode(list(texts), num_threads=1)

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        return self.encode(words)

    def fallback_ids(self) -> list[int]:
        processor = self._processor
        return [
            i
            for i in range(len(processor))
            if processor.is_byte(i) or processor.is_unknown(i)
        ]


class _TiktokenTokenizer:
    def __init__(self, content: bytes) -> None:
        from tiktoken import Encoding

        self._ranks = parse_ranks(content)
        self._encoding = Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(text) for text in texts]

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        """Encode words, chunking very long ones because tiktoken is quadratic in word length."""
        encoded = self.encode([f" {word[:_PART_CHARS]}" for word in words])
        for ids, word in zip(encoded, words, strict=True):
            for start in range(_PART_CHARS, len(word), _PART_CHARS):
                ids += self._encoding.encode_ordinary(word[start : start + _PART_CHARS])
        return encoded

    def fallback_ids(self) -> list[int]:
        ranks = self._ranks.items()
        return [
            rank
            for token, rank in ranks
            if _REPLACEMENT_CHAR in token.decode(errors="replace")
        ]


def load_tokenizer(
    suffix: str, content: bytes
) -> _JsonTokenizer | _SentencePieceTokenizer | _TiktokenTokenizer:
    """Load a tokenizer that adds no special tokens and neither truncates nor pads.

    `encode` returns the token ids of texts, `encode_words` encodes words as if preceded by a space,
    and `fallback_ids` returns the ids of tokens that represent raw bytes or unknown text.
    """
    classes = {
        ".json": _JsonTokenizer,
        ".model": _SentencePieceTokenizer,
        ".tiktoken": _TiktokenTokenizer,
    }
    return classes[suffix](content)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file, small enough to be sent to every executor."""

    name: str
    suffix: str
    content: bytes

    @classmethod
    def read(cls, file: str, directory: str | None = None) -> "Vocabulary":
        """Read a local file; relative paths resolve against `directory`, or else `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is none of {', '.join(_LIBRARIES)}")
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        return cls(path.name, path.suffix, path.read_bytes())

    def version(self) -> str:
        """Hash the file content and library version, which together determine the tokenization."""
        library = _LIBRARIES[self.suffix]
        library_version = f"{library} {metadata.version(library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()[:32]

    def ignores_spacing(self) -> bool:
        """Return whether tokenizing word by word is known to match tokenizing the whole text."""
        if self.suffix != ".json":
            return False
        config = json.loads(self.content)
        normalizer = config["normalizer"] or {"normalizers": []}
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return (
            all(
                step in _LOCAL_NORMALIZERS
                for step in normalizer.get("normalizers", [normalizer])
            )
            and (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
            in _WHITESPACE_PRE_TOKENIZERS
            and all(token.split() == [token] for token in added_tokens)
        )
