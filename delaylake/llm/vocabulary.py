"""Byte-level BPE vocabularies, loaded from files in the tokenizers library's JSON format."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# Splits text before byte-level BPE merges are applied. The atomic group only avoids backtracking.
_PRETOKENIZE_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary broadcast to the executors. Each worker loads only the parts it uses.

    Token ids match the tokenizers library with ``add_special_tokens=False``; a special token's
    string in the input is encoded as that token. Encoding uses tiktoken, which produces the
    same ids about five times as fast.
    """

    _fast: Broadcast
    _thorough: Broadcast
    _spellings: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load and broadcast a local file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_bytes()) | {"truncation": None, "padding": None}
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{file} is not a plain byte-level BPE with ids in merge order"
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _byte_alphabet()
        ranks = {
            token.translate(alphabet).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        encoding = tiktoken.Encoding(
            file.stem,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        token_bytes = pa.array(
            encoding.decode_tokens_bytes(range(encoding.n_vocab)), pa.binary()
        )
        fallback_tokenizer = Tokenizer.from_str(json.dumps(config))
        return cls(
            *map(
                spark.sparkContext.broadcast,
                (encoding, fallback_tokenizer, token_bytes),
            )
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a string as token ids."""
        try:
            return self._fast.value.encode_to_numpy(text, allowed_special="all").view(
                np.int32
            )
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            token_ids = self._thorough.value.encode(text, add_special_tokens=False).ids
            return np.array(token_ids, np.int32)

    def spell(self, token_ids: np.ndarray | pa.Array) -> pa.Array:
        """Decode each token id to its bytes."""
        return self._spellings.value.take(token_ids)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("lstrip", "rstrip", "single_word")
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *(model.get(name) for name in model_options),
        *(token[name] for token in config["added_tokens"] for name in token_options),
    ]
    if any(unsupported_options):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(merge_ids)


def _byte_alphabet() -> dict[int, int]:
    """Map the format's placeholder code points (U+0100 onwards) back to unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return dict(enumerate(unprintable, 0x100))
