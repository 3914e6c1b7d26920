"""Load a byte-level BPE tokenizer and split text at boundaries it never merges across.

Words repeat often, so tasks tokenize each distinct chunk once and reuse the result.
"""

import json
import os
import re
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from meterhouse.llm.batches import (
    Pieces,
    ascii_mask,
    character_mask,
    to_binary_array,
    flatten_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Limit the file size because vocabularies are broadcast.
_MAX_FILE_BYTES = 64 * 1024 * 1024


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read a vocabulary file as text, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return file.read_text(encoding="utf-8")


@dataclass(frozen=True)
class BytePairs:
    """A BPE tokenizer's JSON ``definition``, merges in rank order, and special tokens."""

    definition: str
    merges: tuple[tuple[str, str], ...]
    specials: tuple[str, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairs":
        """Load a ``tokenizers`` file, rejecting configurations :meth:`chunks` cannot handle."""
        definition = read_vocabulary(path, DEFAULT_TOKENIZER)
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or not model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
            or any(model.get(option) for option in options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        special_tokens = sorted(
            (token["content"] for token in added), key=len, reverse=True
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        return cls(
            definition, tuple(sorted(ranks, key=ranks.get)), tuple(special_tokens)
        )

    def chunks(self, texts: pa.Array) -> Pieces:
        """Split texts into chunks that can be tokenized independently with identical results.

        Each special token is its own chunk. Other splits occur only where the pre-tokenizer regex
        is guaranteed to start a new match: before whitespace, before punctuation that ends a word,
        and after a single newline.
        """
        data, offsets = flatten_bytes(texts)
        non_space = ~character_mask(data, str.isspace)
        space = ascii_mask(data, string.whitespace.__contains__)
        punct = ascii_mask(data, string.punctuation.__contains__)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = (non_space[:-1] & space[1:]) | (
            ascii_mask(data, str.isalnum)[:-1] & punct[1:]
        )
        is_split[2:-1] |= non_space[:-2] & (data[1:-1] == ord("\n")) & non_space[2:]
        for start, end in self._special_spans(data, offsets.tolist()):
            is_split[start:end] = False
            is_split[[start, end]] = True
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return Pieces.of(
            to_binary_array(data, splits).view(pa.string()),
            np.searchsorted(splits, offsets),
        )

    def _special_spans(
        self, data: np.ndarray, offsets: list[int]
    ) -> list[tuple[int, int]]:
        if not self.specials:
            return []
        search = re.compile("|".join(map(re.escape, self.specials)).encode()).finditer
        return [
            match.span()
            for span in zip(offsets, offsets[1:])
            for match in search(data, *span)
        ]
