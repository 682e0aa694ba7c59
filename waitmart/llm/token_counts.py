"""BPE token counting without materializing tokens: initial symbols minus merges, per word."""

import json
import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from waitmart.llm.batches import map_texts
from waitmart.llm.merging import PairRanks, merge_in_place

# Code points with the Unicode White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Words never extend from non-whitespace into whitespace, so chunks can be counted independently.
_CHUNK_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_LENGTH = 64
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def with_token_counts(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_tokens`` using the byte-level BPE in a ``tokenizers`` JSON file, without a shuffle.

    No BOS or EOS tokens are added, and each special token in a text counts as one. Null and empty
    texts have zero tokens, and texts are never truncated. Duplicate rows and all input columns are
    preserved, except that an existing ``n_tokens`` is overwritten.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    return documents.withColumn("n_tokens", map_texts(counter.count_all, "long"))


class TokenCounter:
    """Counts tokens using the pre-tokenizer and BPE merges of a tokenizer definition."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        # Re-serializing fills in defaults and upgrades older files to the current format.
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        special_tokens = config["added_tokens"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._check_supported(model, special_tokens)

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner_symbols = {
            token: id_ for token, id_ in vocab.items() if len(token) == 1
        }
        self._last_symbols = {
            char: vocab[char + suffix] for char in self._inner_symbols
        }
        self._ranks: PairRanks = [{} for _ in range(max(vocab.values()) + 1)]
        for rank, (left, right) in enumerate(model["merges"]):
            self._ranks[vocab[left]][vocab[right]] = rank
        self._results = [vocab[left + right] for left, right in model["merges"]]
        longest_first = sorted(
            (token["content"] for token in special_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._chunk_counts = _Cache(self._count_chunk)
        self._word_counts = _Cache(self._count_word)

    def count(self, text: str) -> int:
        segments = self._special.split(text)
        get_chunk_count = self._chunk_counts.__getitem__
        num_regular_tokens = sum(
            sum(map(get_chunk_count, _CHUNK_PATTERN.findall(segment)))
            for segment in segments
        )
        return num_regular_tokens + len(segments) - 1

    def count_all(self, texts: list[bytes]) -> pa.Array:
        return pa.array(
            [self.count(text.decode(errors="replace")) for text in texts], pa.int64()
        )

    def _words(self, chunk: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(chunk) if self._normalizer else chunk
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _count_chunk(self, chunk: str) -> int:
        return sum(map(self._word_counts.__getitem__, self._words(chunk)))

    def _count_word(self, word: str) -> int:
        symbols = [
            *map(self._inner_symbols.__getitem__, word[:-1]),
            self._last_symbols[word[-1]],
        ]
        return len(symbols) - merge_in_place(symbols, self._ranks, self._results)

    def _check_supported(self, model: dict, special_tokens: list[dict]) -> None:
        if model["type"] != "BPE" or any(
            model[option] for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"only BPE without {', '.join(_UNSUPPORTED_OPTIONS)} can be counted"
            )
        options = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if self._normalizer else []),
        ]
        if any(token[option] for token in special_tokens for option in options):
            raise ValueError("only special tokens that match literally can be counted")
        sample_text = "One two.\n3\tfour  5 "
        if not self._splitter or self._words(sample_text) != [
            word
            for chunk in _CHUNK_PATTERN.findall(sample_text)
            for word in self._words(chunk)
        ]:
            raise ValueError(
                "only tokenizers whose words end at white space can be counted"
            )


class _Cache(dict):
    """Memoizes a function for short strings, evicting all entries when full."""

    def __init__(self, compute: Callable[[str], int]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> int:
        value = self._compute(key)
        if len(key) <= _MAX_CACHED_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value
