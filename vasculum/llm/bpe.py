"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

Each task splits its texts into pre-tokens, applies BPE merges once per distinct pre-token (see ``merging``) and reuses
the result for every occurrence. There is no shuffle, and rows are independent, so ids and duplicate rows do not matter.
"""

import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from vasculum.llm.arrays import (
    lengths_to_offsets,
    flatten_to_bytes,
    to_list_array,
    iter_text_slices,
)
from vasculum.llm.frames import BroadcastValue, make_temp_column_name
from vasculum.llm.merging import MergeTable

# Standard byte-level BPE pre-tokenization: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 1 << 22
_UNASSIGNED_CHAR = "\uffff"


class Tokenizer:
    """A BPE tokenizer defined by a vocabulary (token bytes to rank) and a split pattern, with no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._too_new = _build_newer_unicode_class()
        self._merges = MergeTable(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(tokens_by_rank.get, range(self._merges.none + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must be non-null."""
        masked = pc.replace_substring_regex(texts, self._too_new, _UNASSIGNED_CHAR)
        splits = [
            pa.array(matches, pa.binary())
            for matches in map(self._split, texts.to_pylist(), masked.to_pylist())
        ]
        pre_tokens = pa.concat_arrays(splits).dictionary_encode()
        encoded = self._encode_distinct(pre_tokens.dictionary).take(pre_tokens.indices)
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[
                lengths_to_offsets([len(split) for split in splits])
            ],
        )

    def _split(self, text: str, masked: str) -> list[str]:
        if text == masked:
            return self._pattern.findall(text)
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _encode_distinct(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode distinct pre-tokens, preferring an exact vocabulary match even if merges would not produce it."""
        vocab_ids = pc.index_in(pre_tokens, self._spellings)
        merged = to_list_array(
            *self._merges.merge(
                *flatten_to_bytes(pc.if_else(vocab_ids.is_null(), pre_tokens, b""))
            )
        )
        return pc.if_else(
            vocab_ids.is_null(),
            merged,
            to_list_array(vocab_ids, np.arange(len(vocab_ids) + 1)),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or null if any id is not in the vocabulary."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            np.where(ids < 0, self._merges.none, np.minimum(ids, self._merges.none))
        )
        return pc.binary_join(
            to_list_array(
                token_bytes,
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )


def with_token_ids(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``token_ids`` by encoding ``text``. Null or empty text produces an empty list."""
    encode_udf = _make_tokenizer_udf(docs_df, tokenizer, Tokenizer.encode, "array<int>")
    return docs_df.withColumn("token_ids", encode_udf("text"))


def with_decoded(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids`` to bytes, which are not necessarily valid UTF-8.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    broadcast_tokenizer = BroadcastValue(docs_df.sparkSession, tokenizer)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(id_lists)

    return docs_df.withColumn("decoded", decode_udf("token_ids"))


def with_round_trip(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply the equivalent of ``with_token_ids`` followed by ``with_decoded`` in a single Python UDF."""
    temp_col = make_temp_column_name("both")
    round_trip_udf = _make_tokenizer_udf(
        docs_df,
        tokenizer,
        _encode_and_decode,
        "struct<token_ids: array<int>, decoded: binary>",
    )
    output_cols = {name: col(temp_col)[name] for name in ("token_ids", "decoded")}
    return (
        docs_df.withColumn(temp_col, round_trip_udf("text"))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _build_newer_unicode_class() -> str:
    """Build a character class of the letters and digits recognised by ``regex`` but not by Arrow.

    The ``regex`` module adopts new Unicode versions before Arrow and the common tokenizers, which still treat these
    characters as unassigned. They must be split as unassigned characters for the token ids to match.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    newer_chars = alnum_chars.filter(
        pc.invert(
            pc.or_(pc.utf8_is_alpha(alnum_chars), pc.utf8_is_numeric(alnum_chars))
        )
    )
    return f"[{_UNASSIGNED_CHAR}{''.join(newer_chars.to_pylist())}]"


def _encode_and_decode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids = tokenizer.encode(texts)
    return pa.StructArray.from_arrays(
        [ids, tokenizer.decode(ids)], names=["token_ids", "decoded"]
    )


def _make_tokenizer_udf(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    batch_fn: Callable[[Tokenizer, pa.Array], pa.Array],
    return_type: str,
) -> Callable:
    broadcast_tokenizer = BroadcastValue(docs_df.sparkSession, tokenizer)

    @arrow_udf(return_type)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, _SLICE_BYTES):
                yield batch_fn(broadcast_tokenizer.value, texts)

    return tokenize
