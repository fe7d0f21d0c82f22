"""Byte-pair encoding (BPE) using a single depth-first traversal of a trie of distinct words.

Dropping the last token of a BPE encoding yields the encoding of the preceding text (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Storing the last token of each prefix is therefore enough to reconstruct the
encoding of every prefix. The traversal computes that token once per trie node, however many words share the node.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.batches import (
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    iter_row_slices,
    to_utf8_buffer,
)

# Longer prefixes are rarely shared, so symbols beyond this depth are encoded without allocating trie nodes.
_TRIE_DEPTH = 64
_ENDING_WORDS = ""
# Distinguishes an added token from a word with the same text: byte-level words never contain a literal space.
_ADDED_TOKEN_MARKER = " "
# Size limit per cache. Each worker has two caches, which persist across tasks.
_MEMO_BYTES = 12 << 20
# Limits how much text is materialised as Python objects at once. Trie nodes take up to 200 times the size of the
# text, and Python rarely releases that memory to the OS.
_SLICE_BYTES = 16 << 10

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Control characters, the space, and the UTF-8 lead bytes of the other Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class MergeTable:
    """A BPE vocabulary and its merges in rank order. Each merged token must come from one merge of earlier tokens."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], word_suffix: str = ""
    ) -> None:
        merged_texts = {left + right for left, right in merges}
        self._symbols = {
            text: token
            for text, token in vocabulary.items()
            if text not in merged_texts
        }
        self._word_end = word_suffix
        # Per token: its length in symbols, and the merges in which it is the right operand.
        lengths = dict.fromkeys(self._symbols.values(), 1)
        self._merges_with: dict[int, dict[int, tuple[int, int]]] = {}
        # Per token: its successive suffix tokens during merging, each with the rank of the merge that replaces it.
        suffixes = {token: ((token, math.inf),) for token in lengths}
        for rank, parts in enumerate(merges):
            left, right, token = (vocabulary[text] for text in (*parts, "".join(parts)))
            if token in lengths or left not in lengths or right not in lengths:
                raise ValueError(
                    f"The merge {parts} repeats a token or comes before one of its parts"
                )
            lengths[token] = lengths[left] + lengths[right]
            self._merges_with.setdefault(right, {})[left] = rank, token
            suffixes[token] = (*suffixes[right][:-1], (right, rank), (token, math.inf))
        # Convert to lists to save memory, since every worker holds a copy.
        tokens = range(max(lengths, default=-1) + 1)
        self._length = list(map(lengths.get, tokens))
        self._endings = list(map(suffixes.get, tokens))

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Return the token IDs of each word. Words must be distinct and non-empty."""
        root: dict = {}
        for word in words:
            node = root
            # The last symbol carries the end-of-word suffix, so it cannot be shared with longer words.
            for symbol in word[:-1][:_TRIE_DEPTH]:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node.setdefault(_ENDING_WORDS, []).append(word)

        encodings = {}
        last_tokens: list[int] = []
        stack = [root]
        while stack:
            if not stack[-1]:
                stack.pop()
                del last_tokens[-1:]
                continue
            symbol, child = stack[-1].popitem()
            if symbol != _ENDING_WORDS:
                self._extend(last_tokens, symbol)
                stack.append(child)
            else:
                for word in child:
                    encodings[word] = self._finish(last_tokens, word)
        return encodings

    def _extend(self, last_tokens: list[int], symbol: str) -> None:
        """Extend the prefix by ``symbol`` and append the new prefix's last token to ``last_tokens``.

        The new token is repeatedly merged with a suffix token of the preceding text, as long as that merge ranks
        before the one that would otherwise replace the suffix token.
        """
        token = self._symbols[symbol]
        start = len(last_tokens)
        while start and (merges := self._merges_with.get(token)):
            for left, replacement_rank in self._endings[last_tokens[start - 1]]:
                if left in merges and merges[left][0] < replacement_rank:
                    token = merges[left][1]
                    start = start - self._length[left]
                    break
            else:
                break
        last_tokens.append(token)

    def _finish(self, last_tokens: list[int], word: str) -> tuple[int, ...]:
        """Encode the rest of ``word`` from the current trie node, then backtrack to collect its token IDs."""
        depth = len(last_tokens)
        for symbol in word[depth:-1]:
            self._extend(last_tokens, symbol)
        self._extend(last_tokens, word[-1] + self._word_end)
        ids, end = [], len(word)
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= self._length[token]
        del last_tokens[depth:]
        return tuple(ids[::-1])


class _TokenCache:
    """Per-worker cache of token IDs by text. When full, it evicts the entries used in the fewest batches (LFU)."""

    def __init__(self) -> None:
        self._seen = pa.schema(
            {"text": pa.large_string(), "ids": pa.list_(pa.int32())}
        ).empty_table()
        self._uses = np.zeros(0, np.float32)

    def joined_ids(
        self,
        texts: pa.Array,
        group_offsets: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> pa.ListArray:
        """Return the concatenated token IDs of each group of consecutive texts.

        ``encode`` receives only the cache misses, deduplicated and sorted.
        """
        dict_array = texts.dictionary_encode()
        is_hit = pc.is_in(self._seen["text"], dict_array.dictionary)
        hits = self._seen.filter(is_hit)
        misses = dict_array.dictionary.filter(
            pc.invert(pc.is_in(dict_array.dictionary, hits["text"].combine_chunks()))
        ).sort()
        added = pa.table({"text": misses, "ids": encode(misses)})
        self._remember(is_hit.to_numpy(), added)
        lookup = pa.concat_tables([hits, added])
        row_indices = pc.index_in(
            dict_array.dictionary, lookup["text"].combine_chunks()
        ).take(dict_array.indices)
        ids, offsets = flatten_lists(lookup["ids"].combine_chunks().take(row_indices))
        return to_list_array(ids, offsets[group_offsets])

    def _remember(self, is_hit: np.ndarray, added: pa.Table) -> None:
        entries = pa.concat_tables([self._seen, added]) if len(added) else self._seen
        use_counts = np.concatenate(
            [self._uses + is_hit, np.ones(len(added), np.float32)]
        )
        if entries.nbytes > _MEMO_BYTES:
            # Each row also stores an 8-byte string offset and a 4-byte list offset.
            sizes = (
                pc.binary_length(entries["text"]).to_numpy()
                + 4 * pc.list_value_length(entries["ids"]).to_numpy()
                + 12
            )
            ranked = np.argsort(use_counts, kind="stable")[::-1]
            keep_mask = np.empty(len(entries), bool)
            keep_mask[ranked] = sizes[ranked].cumsum() <= _MEMO_BYTES * 3 // 4
            # Decay the use counts so that the cache adapts to a change of language or source.
            entries = entries.filter(keep_mask).combine_chunks()
            use_counts = use_counts[keep_mask] * 0.9
        self._seen, self._uses = entries, use_counts


class TrieTokenizer:
    """Encodes and decodes Arrow batches, matching the byte-level BPE tokenizer defined by a ``tokenizer.json``.

    Only normalisation and pre-tokenization are delegated to the ``tokenizers`` library, to match its Unicode handling.
    Special tokens are never inserted, but any that appear in the text are encoded as their IDs.
    """

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        pipeline = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added = {
            _ADDED_TOKEN_MARKER + text: (token,) for text, token in added_tokens.items()
        }
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len)[::-1])) or '(?!)'})"
        )
        self._starts_word = ~np.isin(
            np.arange(256),
            _WHITESPACE_LEAD_BYTES + [text.encode()[0] for text in added_tokens],
        )
        self._chunk_memo = _TokenCache()
        self._word_memo = _TokenCache()

        self._decodes_bytes = spec["decoder"] is not None
        self.is_lossless = self._decodes_bytes and self._normalizer is None
        symbol_to_byte = _build_symbol_to_byte_map()
        token_bytes = {
            token: (
                text.translate(symbol_to_byte).encode("latin-1")
                if self._decodes_bytes
                else text.encode()
            )
            for text, token in model["vocab"].items()
        } | {token: text.encode() for text, token in added_tokens.items()}
        self.spellings = pa.array(
            [token_bytes[token] for token in range(len(token_bytes))], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token IDs."""
        return self._chunk_memo.joined_ids(
            *_split_at_word_boundaries(texts, self._starts_word), self._encode_chunks
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode non-null ID lists, skipping null and unknown IDs. Without a decoder, tokens are joined with spaces."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self.spellings))
        offsets = sizes_to_offsets(is_valid)[
            sizes_to_offsets(pc.list_value_length(token_ids).to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(self.spellings.take(ids[is_valid]), offsets),
            b"" if self._decodes_bytes else b" ",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = _map_slices(
            chunks,
            lambda batch: [self._words(chunk) for chunk in batch],
            pa.large_string(),
        )
        return self._word_memo.joined_ids(
            words.flatten(), words.offsets.to_numpy(), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in slices. The input is sorted, so each slice covers only a few adjacent trie branches."""
        return _map_slices(words, self._walk_branches, pa.int32())

    def _walk_branches(self, words: list[str]) -> list[tuple[int, ...]]:
        encodings = (
            self._merges.encode_words(word for word in words if word not in self._added)
            | self._added
        )
        return [encodings[word] for word in words]

    def _words(self, chunk: str) -> list[str]:
        words = []
        for part in self._added_pattern.split(chunk):
            if _ADDED_TOKEN_MARKER + part in self._added:
                words.append(_ADDED_TOKEN_MARKER + part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


def _map_slices(
    texts: pa.Array, func: Callable[[list[str]], list], item_type: pa.DataType
) -> pa.ListArray:
    """Map each text to a list of ``item_type``, applying ``func`` to small slices and converting each to Arrow."""
    list_type = pa.list_(item_type)
    batches = (
        texts[row_slice].to_numpy(zero_copy_only=False).tolist()
        for row_slice in iter_row_slices(texts, _SLICE_BYTES)
    )
    return pa.concat_arrays(
        [
            pa.array([], list_type),
            *(pa.array(func(batch), list_type) for batch in batches),
        ]
    )


def _split_at_word_boundaries(
    texts: pa.Array, starts_word: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each whitespace character that directly precedes a word. No token spans such a boundary.

    Returns the chunks as a zero-copy view of the texts, and the offsets of each text's chunks.
    """
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_SPACE[data[:-1]] & starts_word[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 onwards to the non-printable bytes they represent in byte-level vocabularies."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printable, 0x100))


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "words that are not split into bytes": last_step.get("type") != "ByteLevel",
        "a decoder other than ByteLevel": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
        "add_prefix_space": last_step.get("add_prefix_space"),
        "added tokens with white space": any(
            re.search(r"\s", token["content"]) for token in spec["added_tokens"]
        ),
        **{
            name: model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        **{
            f"added tokens with {name}": any(
                token[name] for token in spec["added_tokens"]
            )
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        },
    }
    if violations := [name for name, is_used in unsupported.items() if is_used]:
        raise ValueError(f"The tokenizer uses {', '.join(violations)}")
