"""A byte-level BPE vocabulary at work inside one task: encoding, joining and decoding."""

import json
from collections.abc import Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

TOKEN_IDS = pa.list_(pa.int32())
# The leaf encoder's pattern matcher gives up on a million white space characters in a row.
MAX_LEAF_CHARS = 2**19

# How byte-level BPE splits a text into words, and on how many bytes to either side a cut depends.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRETOKENIZE_CONTEXT = 24


def read_vocabulary(tokenizer_file: str) -> tuple[str, list[bytes], dict[str, int]]:
    """A ``tokenizers`` JSON file, the bytes that each id stands for, and the special tokens.

    :raises ValueError: unless it is byte-level BPE that keeps a text as it is. Only then can the
        text of a window be read off its tokens, and be encoded apart from the rest.
    """
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(map(model.get, options))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        or not _ids_follow_merges(model)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer.")

    # The file shows printable bytes as themselves, and the others as the characters from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    tokens = {
        n: key.translate(unprintable).encode("latin-1")
        for key, n in model["vocab"].items()
    }
    special = {token["content"]: token["id"] for token in added}
    tokens |= {number: content.encode() for content, number in special.items()}
    whole_texts = json.dumps({**spec, "truncation": None, "padding": None})
    return (
        whole_texts,
        [tokens.get(number, b"") for number in range(max(tokens) + 1)],
        special,
    )


def _ids_follow_merges(model: dict) -> bool:
    """Whether ids rise with the order of the merges, as in training, and can serve as ranks."""
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return bool(
        (np.diff([model["vocab"][left + right] for left, right in pairs]) > 0).all()
    )


class ByteBpe:
    """Encodes and decodes Arrow arrays with what :func:`read_vocabulary` returns.

    Leaves are merged by ``tiktoken``, which is several times faster. The windows around joins can
    grow to any length, and go to ``tokenizers``.
    """

    def __init__(self, spec: str, tokens: list[bytes], special: dict[str, int]) -> None:
        self._spec = spec
        self._tokens = tokens
        self._special = special
        self._reach = _PRETOKENIZE_CONTEXT + max(
            (len(tokens[n]) for n in special.values()), default=0
        )

    def encode(self, leaves: pa.Array) -> pa.ListArray:
        """The ids of texts that aren't null and have at most ``LONGEST_LEAF`` characters."""
        encode = partial(self._leaf_encoder.encode_to_numpy, allowed_special="all")
        ids = [*map(encode, leaves.to_pylist())]
        starts = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(starts, np.concatenate(ids).astype(np.int32))

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """The ids of a whole text, from those of its consecutive parts, joined up a binary tree."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The texts of lists of ids. Null and unknown ids are skipped; bad bytes give U+FFFD."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        known = np.where((ids >= 0) & (ids < len(self._tokens)), ids, len(self._tokens))
        data, bounds = _flatten_bytes(self._token_array.take(known))
        ends = bounds[np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
        texts = [
            text.tobytes().decode(errors="replace")
            for text in np.split(data, ends[:-1])
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _leaf_encoder(self) -> tiktoken.Encoding:
        special_ids = set(self._special.values())
        ranks = {
            token: n
            for n, token in enumerate(self._tokens)
            if token and n not in special_ids
        }
        return tiktoken.Encoding(
            "leaves",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._spec)

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array([*self._tokens, b""], pa.binary())

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Encode a window around the join anew, doubling it until both ends come out unchanged.

        A sequence is a word's BPE encoding exactly if every two neighbours in it are their own. An
        unchanged stretch, out of reach of both the join and the window's edge, therefore proves
        that all beyond it stays as it is. So does reaching the end of a side.
        """
        width = 4 * self._reach
        while True:
            start = self._character_start(left, max(len(left) - width, 0), -1)
            stop = self._character_start(right, min(width, len(right)), 1)
            old = [*left[start:].tolist(), *right[:stop].tolist()]
            window = b"".join(self._tokens[n] for n in old).decode()
            new = self._tokenizer.encode(window, add_special_tokens=False).ids
            margin = 3 * self._reach
            left_agrees = start == 0 or new[:margin] == old[:margin]
            right_agrees = stop == len(right) or new[-margin:] == old[-margin:]
            if left_agrees and right_agrees:
                return np.concatenate(
                    [left[:start], np.array(new, np.int32), right[stop:]]
                )
            width *= 2

    def _character_start(self, ids: np.ndarray, place: int, step: int) -> int:
        """Move ``place`` by ``step`` until the token there doesn't begin inside a character."""
        while place < len(ids) and self._tokens[ids[place]][0] & 0xC0 == 0x80:
            place += step
        return place


def _flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in one array, and where each text starts and the last one ends."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
