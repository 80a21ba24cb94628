"""BPE encoding and decoding by forced boundaries.

Two neighbouring bytes that no token of the vocabulary holds side by side can
never be merged, so the text may be cut between them for certain. The fragments
between such cuts are encoded on their own and the results put together. Texts are first
cut where the kind of character changes, as few of those fragments are new and most
can be looked up; a new one is cut between all pairs that no token holds.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .workers import share_package

LETTERS, DIGITS, MARKS = string.ascii_letters, string.digits, string.punctuation
# Letters beyond ASCII whose kind no Unicode version disputes.
LATIN = "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
SPACES = r" \t\n\r\x0b\x0c"
# Fragments that a worker remembers, their longest, and output rows that it holds.
KNOWN_FRAGMENTS = 500_000
LONGEST_KNOWN = 100
ROWS_AT_ONCE = 500
END = b"\xff"

_coders: dict[str, "FragmentCoder"] = {}
_tokens: dict[str, dict[int, str]] = {}


def fragment_pattern(vocabulary: list[str], end_of_word: str) -> tuple[re.Pattern, re.Pattern]:
    """Two patterns: one whose matches are the fragments between certain cuts, and one
    for the words that stay whole.

    ASCII characters and common Latin letters are cut where their kind changes
    and no token holds the pair. A word with any other character stays whole,
    as its kind may depend on the Unicode version or on normalisation.
    """
    pairs = set()
    for token in vocabulary:
        token = token.removesuffix(end_of_word)
        pairs.update(zip(token, token[1:]))
    kind = {c: k for k, chars in enumerate((LETTERS, DIGITS, MARKS)) for c in chars}
    across = {(a, b) for a, b in pairs if a in kind and b in kind and kind[a] != kind[b]}
    # Marks that a token continues with letters, such as the quote of a contraction.
    joining = "".join(sorted({a for a, b in across if a in MARKS and b in LETTERS}))
    if any(a not in joining or b not in LETTERS for a, b in across):
        raise ValueError("the vocabulary has tokens that mix kinds of characters")
    if any(a in "ĠĊĉ" or b in "ĠĊĉ" for a, b in pairs):
        raise ValueError("the vocabulary has tokens with white space inside")
    digits = "[0-9]++" if any(a in DIGITS and b in DIGITS for a, b in pairs) else "[0-9]"
    letters, marks = LETTERS + LATIN, re.escape(MARKS)
    contraction = rf"(?:(?<=[{re.escape(joining)}])[{letters}]++)?" if joining else ""
    usual = f"{letters}{marks}0-9"
    return (
        re.compile(rf"[{letters}]++|{digits}|[{marks}]++{contraction}"),
        re.compile(rf"(?<![^{SPACES}])([{usual}]*+[^{SPACES}{usual}][^{SPACES}]*+)"),
    )


def merge_ranks(model: dict) -> dict[bytes, int]:
    """The vocabulary as bytes with ids as merge ranks; a word's end is the byte
    FF, which no UTF-8 text holds. The ids must follow the order of the merges."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    end, vocab = model["end_of_word_suffix"], model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != list(range(512, 512 + len(merged))):
        raise ValueError("the ids don't follow the order of the merges")
    ranks = {}
    for token, rank in vocab.items():
        word = token.removesuffix(end)
        ranks[bytes(byte_of[c] for c in word) + END * (word != token)] = rank
    # The end mark alone is never left over, as each byte merges with it first.
    return ranks | {END: len(vocab) + 1000}


class FragmentCoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, fragment by fragment."""

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(definition)["model"]
        self.fragments, self.whole_words = fragment_pattern(list(model["vocab"]), model["end_of_word_suffix"])
        ranks = merge_ranks(model)
        self.words = tiktoken.Encoding("words", pat_str="", mergeable_ranks=ranks, special_tokens={})
        self.pairs = {token[i : i + 2] for token in ranks for i in range(len(token) - 1)}
        self.one_word = re.compile(rf"[{LETTERS}{LATIN}]+|[{re.escape(MARKS)}]+|[0-9]").fullmatch
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.ids: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str]:
        """The fragments of a text. Splitting puts special tokens, and then the words that
        stay whole, in the odd places."""
        out = []
        for k, part in enumerate(self.added.split(text) if self.added else [text]):
            if k % 2:
                out.append(part)
                continue
            for n, piece in enumerate(self.whole_words.split(part)):
                out += [piece] if n % 2 else self.fragments.findall(piece)
        return out

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of a word, whose end mark stays with its last byte. The parts between
        pairs of bytes that no token holds are merged on their own."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.pairs]
        ends = [*cuts, len(word)]
        parts = [word[a:b] for a, b in zip([0, *cuts], ends)]
        parts[-1] += END
        return list(chain.from_iterable(map(self.words._encode_single_piece, parts)))

    def encode_fragment(self, fragment: str) -> list[int]:
        """A fragment that is one lower-case word needs the merges only; any other
        goes through the library's normaliser and word splitter as well."""
        if self.one_word(fragment):
            return self.encode_word(fragment.lower().encode())
        return self.tokenizer.encode(fragment, add_special_tokens=False).ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers. Fragments met before
        are looked up; all are forgotten when there are too many, long ones at once."""
        cuts = [self.cut(t or "") for t in texts]
        new = set(chain.from_iterable(cuts)).difference(self.ids)
        if len(self.ids) + len(new) > KNOWN_FRAGMENTS:
            self.ids.clear()
            new = set(chain.from_iterable(cuts))
        for f in new:
            self.ids[f] = array("I", self.encode_fragment(f)).tobytes()
        coded = [b"".join(map(self.ids.__getitem__, c)) for c in cuts]
        for f in new:
            if len(f) > LONGEST_KNOWN:
                del self.ids[f]
        return coded


def _coder(definition: str) -> FragmentCoder:
    """The worker's coder, kept for its next tasks."""
    if definition not in _coders:
        _coders[definition] = FragmentCoder(definition)
    return _coders[definition]


def _with_column(df: DataFrame, source: str, name: str, data_type: T.DataType, values: Callable[[list], list]) -> DataFrame:
    """``df`` with the column ``name`` made of ``source`` a few rows at a time."""
    share_package(df.sparkSession)
    # A column of that name is replaced, but may be the one that is read.
    rest = df.select(*[F.col(f"`{c}`") for c in df.columns if c != name], F.col(source).alias(name))
    schema = T.StructType([*rest.schema.fields[:-1], T.StructField(name, data_type)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                *others, column = whole.slice(start, ROWS_AT_ONCE).columns
                made = pa.array(values(column.to_pylist()), pa.binary() if data_type == T.BinaryType() else pa.string())
                yield pa.RecordBatch.from_arrays([*others, made], names=schema.names)

    return rest.mapInArrow(add, schema)


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: little-endian unsigned 32-bit integers, as training
    shards store them.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library whose
    vocabulary drops white space and marks word ends. The ids are those that
    the library gives for the whole text without special tokens around it;
    special tokens written in the text are encoded as such. A null or empty
    text has no ids. Repeated rows are encoded alike, an empty table gives an
    empty one, and other columns stay as they are, except that a column named
    ``token_ids`` is replaced.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return _with_column(docs, text_col, "token_ids", T.BinaryType(), lambda texts: _coder(definition).encode(texts))


def _tokens_by_id(definition: str) -> dict[int, str]:
    if definition not in _tokens:
        whole = json.loads(definition)
        if whole.get("decoder"):
            raise ValueError("only tokenizers that decode by joining tokens with spaces are supported")
        found = {i: token for token, i in whole["model"]["vocab"].items()}
        _tokens[definition] = found | {t["id"]: t["content"] for t in whole["added_tokens"]}
    return _tokens[definition]


def decode_ids(coded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids") -> DataFrame:
    """``coded`` with ``decoded``: the text that the ``tokenizers`` library decodes from
    token ids as :func:`encode_texts` writes them, special tokens included.

    Ids without a token are left out, and null or empty ids decode to the empty text.
    Repeated rows are decoded alike, an empty table gives an empty one, and a column
    named ``decoded`` is replaced.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def decode(rows: list[bytes | None]) -> list[str]:
        tokens = _tokens_by_id(definition)
        return [" ".join([tokens[i] for i in array("I", ids or b"") if i in tokens]) for ids in rows]

    return _with_column(coded, ids_col, "decoded", T.StringType(), decode)
