"""Token counts of whole documents, however long.

Ordinary texts are encoded word by word, each distinct word once per task: the
tokenizers meant here drop white space before they merge, so a word's tokens
never depend on its neighbours.  Huge texts are encoded as overlapping chunks
with offsets.  Two neighbouring chunks are spliced at a boundary that both found
in their overlap; where they share none, the overlap is widened and the chunk
encoded again.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recipedeck.llm.tables import read_corpus

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
TOKEN_LIMIT = 2048
_MAX_CACHED_WORDS = 400_000
_TEXTS_AT_ONCE = 128
_WORD_END = "\x01"
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_LETTERS = re.compile(f"[{_LATIN}]+")
_WORDS = re.compile(rf"[{_LATIN}]++(?![^\x00-\x7F])|[^ \n]+")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON, read on the driver; tasks get its text, not its path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer without truncation or padding, on one thread: Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _token_starts(tokenizer: Tokenizer, text: str, start: int, end: int) -> list[int]:
    """Places in ``text`` where the tokens of ``text[start:end]`` begin."""
    encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
    return [start + offset for offset, _ in encoded.offsets]


def _splice(text: str, left: list[int], right: list[int], start: int, end: int) -> int | None:
    """The last place in the overlap where both chunks begin a token after white space.

    White space always ends a token, so from there on both encodings agree. The
    separators U+001C to U+001F are white space to Python, but not to tokenizers.
    """
    shared = {place for place in left if start < place < end} & set(right)
    return max((p for p in shared if text[p - 1].isspace() and not "\x1c" <= text[p - 1] <= "\x1f"
                and not text[p].isspace()), default=None)


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, encoding about ``chunk`` characters at a time."""
    count, start, end = 0, 0, min(chunk, len(text))
    starts = _token_starts(tokenizer, text, start, end)
    while end < len(text):
        width, spliced = overlap, None
        while spliced is None:
            next_start = max(start, end - width)
            next_end = min(len(text), end + max(chunk, end - start))
            following = _token_starts(tokenizer, text, next_start, next_end)
            if next_start == start:
                # No shared boundary in the whole chunk: go on with one larger chunk.
                spliced, next_start = start, start
            else:
                spliced = _splice(text, starts, following, next_start, end)
                width *= 2
        count += sum(place < spliced for place in starts)
        starts = [place for place in following if place >= spliced]
        start, end = spliced, next_end
    return count + len(starts)


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    The vocabulary writes each byte as one printable character: itself, or for
    the others, in order, the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return ({chr(byte): byte for byte in printable}
            | {chr(0x100 + place): byte for place, byte in enumerate(others)})


def word_encoding(definition: str) -> tiktoken.Encoding:
    """A word-end BPE tokenizer's JSON as a faster encoder of lower-case words.

    It takes words that each end in ``_WORD_END``; the vocabulary writes that
    end as ``</w>``. Words of Latin letters get the same tokens from both.
    """
    byte_of, end = byte_characters(), _WORD_END.encode()
    ranks = {bytes(byte_of[char] for char in token.removesuffix("</w>")) + end * token.endswith("</w>"): rank
             for token, rank in json.loads(definition)["model"]["vocab"].items()}
    return tiktoken.Encoding("words", pat_str=f"[^{_WORD_END}]+{_WORD_END}", mergeable_ranks=ranks,
                             special_tokens={})


class WordTokens:
    """Counts tokens by words, encoding each new one once.

    Words are cut after leading Latin letters that ASCII characters follow. The
    tokenizers meant here never merge across that border.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.encoding = word_encoding(definition)
        self.is_end = np.zeros(self.encoding.n_vocab, bool)
        for token in self.encoding.token_byte_values():
            self.is_end[self.encoding.encode_single_token(token)] = token.endswith(_WORD_END.encode())
        self.known: dict[str, int] = {}

    def _learn(self, words: set[str]) -> None:
        letters = [word for word in words if _LETTERS.fullmatch(word)]
        joined = "".join([word.lower() + _WORD_END for word in letters])
        ends = np.flatnonzero(self.is_end[self.encoding.encode_to_numpy(joined)])
        self.known.update(zip(letters, np.diff(ends, prepend=-1).tolist()))
        others = list(words.difference(letters))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update(zip(others, map(len, encoded)))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.known) > _MAX_CACHED_WORDS:
            self.known.clear()
        split = [_WORDS.findall(text) for text in texts]
        self._learn(set().union(*split).difference(self.known))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def token_count(text: Column, definition: str, chunk: int = CHUNK_CHARS) -> Column:
    """Tokens of each text by a tokenizer that drops white space; null counts as empty."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(WordTokens(definition))
        words, = ready
        counts = []
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            values = [item or "" for item in texts.slice(start, _TEXTS_AT_ONCE).to_pylist()]
            ordinary = iter(words.count([value for value in values if len(value) <= chunk]))
            counts += [next(ordinary) if len(value) <= chunk else
                       count_in_chunks(words.tokenizer, value, chunk) for value in values]
        return pa.array(counts, pa.int64())

    ready: list[WordTokens] = []  # filled once per task
    return count(text)


def token_counts(spark: SparkSession, base_dir: str, tokenizer: str = "word_bpe_49k.json",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_corpus(spark, base_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, tokenizer_text(tokenizer)).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
