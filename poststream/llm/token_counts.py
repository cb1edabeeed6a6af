"""Token counts of whole texts, with huge documents encoded in overlapping windows.

A tokenizer whose file drops white space encodes each run of other characters on its own, so a
position after white space where a token starts is a stable boundary: whatever stands before it,
the tokens from there on are the same.  A huge document is encoded window by window, with
offsets, each window beginning inside the one before it.  The two encodings of the overlap are
spliced at the last stable boundary at which both start a token and after which neither is
affected by the end of the earlier window.  Where an overlap has no such boundary (a very long
run without white space), it is widened and encoded again, up to the whole text.  Documents of
one window are encoded word by word through a bounded table of counts.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from poststream.llm.batches import text_of, with_arrow_columns

WINDOW, OVERLAP = 32_768, 512
TABLE_WORDS = 1_000_000


class Counter:
    """Counts tokens without begin, end or added special tokens."""

    def __init__(self, definition: str, window: int = WINDOW, overlap: int = OVERLAP):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alone, apart = self.encode(["a", "a \n a"])
        if len(apart) != 2 * len(alone):
            raise ValueError("this tokenizer makes tokens of white space; counts are not joined for it")
        self.window, self.overlap = window, overlap
        self.known: dict[str, int] = {}

    def encode(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """The offsets of each text's tokens, in characters."""
        return [e.offsets for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        words = [text.replace("\n", " ").split(" ") if len(text) <= self.window else [] for text in texts]
        if len(self.known) > TABLE_WORDS:
            self.known = {}
        new = [w for w in {w for row in words for w in row} if w not in self.known]
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch(new, add_special_tokens=False))))
        return [sum(map(self.known.__getitem__, row)) if row else self.count_huge(text)
                for text, row in zip(texts, words)]

    def count_huge(self, text: str) -> int:
        """Tokens of ``text``, by windows spliced at stable boundaries."""
        total, start, end = 0, 0, min(len(text), self.window)
        left = self.starts(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(start, end - overlap)
                stop = min(len(text), begin + max(self.window, 2 * overlap))
                right = self.starts(text, begin, stop)
                cut = self.boundary(text, left, right, begin, end)
                if cut is not None:
                    break
                if begin == start:  # no white space since the last splice: encode it all together
                    cut = start
                    break
                overlap *= 2
            total += sum(s < cut for s in left)
            left, start, end = [s for s in right if s >= cut], cut, stop
        return total + len(left)

    def starts(self, text: str, begin: int, end: int) -> list[int]:
        return [begin + a for a, _ in self.encode([text[begin:end]])[0]]

    @staticmethod
    def boundary(text: str, left: list[int], right: list[int], begin: int, end: int) -> int | None:
        """The last position after white space, past ``begin``, where both encodings start a token."""
        common = set(left).intersection(right)
        return max((p for p in common if begin < p < end and text[p - 1].isspace()), default=None)


@lru_cache(maxsize=2)
def counter(definition: str) -> Counter:
    """The counter of this worker process for a tokenizer, kept from task to task."""
    return Counter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the long column ``out``: tokens of the whole text, as the tokenizers library counts them.

    ``tokenizer_path`` is a tokenizer JSON file of a kind that drops white space.  Strings of special
    tokens inside a text count as the library's default has them.  Null and empty texts have 0.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        return {out: pa.array(counter(definition.value).count(column.to_pylist()), pa.int64())}

    return with_arrow_columns(docs, text_of(docs, text), {out: LongType()}, compute)
