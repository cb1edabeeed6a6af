"""SentencePiece encoding and decoding through a table of distinct words.

The pieces of the supported models never continue past a white-space marker: a marker only
stands at the start of a piece or in a piece of markers.  Merges therefore stay inside one
marked word (a run of markers and what follows up to the next one), and a text's ids are the
ids of its marked words joined in order.  Each task segments every distinct marked word once,
keeps the ids in a table of bounded size, and looks words up by position.  Nothing is shuffled.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from poststream.llm.batches import text_of, with_arrow_columns

MARK = "▁"
TABLE_WORDS = 500_000
MARKED_WORD = re.compile(" +[^ ]*")


class WordTable:
    """Ids of distinct marked words; starts afresh when it holds ``TABLE_WORDS`` words."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("this model has pieces that continue past a white-space marker")
        self.marker = [self.library.piece_to_id(MARK)]
        if self.library.encode("a  b ") != self.library.encode("a") + self.library.encode(" b") + self.marker:
            raise ValueError("this model does not keep white space as it is")
        self.ids: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, as the library's ``encode`` gives them."""
        rows = [self.words(t) for t in texts]
        if len(self.ids) > TABLE_WORDS:
            self.ids = {}
        new = [w for w in set(chain.from_iterable(rows)) if w not in self.ids]
        self.ids.update(zip(new, self.library.encode(new, num_threads=1)))
        self.ids[""] = self.marker  # a single marker, at the end of a text
        return [list(chain.from_iterable(map(self.ids.__getitem__, row))) for row in rows]

    def decode(self, rows: list[list[int]]) -> pa.Array:
        return pa.array(self.library.decode(rows, num_threads=1), pa.string())

    @staticmethod
    def words(text: str) -> list[str]:
        """Marked words without their first marker, which the library puts before any text."""
        if not text:
            return []
        text = text.replace(MARK, " ")
        if "  " not in text and text[0] != " ":
            return text.split(" ")
        return [w[1:] for w in MARKED_WORD.findall(" " + text)]


@lru_cache(maxsize=2)
def word_table(model: bytes) -> WordTable:
    """The table of this worker process for a model, kept from task to task."""
    return WordTable(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with the array column ``ids`` in place of ``text``: each whole text's ids.

    There are no begin or end ids; a null or empty text has no ids.  With ``decoded``, the string
    column of that name holds the library's decoding of the ids, from the same pass.  The model
    file (well under a megabyte) is read where this is called and sent to the tasks.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        table = word_table(model.value)
        rows = table.encode(column.to_pylist())
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        values = np.fromiter(chain.from_iterable(rows), np.int32, int(ends[-1]))
        made = {ids: pa.ListArray.from_arrays(pa.array(ends), pa.array(values))}
        return made | ({decoded: table.decode(rows)} if decoded else {})

    types = {ids: ArrayType(IntegerType())} | ({decoded: StringType()} if decoded else {})
    return with_arrow_columns(docs, text_of(docs, text), types, compute, drop=text)


def decode_ids(docs: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the string column ``text``: the library's decoding of ``ids``; null ids give ''."""
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        rows = [x or [] for x in column.to_pylist()]
        return {text: word_table(model.value).decode(rows)}

    return with_arrow_columns(docs, docs[f"`{ids}`"], {text: StringType()}, compute)
