"""Exact copies of documents, found in radix tries of whole texts.

Each task first puts the texts of its own rows into a trie, so that however
many copies there are, only one of each text per task travels on.  Texts then
meet by length and content hash, where tries of the full byte strings tell
those that are equal from those that only share a hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwise.llm.radix_trie import Owner, RadixTrie
from costwise.session import freeze

_TRIE_BYTES = 32 << 20
_DEALT = {"doc_id": pa.int64(), "text_sha256": pa.string(), "owner": pa.int64(), "n_rows": pa.int64(), "text": pa.binary()}
_MET = {"owner": pa.int64(), "keep_id": pa.int64(), "group_size": pa.int64()}


def _batch(types: dict[str, pa.DataType], rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def _texts(ends: Iterator[tuple[bytes, Owner]]) -> list[tuple]:
    return [(owner.best, None, owner.key, owner.rows, text) for text, owner in ends]


def _deal(largest: bool, trie_bytes: int):
    """Deal a task's rows to owners: one row per document, and one with the text per owner."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, made, first = RadixTrie(), 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, digest, text in zip(*(column.to_pylist() for column in batch.columns)):
                end = trie.end_of(text)
                if end.owner is None:
                    end.owner, made = Owner(first + made), made + 1
                end.owner.add(doc_id, 1, largest)
                rows.append((doc_id, digest, end.owner.key, 0, None))
                while trie.size > trie_bytes:
                    rows += _texts(trie.spill())
            yield _batch(_DEALT, rows)
        yield _batch(_DEALT, _texts(trie.drain()))

    return deal


def _meet(largest: bool):
    """Join owners of equal texts; rows come sorted by length and hash, with a trie for each."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, trie, members = None, RadixTrie(), []
        for batch in batches:
            done = []
            for size, code, best, owner, rows, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place != (size, code):
                    done += members
                    place, trie, members = (size, code), RadixTrie(), []
                end = trie.end_of(text)
                end.owner = end.owner or Owner(owner)
                end.owner.add(best, rows, largest)
                members.append((owner, end.owner))
            yield _batch(_MET, [(key, joint.best, joint.rows) for key, joint in done])
        yield _batch(_MET, [(key, joint.best, joint.rows) for key, joint in members])

    return meet


def exact_copies(docs: DataFrame, keep_largest: bool = False, trie_bytes: int = _TRIE_BYTES) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document.

    Texts are equal if all their bytes are; null counts as empty.  Of equal
    texts the least ``doc_id`` stays, or the largest.  Repeated rows with that
    id all count as kept, and rows without an id are kept only if no copy has
    one.  Once a task's trie holds more than ``trie_bytes`` of text, its largest
    subtree leaves for the next step, where it meets later copies again.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), text.cast("binary").alias("text"))
    dealt = freeze(rows.mapInArrow(
        _deal(keep_largest, trie_bytes), "doc_id long, text_sha256 string, owner long, n_rows long, text binary"))
    met = (dealt.where("text is not null")
           .select(F.length("text").alias("size"), F.xxhash64("text").alias("code"), "doc_id", "owner", "n_rows", "text")
           .repartition("size", "code").sortWithinPartitions("size", "code")
           .mapInArrow(_meet(keep_largest), "owner long, keep_id long, group_size long"))
    return (dealt.where("text is null").join(met, "owner")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """``docs`` with one document of each text; rows without an id stay."""
    dropped = exact_copies(docs, keep_largest).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
