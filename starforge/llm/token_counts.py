"""Count a tokenizer's tokens for each field of a record.

A record is written the way a model reads it, field after field, and encoded
once as a whole.  Byte-level tokens tell their length in bytes, so their
running sum gives each token's place, and a sorted search joins the places to
the fields.  A token that crosses a boundary goes to one field by rule:
``first`` (where it begins), ``last`` (where it ends) or ``largest`` (the field
holding most of its bytes, the earlier one in a tie).  The counts of a record
always add up to its number of tokens.

One field can also be cut into sections at its blank lines, and the tokens are
then given to these by the same rule.

A null field counts as empty and gets no tokens.  Text that looks like a
control token is ordinary text.  Repeated rows are counted each for itself.
Memory is bounded by the longest record, and so is a single encoding.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from starforge.llm import arrow_text, tables

#: How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "largest")

#: White space as the split pattern sees it.  The pattern goes back over a run of it step by step, which fails on very long ones.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = re.compile(f"[{WHITE_SPACE}]{{10000,}}")
BLANK_LINES = re.compile(rb"\n(?:[ \t\r]*\n)+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def allocate(token_ends: np.ndarray, field_ends: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens for each field, given where tokens and fields end in the record's bytes."""
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(field_ends, starts, side="right")
    last = np.searchsorted(field_ends, token_ends, side="left")
    owner = first if rule == "first" else last
    if rule == "largest":
        owner = first.copy()
        for k in np.flatnonzero(first != last):
            edges = np.concatenate([[starts[k]], field_ends[first[k] : last[k]], [token_ends[k]]])
            owner[k] = first[k] + int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(field_ends))


class Encoder:
    """A byte-level tokenizer that also takes texts with very long runs of white space."""

    def __init__(self, ranks: dict[bytes, int], long_run: re.Pattern = LONG_RUN):
        self.split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.long_run = long_run

    def tokens(self, text: str) -> np.ndarray:
        """The tokens of a text.

        The pattern takes a run of white space as one piece, except for its last
        character if more text follows.  Long runs are encoded as just that piece.
        """
        parts, at = [], 0
        for run in self.long_run.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            parts += [self.split.encode_to_numpy(text[at : run.start()], disallowed_special=()),
                      self.whole.encode_to_numpy(text[run.start() : end], disallowed_special=())]
            at = end
        return np.concatenate([*parts, self.split.encode_to_numpy(text[at:], disallowed_special=())])


def count_tokens_by_field(records: DataFrame, fields: list[str], ranks: dict[bytes, int], separator: str = "\n",
                          rule: str = "largest", keep: list[str] | None = None, sections: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``<field>_tokens`` for each field; one row out for each row in.

    The separator stands between fields and belongs to the one before it.
    ``sections`` names a field whose tokens are also listed for each of its
    sections, as ``section_tokens``; blank lines belong to the section before them.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    columns = ", ".join(["n_tokens bigint", *(f"`{f}_tokens` bigint" for f in fields), *(["section_tokens array<bigint>"] if sections else [])])
    shared = records.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encoder = Encoder(shared.value)
        width = np.zeros(max(shared.value.values()) + 1, dtype=np.int64)
        for token, rank in shared.value.items():
            width[rank] = len(token)

        def work(batch: pa.RecordBatch) -> list:
            parts = [pc.fill_null(batch.column(f).cast(pa.string()), "") for f in fields]
            parts[:-1] = [pc.binary_join_element_wise(p, "", separator) for p in parts[:-1]]
            ends = np.cumsum([pc.binary_length(p).to_numpy(zero_copy_only=False) for p in parts], axis=0).T
            counts = np.zeros((batch.num_rows, len(fields)), dtype=np.int64)
            in_sections = []
            for i in range(batch.num_rows):
                texts = [p[i].as_py() for p in parts]
                places = np.cumsum(width[encoder.tokens("".join(texts))])
                if len(places):
                    counts[i] = allocate(places, ends[i], rule)
                if sections:
                    k = fields.index(sections)
                    own = texts[k].encode()
                    start = ends[i][k] - len(own)
                    breaks = [start + b.end() for b in BLANK_LINES.finditer(own) if b.end() < len(own)]
                    edges = np.array([start, *breaks, *ends[i][k:]])
                    found = allocate(places, edges, rule) if len(places) else np.zeros(len(edges), np.int64)
                    in_sections.append(found[1 : len(breaks) + 2])
            return [counts.sum(axis=1), *counts.T.copy(), *([pa.array(in_sections, pa.list_(pa.int64()))] if sections else [])]

        return work

    return arrow_text.annotate(records, columns, start, keep)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document's source, language and text, read as one record, and of each section of the text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    docs = tables.documents(spark, root).select("doc_id", "source", "lang", "text")
    return count_tokens_by_field(docs, ["source", "lang", "text"], ranks, keep=["doc_id"], sections="text")
