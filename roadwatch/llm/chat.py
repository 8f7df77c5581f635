"""Format conversations as token ids with a loss mask.

Role and text are encoded apart and joined with reserved ids, so no text can form
a marker. Marker strings inside a text are escaped as well, reversibly, to stay
harmless when the ids are shown as text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

START, END = "<|im_start|>", "<|im_end|>"
START_ID, END_ID = 50257, 50258
TOKENIZER_FILE = "byte_bpe_50k.json"


@lru_cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def escape(text: str) -> str:
    """One more backslash between < and |, so that no marker is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _slices(batches: Iterator[pd.DataFrame], rows: int = 250) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time: ids take many times the memory of their text."""
    for batch in batches:
        for k in range(0, len(batch), rows):
            yield batch[k : k + rows].reset_index(drop=True)


def _role_line(role: str) -> str:
    """The role with its own line breaks written out, so that the first one ends it."""
    return escape(role.encode("unicode_escape").decode()) + "\n"


def format_turns(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """(conv_id, turn, ids, loss): a row for each turn; loss is 1 on the text of assistants.

    A null role or text counts as empty. Turns are encoded one by one, so a
    conversation of any length needs no more memory than its longest turn.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(_path(tokenizer_path))
        for rows in _slices(batches):
            ids, loss = [], []
            heads = tokenizer.encode_batch([_role_line(r or "") for r in rows["role"]], add_special_tokens=False)
            texts = tokenizer.encode_batch([escape(t or "") for t in rows["text"]], add_special_tokens=False)
            for role, head, text in zip(rows["role"], heads, texts):
                own = [START_ID, *head.ids, *text.ids, END_ID]
                edges = np.zeros(len(own) + 1, np.int32)
                if role == "assistant":
                    edges[1 + len(head.ids)] += 1
                    edges[1 + len(head.ids) + len(text.ids)] -= 1
                ids.append(own)
                loss.append(np.cumsum(edges)[:-1])
            yield pd.DataFrame({"conv_id": rows["conv_id"], "turn": rows["turn"], "ids": ids, "loss": loss})

    return turns.select("conv_id", "turn", "role", "text").mapInPandas(
        encode, "conv_id long, turn long, ids array<int>, loss array<int>")


def read_turns(formatted: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """(conv_id, turn, role, text, loss_text, n_chars) read back from the ids alone."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(_path(tokenizer_path))
        for rows in _slices(batches):
            inner = tokenizer.decode_batch([list(x[1:-1]) for x in rows["ids"]], skip_special_tokens=False)
            under = tokenizer.decode_batch(
                [np.asarray(x)[np.asarray(m) == 1].tolist() for x, m in zip(rows["ids"], rows["loss"])],
                skip_special_tokens=False)
            parts = [x.partition("\n") for x in inner]
            yield pd.DataFrame({
                "conv_id": rows["conv_id"], "turn": rows["turn"],
                "role": [unescape(p[0]).encode().decode("unicode_escape") for p in parts], "text": [unescape(p[2]) for p in parts],
                "loss_text": [unescape(x) for x in under],
                "n_chars": [len(START) + len(x) + len(END) + 1 for x in inner]})

    return formatted.mapInPandas(
        decode, "conv_id long, turn long, role string, text string, loss_text string, n_chars long")


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come ordered by conversation; a long one spans many batches."""
    now, state = None, None

    def row():
        n, turns, chars, loss, total = state
        return (now, n, turns.hexdigest(), chars, loss.hexdigest(), total)

    for rows in batches:
        out = []
        for conv, role, text, loss, n in rows[["conv_id", "role", "text", "loss_text", "n_chars"]].itertuples(index=False):
            conv = None if pd.isna(conv) else int(conv)
            if state is None or conv != now:
                if state:
                    out.append(row())
                now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(loss)
            state[3].update(loss.encode())
            state[4] += n
        yield pd.DataFrame(out, columns=_COLUMNS)
    if state:
        yield pd.DataFrame([row()], columns=_COLUMNS)


_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def conversation_digests(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Lengths and digests of every conversation as read back from its ids.

    Turns follow one another by (turn, role, text); repeated rows all count.
    """
    read = read_turns(format_turns(turns, tokenizer_path), tokenizer_path)
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
