"""Token counts of documents without building their ids.

A byte-level tokenizer first cuts a text into pre-tokens, which it then encodes one
by one. So texts are cut here where pre-tokens begin, each distinct part of a batch
is encoded once, and its count is joined back to where the part occurs in each
document. Nothing is shuffled, and no document's ids are ever held.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from docshift.llm.text import portions, text_array


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _sizes(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    out = [len(e) for k in range(0, len(texts), 10_000)
           for e in tokenizer.encode_batch_fast(texts[k:k + 10_000], add_special_tokens=False)]
    return np.array(out, np.int64)


def count_tokens(column: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    """Tokens of each text of a batch.

    A pre-token begins at every blank that a visible character follows. The
    tokenizer's special strings are one token each, and the parts of a text around
    them count like texts of their own. Only if such a string also takes in its
    surroundings, or is sought in normalized text, are texts with it encoded whole.
    """
    texts = text_array(column)
    out = np.zeros(len(texts), np.int64)
    whole = np.zeros(len(texts), bool)
    special = list(tokenizer.get_added_tokens_decoder().values())
    for token in special:
        whole |= pc.match_substring(texts, token.content).to_numpy(zero_copy_only=False)
    if whole.any():
        held = texts.filter(pa.array(whole)).to_pylist()
        if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in special):
            out[whole] = _sizes(tokenizer, held)
        else:
            longest_first = sorted((t.content for t in special), key=len, reverse=True)
            cut = re.compile("|".join(map(re.escape, longest_first)))
            parts = [cut.split(text) for text in held]
            count = np.array([len(p) for p in parts])
            sizes = count_tokens(pa.array([x for p in parts for x in p], pa.large_string()), tokenizer)
            out[whole] = np.add.reduceat(sizes, np.cumsum(count) - count) + count - 1
        texts = pc.if_else(pa.array(whole), "", texts)
    lists = pc.split_pattern(texts, " ")
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    code = words.indices.to_numpy().astype(np.int64)
    count = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    first = np.cumsum(count) - count
    opens = np.array([bool(w) and not w[0].isspace() for w in distinct], bool)[code]
    opens[first] = True
    leads = np.zeros(len(code), np.int64)
    leads[first] = 1  # no blank before a text's first word
    begin = np.flatnonzero(opens)
    length = np.diff(np.append(begin, len(code)))
    doc = np.repeat(np.arange(len(count)), count)[begin]
    one = length == 1
    which, parts = pd.factorize(code[begin[one]] * 2 + leads[begin[one]])
    sizes = _sizes(tokenizer, [("" if p & 1 else " ") + distinct[p >> 1] for p in parts.tolist()])
    out += np.bincount(doc[one], weights=sizes[which], minlength=len(out)).astype(np.int64)
    runs = [("" if leads[b] else " ") + " ".join([distinct[c] for c in code[b:b + n]])
            for b, n in zip(begin[~one], length[~one])]
    which, parts = pd.factorize(np.array(runs, object))
    sizes = _sizes(tokenizer, list(parts))
    out += np.bincount(doc[~one], weights=sizes[which] if len(runs) else None, minlength=len(out)).astype(np.int64)
    return out


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """All columns of ``docs`` with ``n_tokens``, which replaces one of that name.

    The counts are those of the tokenizers library for the whole text without
    begin and end marks; special strings in a text count as the special tokens
    they are. A NULL or empty text has none.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = _tokenizer(definition)
        for batch in portions(batches, "text"):
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(
                columns | {"n_tokens": pa.array(count_tokens(batch.column("text"), tokenizer))})

    plain = docs.drop("n_tokens")
    return plain.mapInArrow(counted, StructType(list(plain.schema)).add("n_tokens", "long"))
