"""Builders for small test corpora. All text is synthetic."""

import os
import random
import re
from functools import cache
from string import ascii_lowercase

import pyarrow as pa
from tokenizers import Tokenizer

from millrace.llm.text import WORD_PATTERN

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row cut lines times twin col edit size origin weight place range ids host set_id shingle a b rank vector "
    "cell claim votes block _block _seed _salt sections spans a.`b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "One  two\tTHREE",
    "non breaking spaces\x1care\x85no separators here",
    "naïve Ünïcödé 漢字かな 😀👩‍👩‍👧 İ \0 end",
    "a  <|endoftext|>  b's 'll 12.5, x.\r\n\r\n  indented \n",
    "x" * 5000,
]


def words_of(text):
    return re.findall(WORD_PATTERN, text or "")


def random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def document(doc_id, text, source="web", lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def make_documents(texts, first=0, **columns):
    return [
        document(doc_id, text, **columns) for doc_id, text in enumerate(texts, first)
    ]


def edge_case_documents(first=9000):
    """Return rows with edge-case texts, a very long text, nulls in every column, a duplicate row and a duplicate ID."""
    long_text = "\n".join(random_text(f"long {line}", 12) for line in range(3000))
    rows = make_documents([*EDGE_CASE_TEXTS, long_text], first)
    rows += [document(first + 50, random_text("twice", 30))] * 2
    rows += [
        document(first + 51, random_text(seed, 30), source=None, lang=None)
        for seed in ("one", "other")
    ]
    return [*rows, document(None, random_text("nameless", 30)), dict.fromkeys(COLUMNS)]


def with_conflicting_columns(table):
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def documents_table(rows):
    return with_conflicting_columns(
        pa.Table.from_pylist(list(rows), pa.schema(COLUMNS))
    )


def documents(spark, rows):
    """Create a documents DataFrame. It always includes the conflicting columns to expose name collisions."""
    return spark.createDataFrame(documents_table(rows))


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(tokenizer_file(name))


def encode(text, name="byte_bpe_50k.json"):
    return tokenizer(name).encode(text or "", add_special_tokens=False)
