"""Replace PII with keyed, format-preserving pseudonyms, so equal values remain linkable."""

import re
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from millrace.llm.personal_formats import FORMATS, Cipher

PII_PATTERN = re.compile(
    "|".join(
        f"(?P<{kind}>{pii_format.pattern})" for kind, pii_format in FORMATS.items()
    ),
    re.ASCII,
)

# Every PII format contains a digit or "@", so texts with neither can skip the full regex scan.
PII_PREFILTER_PATTERN = "[0-9@]"

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
EDIT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})


def pseudonymize(docs: DataFrame, secret: str, reverse: bool = False) -> DataFrame:
    """Return ``docs`` with PII in ``text`` pseudonymized and the replaced character spans in ``pseudonyms``.

    Card, bank account, phone and social security numbers, IPv4 addresses, dates and email local parts are validated,
    then permuted among the valid values of their format by a Feistel network keyed on ``secret``. The mapping is
    one-to-one, is deterministic across documents and runs, and never maps a value to itself. It needs no lookup table
    or shuffle. Anyone with the secret can restore the originals using ``reverse``, so treat it as personal data.

    All rows and other columns are preserved, as are text lengths and offsets. Invalid matches and null or empty texts
    are left unchanged and produce no spans. If matches overlap, the earliest valid one is used. Texts are scanned in
    full and rows are processed independently, so duplicate rows get identical results and empty input gives empty
    output. An existing ``pseudonyms`` column is overwritten.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    cipher = Cipher(blake2b(secret.encode()).digest(), -1 if reverse else 1)

    @arrow_udf(f"struct<text: string, spans: {SPANS_SCHEMA}>")
    def pseudonymize_udf(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN), texts, None
        )
        return pa.array(
            [_pseudonymize_text(text or "", cipher) for text in candidates.to_pylist()],
            EDIT_TYPE,
        )

    edits_df = docs.select(
        struct("*").alias("row"),
        pseudonymize_udf(col("text").cast("string")).alias("edit"),
    )
    updated_row = col("row").withField("text", coalesce("edit.text", "row.text"))
    return edits_df.select(
        updated_row.withField("pseudonyms", col("edit.spans")).alias("row")
    ).select("row.*")


def _pseudonymize_text(
    text: str, cipher: Cipher
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the new text and the replaced spans. The text is None if unchanged, to avoid sending it to the JVM."""
    parts, spans, copy_pos, search_pos = [], [], 0, 0
    while match := PII_PATTERN.search(text, search_pos):
        pseudonym = FORMATS[match.lastgroup].replace(match[0], cipher)
        if pseudonym is None:
            search_pos = match.start() + 1
            continue
        parts += text[copy_pos : match.start()], pseudonym
        spans.append((match.lastgroup, *match.span()))
        copy_pos = search_pos = match.end()
    return "".join([*parts, text[copy_pos:]]) if spans else None, spans
