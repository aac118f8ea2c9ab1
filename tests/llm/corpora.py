"""Small test corpora. All texts are synthetic, including the junk and corrupted ones."""

import itertools
import random
import re
import string

import pyarrow as pa

from tests.helpers import write_tables

_ID, _TEXT = pa.int64(), pa.string()
DOCUMENT_SCHEMA = pa.schema(
    dict(doc_id=_ID, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=pa.int64())
)
LABEL_SCHEMA = pa.schema(dict(doc_id=_ID, quality=pa.int32(), toxic=pa.int32()))
PAGE_SCHEMA = pa.schema(dict(page_id=_ID, url=_TEXT, html=_TEXT))
EMBEDDING_SCHEMA = pa.schema(dict(vec_id=_ID, embedding=pa.list_(pa.float32())))
CONVERSATION_SCHEMA = pa.schema(dict(conv_id=_ID, turn=_ID, role=_TEXT, text=_TEXT))

SYLLABLES = ["ba", "de", "fa", "ge", "ha", "je", "ka", "le", "na", "ve", "wa", "ze"]
VOCABULARY = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1))
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """key row digest content label score kept n_tokens topic ids decoded count first repeated band signature
    site host rule vector pivot original word example id part prefix sketch set_id values piece rows seen conversation
    _salt _copies a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "one two",
    "one  two\n",
    "É é ΟΔΟΣ İstanbul ǅ ß ﬁ",
    "no\xa0break\u2003wide\x85next\x1cfile\u200bzero\ufeff\x00nul",
    "e\u0301 \u0301alone 한국어 \u1112\u1161\u11ab 漢字かな 😀👩‍👩‍👧 ½²٣",
    "it's we'LL 'd''t <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <s></s><unk> ▁marked </w>",
    "line\nline\n\n \n \nline\r\nline\r\n#*$%&|<>",
    "a b c d e a b c d e f a a a a a a",
]


def generate_text(seed, n_words):
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    ).strip()


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_document_table(texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    indexed_docs = enumerate(zip(ids, texts))
    return table(
        [
            (doc_id, text, "en", f"s{n % 3}", len(text or ""))
            for n, (doc_id, text) in indexed_docs
        ],
        DOCUMENT_SCHEMA,
    )


def documents(spark, texts, ids=None):
    return spark.createDataFrame(make_document_table(texts, ids))


def with_clashes(rows):
    """Append ``CONFLICTING_COLUMNS`` to an Arrow table as map columns, which cannot be compared or hashed."""
    for name in CONFLICTING_COLUMNS:
        rows = rows.append_column(
            name, pa.array([[("k", 1)]] * len(rows), pa.map_(pa.string(), pa.int32()))
        )
    return rows


def make_edge_case_texts():
    """Return edge-case texts, regular texts with exact and near duplicates, a very long text and a single long word."""
    regular_texts = [generate_text(seed, 40 + 7 * seed) for seed in range(40)]
    near_duplicates = [
        text + " extra" * (1 + seed % 2) for seed, text in enumerate(regular_texts[:8])
    ]
    return [
        *EDGE_CASE_TEXTS,
        *regular_texts,
        *regular_texts[:4],
        *near_duplicates,
        generate_text(99, 30_000),
        "xy" * 10_000,
    ]


def write_corpus(
    corpus_dir,
    docs=(),
    labels=(),
    pages=(),
    embeddings=(),
    conversations=(),
    change=lambda rows: rows,
):
    """Write the five corpus tables, each given as rows or an Arrow table, after applying ``change`` to each."""
    schemas = dict(
        documents=DOCUMENT_SCHEMA,
        labels=LABEL_SCHEMA,
        pages=PAGE_SCHEMA,
        embeddings=EMBEDDING_SCHEMA,
        conversations=CONVERSATION_SCHEMA,
    )
    for name, rows in zip(schemas, (docs, labels, pages, embeddings, conversations)):
        write_tables(
            corpus_dir,
            **{
                name: change(
                    rows if isinstance(rows, pa.Table) else table(rows, schemas[name])
                )
            },
        )
    return str(corpus_dir)
