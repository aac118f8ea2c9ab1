import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_document_table,
    make_edge_case_texts,
    generate_text,
    table,
    with_clashes,
    write_corpus,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://",
    "HTTP://WWW.Example.ORG/es/x",
    "http://example.org/ES/",
    "http://example.org",
    "http://example.org?/es/",
    "http://example.org/en/1#x",
    "http://notexample.org/es/",
    "http://org/",
    "http://xorg/",
    "http://user@example.com:80/de/",
    "http://É.com/fr/a?u=http://b.com/de/",
    "a?b://c.com/de/\nd",
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus of edge-case values with unique, non-null IDs."""
    vectors = np.random.default_rng(0).integers(-2, 3, (230, 4)).tolist()
    vectors += [
        None,
        [1, None, 0, 0],
        [np.nan, 0, 0, 0],
        [np.inf, 0, 0, 0],
        [-1e-4, 0.3, 0, 0],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        docs=make_document_table(make_edge_case_texts()),
        pages=[(page_id, url, None) for page_id, url in enumerate(EDGE_CASE_URLS)],
        embeddings=[*enumerate(vectors), (300, None), (-100, [0, 0, 0, 0])],
    )


@pytest.fixture(scope="session")
def unruly_corpus(tmp_path_factory):
    """Write a corpus with nulls in every column, duplicate rows and IDs, and extra columns with conflicting names."""
    duplicate_doc = (900, generate_text(900, 80), None, None, None)
    dirty_docs = [
        duplicate_doc,
        duplicate_doc,
        (900, generate_text(901, 80), "xx", "s0", 5),
        (None, generate_text(902, 80), "en", "s1", 1),
        (None,) * 5,
    ]
    clean_labels = [
        (doc_id, int(doc_id > 12), int(doc_id % 9 == 0)) for doc_id in range(50)
    ]
    page = (1, "http://a.org/", "<a href='//b.net'>")
    vector = (0, [1.0, 2.0])
    return write_corpus(
        tmp_path_factory.mktemp("unruly"),
        docs=pa.concat_tables(
            [
                make_document_table(make_edge_case_texts()),
                table(dirty_docs, DOCUMENT_SCHEMA),
            ]
        ),
        labels=[*clean_labels, (900, 1, 0), (3, 1, 1), (60, None, 7), (None, 0, 0)],
        pages=[page, page, (None, None, None), (2, "http://b.net/", "<a " * 50_000)],
        embeddings=[
            vector,
            vector,
            (None, [1.0]),
            (1, []),
            (2, [3.0]),
            (2, [3.0]),
            (3, [1e30, 0.0]),
            (4, None),
        ],
        change=with_clashes,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
