import pytest

from tests.llm.corpora import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 1),
        (7, 0, None),
        (9, 0, 1),
        (9, 1, 1),
        (None, 1, 1),
    ]
    benchmark = [(1, None), (2, ""), (None, "again " * 9), (None, "again " * 9)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), make_edge_case_rows(), labels, benchmark
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"), [])
