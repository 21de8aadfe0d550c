import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, make_long_text, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    texts = [*EDGE_CASE_TEXTS, make_long_text(), *map(prose, range(5))]
    rows = [{"doc_id": i - 3, "text": text} for i, text in enumerate(texts)]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), documents=rows)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["generated_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    """Parametrize a test over the generated, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
