import pytest

from tests.llm.corpora import odd_corpus, write_corpus

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row_key carried_0 carried_2 data line position dropped kept n_words log_ratio fingerprint place component_id "
    "score count start spans matched secrets contaminated rate size n_copies shuffle_key pos col odd.name"
).split()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of an edge-case corpus whose documents table also has CLASHING_COLUMNS."""
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        **odd_corpus(),
        extra_columns=CLASHING_COLUMNS
    )


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory):
    """Directory of a corpus whose tables are all empty."""
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
