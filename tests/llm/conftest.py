"""Session-scoped fixtures that load the public vocabularies once."""

import pytest

from termlens.llm.byte_bpe import ByteBpe
from termlens.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def byte_bpe():
    return ByteBpe.load()
