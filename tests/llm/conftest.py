"""Model fixtures shared across the LLM test modules."""

import pytest

from quayline.llm.personal_data import fit_tagger
from quayline.llm.personal_data_examples import generate_labelled_examples
from quayline.llm.piece_encoding import PieceModel


@pytest.fixture(scope="session")
def tagger(spark):
    return fit_tagger(generate_labelled_examples(spark))


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel()
