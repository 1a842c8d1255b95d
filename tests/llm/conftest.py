"""Fixtures that load the public tokenizer vocabularies once per test session."""

import os

import pytest
import sentencepiece

from slotcast.llm.queries import PIECE_MODEL_FILE, standard_vocabularies
from slotcast.llm.vocabularies import load_piece_model


@pytest.fixture(scope="session")
def piece_model(spark):
    return load_piece_model(spark, PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="session")
def vocabularies(spark):
    return standard_vocabularies(spark)
