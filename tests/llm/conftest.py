"""Shared fixtures for tokenizers and the sample corpus."""

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from starworks.llm.byte_bpe import ByteBpe
from starworks.llm.corpus import get_tokenizer_path
from starworks.llm.queries import BYTE_VOCABULARY

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def byte_vocabulary():
    """Path to a byte-level BPE vocabulary."""
    return get_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def bpe(byte_vocabulary):
    """Byte-level BPE tokenizer used by the operators."""
    return ByteBpe(byte_vocabulary)


@pytest.fixture(scope="session")
def library(byte_vocabulary):
    """Reference tokenizer from the ``tokenizers`` library, loaded with the same vocabulary."""
    return Tokenizer.from_file(byte_vocabulary)


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Sample corpus texts keyed by document ID."""
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist(), strict=True))
