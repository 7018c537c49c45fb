import pytest
import tokenizers

from rowrelay.llm.tokenizer import DEFAULT_VOCABULARY, Tokenizer, vocabulary_path
from tests.conftest import configured
from tests.llm.support import LARGE_CORPUS_SETTINGS


@pytest.fixture(params=["plain", "crowded"])
def session(spark, request):
    with configured(spark, LARGE_CORPUS_SETTINGS if request.param == "crowded" else {}):
        yield spark


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that tokenizes a full text directly with the `tokenizers` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(vocabulary_path(DEFAULT_VOCABULARY))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
