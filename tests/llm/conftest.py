import os

import pytest

#: Made-up documents: plain prose, copies, odd shapes, nulls and repeated rows.
PROSE = ("The harbour was quiet when the boats came back, and nobody on the pier spoke about "
         "the storm that had kept them away for three long days and nights.")
ODD_TEXTS = [PROSE, PROSE, PROSE.replace("quiet", "silent"), None, "", " \n\t ", "one", "!!! ### $$$",
             "É" * 5000, "na na na na na na na na na na na na na na na na na na na na na na", PROSE * 200]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with clashing extra columns, a repeated row, a repeated id and a null id."""
    rows = [(i, text, "en", "site", len(text or ""), "x", "y") for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[0], (1, "another text under a known id", None, None, None, None, None),
             (None, PROSE, "en", None, 3, "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n_chars long, kept string, term string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
