import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text, source) rows, with columns whose names operators use inside."""

    def make(rows):
        from pyspark.sql import functions as F

        docs = spark.createDataFrame([(*(list(r) + [None] * 3)[:3], None, None) for r in rows], DOCUMENTS)
        return docs.withColumns({name: F.lit("other") for name in ("size", "ids", "key", "row_no", "score", "label", "start", "kind")})

    return make
